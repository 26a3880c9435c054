"""Streams give the same result whatever the batch boundaries, and a restart
neither loses nor repeats messages or files."""

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same, duckdb_rows
from reelgraph.plans.sql import reference_sql
from reelgraph.streaming import revisions


def _split_feed(spark, source, folder, parts):
    """Writes the feed as ``parts`` single Parquet files named in arrival order."""
    feed = spark.read.parquet(str(source / "rating_updates.parquet"))
    sliced = feed.withColumn("slot", F.ntile(parts).over(Window.orderBy("ingested_at", "update_id")))
    scratch = tempfile.mkdtemp(prefix="slices-")
    for k in range(1, parts + 1):
        out = f"{scratch}/{k}"
        sliced.where(F.col("slot") == k).drop("slot").coalesce(1).write.parquet(out)
        (only,) = Path(out).glob("part-*.parquet")
        shutil.copy(only, Path(folder) / f"rating_updates_{k:02d}.parquet")


def _latest(spark, feed_dir, work, max_files):
    revisions.run_latest_revisions(spark, feed_dir, f"{work}/tables", f"{work}/cp", max_files_per_trigger=max_files)
    return revisions.stored_revisions(spark, f"{work}/tables")


def test_revision_log_counts_each_id_once(spark, data_dir):
    source = data_dir / "odd"
    want = duckdb_rows(source, reference_sql("rating_revisions_daily"))
    feed = tempfile.mkdtemp(prefix="feed-")
    work = tempfile.mkdtemp(prefix="work-")
    _split_feed(spark, source, feed, 3)
    for _ in range(2):
        revisions.run_revision_log(spark, feed, f"{work}/log", f"{work}/cp", max_files_per_trigger=1)
        got = revisions.daily_counts(spark.read.parquet(f"{work}/log")).collect()
        assert_same(got, want, "daily counts")

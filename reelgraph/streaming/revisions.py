"""Rating revisions read as a stream.

The feed is read with Spark's file stream source, so progress (which files were
read) and aggregation state live in the query's checkpoint folder and a
restarted query neither loses nor repeats messages.  Files that were read must not be
changed or replaced; new revisions come in new files.

* ``latest_revisions`` keeps, per title, the valid revision with the greatest
  ``updated_at`` (ties to the greatest ``update_id``) as streaming state.  The
  maximum is idempotent and order-free, so repeated messages, late messages and
  any batch boundaries give the same result; no watermark is used because a
  revision applies however late it arrives.
* ``run_latest_revisions`` upserts each batch's changed titles into a stored
  table, and can refresh the genre and decade report after each batch.
* ``run_revision_log`` appends each revision id once to a log, from which daily
  counts are computed.

A batch writes its own rows to its own part of the stored table, so its work doesn't grow with
what is stored, and a batch replayed after a failure replaces what it wrote the first time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.schemas import RATING_UPDATES_DDL
from reelgraph.sources.tables import read_if_present

LATEST_DDL = "tconst STRING, averageRating DOUBLE, numVotes BIGINT, updated_at TIMESTAMP, update_id BIGINT"
FEED_FILES = "rating_updates*.parquet"
LATE_AFTER = "1 hour"
ANY_AGE = "36500d"


def revision_stream(
    spark: SparkSession, source_dir: str, file_glob: str = FEED_FILES, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The revision feed as a streaming DataFrame over Parquet files, or folders of them.

    Files count however old they are: by default Spark skips those dated a week before the
    newest file it has seen.
    """
    reader = spark.readStream.schema(RATING_UPDATES_DDL).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{file_glob}")


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Latest valid revision per title; messages with a null value are ignored."""
    valid = revisions.where(F.col("averageRating").isNotNull() & F.col("numVotes").isNotNull())
    latest = valid.groupBy("tconst").agg(
        F.max(F.struct("updated_at", "update_id", "averageRating", "numVotes")).alias("r")
    )
    return latest.select(
        "tconst",
        F.col("r.averageRating").alias("averageRating"),
        F.col("r.numVotes").alias("numVotes"),
        F.col("r.updated_at").alias("updated_at"),
        F.col("r.update_id").alias("update_id"),
    )


def stored_revisions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest revision per title in the stored table; no rows where none was stored yet.

    A title that several batches changed has a row of each, of which the latest counts.
    """
    rows = read_if_present(spark, table_dir, LATEST_DDL)
    return spark.createDataFrame([], LATEST_DDL) if rows is None else latest_revisions(rows)


def _write_batch(rows: DataFrame, table_dir: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")


def run_latest_revisions(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint: str,
    after_batch: Callable[[DataFrame], None] | None = None,
    file_glob: str = FEED_FILES,
    max_files_per_trigger: int | None = None,
) -> None:
    """Processes every available revision file and upserts the latest revision of each title
    into the table stored under ``table_dir``.

    ``after_batch`` receives the whole table after each batch (used to keep a
    report current).  Returns when the available input is processed.
    """

    def upsert(changed: DataFrame, batch_id: int) -> None:
        _write_batch(changed, table_dir, batch_id)
        if after_batch is not None:
            after_batch(stored_revisions(spark, table_dir))

    stream = latest_revisions(revision_stream(spark, source_dir, file_glob, max_files_per_trigger))
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def effective_ratings(title_ratings: DataFrame, latest: DataFrame) -> DataFrame:
    """Ratings after revisions: a title's latest revision wins over its ratings row."""
    revised = latest.select("tconst", "averageRating", "numVotes")
    base = title_ratings.select("tconst", "averageRating", "numVotes").join(revised.select("tconst"), "tconst", "left_anti")
    return base.unionByName(revised)


def utc_day(ts: str, session_time_zone: str) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(F.col(ts), session_time_zone))


def revision_log_rows(revisions: DataFrame) -> DataFrame:
    """Log columns of each revision, with its event day and lateness."""
    tz = revisions.sparkSession.conf.get("spark.sql.session.timeZone")
    late = F.col("ingested_at") > F.col("updated_at") + F.expr(f"INTERVAL {LATE_AFTER}")
    return revisions.select(
        "update_id",
        "tconst",
        utc_day("updated_at", tz).alias("day"),
        late.alias("late"),
    )


def run_revision_log(
    spark: SparkSession,
    source_dir: str,
    log_dir: str,
    checkpoint: str,
    file_glob: str = FEED_FILES,
    max_files_per_trigger: int | None = None,
) -> None:
    """Appends every new update id of the feed once to a log.

    The ids seen so far are streaming state, so a batch doesn't look at the log.
    """
    fresh = revision_stream(spark, source_dir, file_glob, max_files_per_trigger).dropDuplicates(["update_id"])
    query = (
        revision_log_rows(fresh)
        .writeStream.foreachBatch(lambda batch, batch_id: _write_batch(batch, log_dir, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def daily_counts(log: DataFrame) -> DataFrame:
    """Per event day: revisions (distinct ids), titles (distinct tconst), late ones."""
    return log.groupBy("day").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count_distinct("tconst").alias("titles"),
        F.sum(F.col("late").cast("bigint")).alias("late"),
    )

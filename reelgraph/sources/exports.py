"""Exports of the raw dumps and of the credit table as CSV text.

``export_dump_csv`` rewrites a dump as lossless CSV.  ``number_rows`` and
``split_parts`` cut a table into contiguous numbered parts for batched loading:
the global row position is computed without a single-task window, from per-key
counts, range blocks and per-block prefix sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgraph.schemas import CREDITS_DDL
from reelgraph.session import shared_dir
from reelgraph.sources.csv_files import scan_csv, write_csv

DEFAULT_PARTS = 10
DEFAULT_BLOCKS = 64


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to text, names and order kept."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def export_dump_csv(df: DataFrame, path: str) -> int:
    """Writes a dump as headered CSV text with every value quoted; returns rows.

    Nulls become empty fields, while ``\\N`` and empty text stay as they are.
    The row count comes from the source's metadata, not a second pass.
    """
    write_csv(as_text(df), path, quote_all=True)
    return df.count()


def number_rows(df: DataFrame, key: str, within: list[str], blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """Adds ``position``, the 0-based index of each row in (key, *within) order,
    and ``row_count``, the number of rows (the sum of the block totals, so the
    input is not counted in a pass of its own).  The ordering columns must not
    be null.

    1. Count rows per distinct ordering value (key, *within).
    2. Range-partition those values into ``blocks`` ordered blocks and freeze the
       assignment with a reliable checkpoint (a retried task sees the same blocks).
    3. Prefix-sum the block totals (one row per block) into block offsets.
    4. Inside a block, prefix-sum the counts to get each value's first position.
    5. Number the rows sharing one ordering value, which are copies.
    Only counts move through the block windows.  Rows are numbered only among
    copies of one row, so a key holding a large share of all rows (a movie with
    a huge cast) is still spread over many tasks.
    """
    spark = df.sparkSession
    order = [key, *within]
    counts = df.groupBy(*order).agg(F.count(F.lit(1)).alias("n"))
    blocked = counts.repartitionByRange(blocks, *order).withColumn("block", F.spark_partition_id())
    shared_dir(spark)
    blocked = blocked.checkpoint(eager=True)
    totals = blocked.groupBy("block").agg(F.sum("n").alias("block_n"))
    by_block = Window.orderBy("block")
    offsets = totals.select(
        "block",
        (F.sum("block_n").over(by_block.rowsBetween(Window.unboundedPreceding, 0)) - F.col("block_n")).alias(
            "block_offset"
        ),
        F.sum("block_n").over(by_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(
            "row_count"
        ),
    )
    in_block = Window.partitionBy("block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    starts = (
        blocked.join(offsets, "block")
        .withColumn("value_start", F.col("block_offset") + F.sum("n").over(in_block) - F.col("n"))
        .select(*order, "value_start", "row_count")
    )
    copies = Window.partitionBy(*order).orderBy(*order)
    return (
        df.join(starts, order)
        .withColumn("position", F.col("value_start") + F.row_number().over(copies) - F.lit(1))
        .drop("value_start")
    )


def split_parts(df: DataFrame, key: str, within: list[str], parts: int = DEFAULT_PARTS) -> DataFrame:
    """Adds ``part`` (1..parts): contiguous slices of ``n div parts`` rows in
    (key, *within) order, the last part taking the remainder (all rows when
    there are fewer rows than parts)."""
    numbered = number_rows(df, key, within)
    size = F.floor(F.col("row_count") / F.lit(parts))
    part = F.when(size == 0, F.lit(parts)).otherwise(F.least(F.floor(F.col("position") / size), F.lit(parts - 1)) + 1)
    return numbered.withColumn("part", part.cast("int")).drop("position", "row_count")


def write_parts(df: DataFrame, path: str, order_by: list[str]) -> None:
    """Writes each part as one headered CSV file under ``path/part=<k>/``.

    Hash-partitioning on the part number puts each part in one task, so each
    part folder receives exactly one file, its rows in ``order_by`` order.
    """
    write_csv(df.repartition(F.col("part")).sortWithinPartitions("part", *order_by), path, partition_by=["part"])


PART_DDL = CREDITS_DDL + ", part INT"


def read_credit_parts(spark: SparkSession, path: str) -> DataFrame:
    """Reads every exported credit part file once with the declared schema and
    appends them, repeated rows kept."""
    return scan_csv(spark, f"{path.rstrip('/')}/part=*", CREDITS_DDL)

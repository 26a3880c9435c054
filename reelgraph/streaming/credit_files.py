"""Credit part files loaded as they arrive in a watched folder.

Spark's file stream source remembers in its checkpoint which files it has read,
and the Parquet file sink commits each batch's files in its own metadata log,
so every file is appended exactly once even across stops and restarts, in
whatever order the files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgraph.schemas import CREDITS_DDL
from reelgraph.sources.csv_files import READ_OPTIONS
from reelgraph.streaming.revisions import ANY_AGE


def credit_file_stream(spark: SparkSession, watch_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New CSV part files in ``watch_dir``, however old, as a stream of credit rows."""
    reader = spark.readStream.schema(CREDITS_DDL).options(**READ_OPTIONS).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(watch_dir)


def ingest_credit_files(spark: SparkSession, watch_dir: str, table_dir: str, checkpoint: str) -> None:
    """Appends every not-yet-loaded file of ``watch_dir`` to the credit table."""
    query = (
        credit_file_stream(spark, watch_dir)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(table_dir)
    )
    query.awaitTermination()


def stored_credits(spark: SparkSession, table_dir: str) -> DataFrame:
    """The credit rows committed by the stream (read through the sink's log)."""
    return spark.read.schema(CREDITS_DDL).parquet(table_dir)

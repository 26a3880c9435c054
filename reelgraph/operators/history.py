"""Every rating that a title has had, with the time for which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rating_history(title_ratings: DataFrame, revisions: DataFrame) -> DataFrame:
    """One row per version of a title's rating: its values, ``valid_from`` and ``valid_to``.

    The ratings row is a title's first version and has no ``valid_from``.  Each later version
    begins with a revision and ends with the next one; the latest has no ``valid_to``.
    Revisions without a rating or votes are ignored.  Of several at one time the one with the
    greatest id counts, which also settles repeated messages.
    """
    valid = revisions.where(F.col("averageRating").isNotNull() & F.col("numVotes").isNotNull())
    last = F.max(F.struct("update_id", "averageRating", "numVotes"))
    revised = valid.groupBy("tconst", F.col("updated_at").alias("valid_from")).agg(last.alias("r"))
    first = title_ratings.select("tconst", "averageRating", "numVotes", F.lit(None).cast("timestamp").alias("valid_from"))
    versions = first.unionByName(revised.select("tconst", "r.averageRating", "r.numVotes", "valid_from"))
    later = Window.partitionBy("tconst").orderBy(F.asc_nulls_first("valid_from"))
    return versions.withColumn("valid_to", F.lead("valid_from").over(later))


def ratings_at(history: DataFrame, moment: str) -> DataFrame:
    """The rating of each title that held at ``moment``, a timestamp as text."""
    at = F.lit(moment).cast("timestamp")
    began = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(began & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select("tconst", "averageRating", "numVotes")

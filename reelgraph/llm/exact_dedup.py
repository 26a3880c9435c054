"""Exact deduplication: one row of each group of equal texts stays.

Texts are grouped by the 128-bit MD5 of their content.  Within a group the bytes
themselves are compared: equal texts have the same smallest and largest text, so both
are aggregated along with the count.  Partial aggregation leaves one row per group and
task before the shuffle, however many copies a group has.  Only DataFrame functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.documents import WHITE_SPACE, keep_listed, saved


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(text, WHITE_SPACE + "+", "")


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise=without_white_space,
) -> DataFrame:
    """One row per document: ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Two texts are equal when ``normalise`` gives the same bytes.  Of equal texts the one
    with the most characters stays, then the smallest id.  A null text counts as empty, and
    empty texts are equal.  Rows that repeat an id and a text are one document: all are
    marked alike.  Rows without an id take part, and stay only where no row has one.
    Columns other than id and text are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = (
        docs.select(F.col(id_col).alias("id"), F.length(text).alias("chars"), normalise(text).alias("content"))
        .withColumn("key", F.unhex(F.md5("content")))
    )
    best = F.struct(-F.col("chars"), F.col("id").isNull(), F.col("id").alias("id"))
    groups = saved(
        rows.groupBy("key").agg(
            F.min(best)["id"].alias("keep_id"),
            F.count(F.lit(1)).alias("group_size"),
            (F.min("content") == F.max("content")).alias("same_bytes"),
        )
    )
    labelled = rows.select("id", "key", F.sha2("content", 256).alias("text_sha256"))
    collided = groups.where(~F.col("same_bytes"))
    if not collided.isEmpty():
        # Different texts share a hash: for those few groups the text itself is the key.
        rows = rows.join(collided.select("key"), "key", "left_semi")
        apart = rows.groupBy("key", F.sha2("content", 256).alias("text_sha256"), "content").agg(
            F.min(best)["id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size")
        )
        found = labelled.join(apart.drop("content"), ["key", "text_sha256"]).select(
            "id", "keep_id", "group_size", "text_sha256"
        )
        found = found.unionByName(
            labelled.join(groups.where("same_bytes"), "key").select("id", "keep_id", "group_size", "text_sha256")
        )
    else:
        found = labelled.join(groups, "key").select("id", "keep_id", "group_size", "text_sha256")
    return found.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their exact copies; columns stay as they are.

    Different texts that share an id all stay.
    """
    labels = exact_duplicates(docs, id_col, text_col).withColumnRenamed("text_sha256", "content hash")
    content = without_white_space(F.coalesce(F.col(text_col), F.lit("")))
    return keep_listed(docs.withColumn("content hash", F.sha2(content, 256)), labels.where("kept"), id_col, "content hash").drop("content hash")

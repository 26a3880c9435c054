"""Keyword search through an index of three-character parts.

Each text is listed under every three characters in it, lower-cased, together with the text
itself.  A search reads only the rows of its keyword's rarest part and tests their texts, so
it needs no join, and a common part such as ``the`` costs nothing where a rarer one is there.
The index takes about as many rows as the texts have characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.functions.cleaning import sql_name, sql_string

PART_LENGTH = 3


def keyword_index(df: DataFrame, key: str, column: str) -> DataFrame:
    """``part``, ``id`` and ``text`` for each row of ``df`` and each different part of its text.

    Null texts and those shorter than a part have no rows.
    """
    texts = df.selectExpr(f"{sql_name(key)} AS id", f"{sql_name(column)} AS text").withColumn("lowered", F.lower("text"))
    parts = f"transform(sequence(1, length(lowered) - {PART_LENGTH - 1}), i -> substring(lowered, i, {PART_LENGTH}))"
    return texts.where(F.length("lowered") >= PART_LENGTH).selectExpr(f"explode(array_distinct({parts})) AS part", "id", "text")


def indexed_search(index: DataFrame, keyword: str) -> DataFrame:
    """``id`` and ``text`` of the texts that contain ``keyword``, ignoring case.

    The rows are those of ``graph_search.keyword_search``.  A keyword shorter than a part
    isn't in the index and raises ``ValueError``.
    """
    if len(keyword) < PART_LENGTH:
        raise ValueError(f"the index needs keywords of at least {PART_LENGTH} characters")
    lowered = f"lower({sql_string(keyword)})"
    parts = ", ".join(f"substring({lowered}, {i + 1}, {PART_LENGTH})" for i in range(len(keyword) - PART_LENGTH + 1))
    sizes = index.where(f"part IN ({parts})").groupBy("part").count()
    rarest = sizes.orderBy("count", "part").limit(1).select("part").scalar()
    return index.where(F.col("part") == rarest).where(f"contains(lower(text), {lowered})").select("id", "text")

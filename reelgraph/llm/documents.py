"""Small steps shared by the document operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.session import shared_dir

# A word is a run of characters other than these: space, tab, line ends, vertical tab, form feed.
WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def saved(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, so that a lost executor costs no rerun."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def saved_table(df: DataFrame) -> DataFrame:
    """The rows written as a table in the shared folder.

    Spark takes the size of a table from its files, where a checkpoint keeps the estimate of the
    plan behind it.  So joins with a small table broadcast it, and leave the other side in place.
    """
    path = f"{shared_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_listed(docs: DataFrame, listed: DataFrame, id_col: str, *others: str) -> DataFrame:
    """The documents whose id and ``others`` are in ``listed``, one row for each of these.

    A row without an id can't be listed, so it stays.
    """
    keys = [id_col, *others]
    listed = docs.join(listed.select(keys).distinct(), keys).select(docs.columns).dropDuplicates(keys)
    return listed.unionByName(docs.where(F.col(id_col).isNull()))

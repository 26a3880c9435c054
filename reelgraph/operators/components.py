"""Connected components of any graph given as pairs, in few rounds.

Each round replaces links by links to smaller neighbours: first every node hands its larger
neighbours to its smallest one, then its smaller ones.  Long chains shrink to stars in
about as many rounds as the logarithm of their length.  Smallest neighbours are aggregated
before they are shuffled and joined back, so a node with very many links is no single task's
work, and no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.session import shared_dir


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each row's node with ``least``, the smallest of the node and what it is linked to."""
    smallest = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(smallest, "node").withColumn("least", F.least("node", "least"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row per linked node: ``node`` and ``component``, the smallest node it reaches.

    Order and repetition of the pairs don't matter.  Pairs with a null or of a node with
    itself link nothing.  Nodes without a link don't appear.
    """
    shared_dir(links.sparkSession)
    stars = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .distinct()
        .checkpoint(eager=True)
    )
    before = None
    while True:
        mark = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (
            _to_smallest(both)
            .where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .distinct()
        )
        found = _to_smallest(larger)
        moved = found.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        stars = (
            moved.unionByName(found.select("node", F.col("least").alias("other")))
            .distinct()
            .checkpoint(eager=True)
        )
    members = stars.select("node", F.col("other").alias("component"))
    centres = stars.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return members.unionByName(centres)

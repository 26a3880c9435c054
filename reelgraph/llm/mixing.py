"""Mixing sources to target weights by repeating documents.

Sizes are summed per source, the target of each source gives its repetition rate, and a
document is taken floor(rate) times plus once more with the probability of the rest.  The
draw comes from a hash of the document's id and a seed, so reruns take the same copies.  Each
source uses the one of a few seeds whose draws come nearest to its target, which matters for
sources of few documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.documents import saved
from reelgraph.sources.exports import number_rows


def source_targets(sources: DataFrame, total: float, most: float) -> DataFrame:
    """Share ``total`` among sources by weight, none above ``most`` times its own size.

    ``sources`` has source, source_size and weight; ``target`` is added.  What a full source
    can't take goes to the others by their weights.  Each pass settles all sources that are
    full at the present share, so few passes are needed, and only their sums reach the driver.
    """
    room = F.col("source_size") * F.lit(float(most))
    share = 0.0
    while True:
        full = F.col("weight") * F.lit(share) >= room
        left, weights = sources.agg(
            F.coalesce(F.sum(F.when(full, room)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0))
        ).first()
        raised = (total - left) / weights if weights else share
        if not weights or raised <= share * (1 + 1e-12):
            break
        share = raised
    return sources.withColumn("target", F.least(room, F.col("weight") * F.lit(share)).cast("double"))


def mixing_plan(
    docs: DataFrame,
    size,
    weights,
    budget: float = 1.5,
    most: float = 2.0,
    id_col: str = "doc_id",
    source_col: str = "source",
    seeds: int = 32,
) -> DataFrame:
    """One row per document: id, source, size, source_size, target and ``copies``.

    ``size`` is a column of the documents; ``weights`` takes the table of source and
    source_size and adds ``weight``.  The mix holds ``budget`` times the size of all
    documents, and no source more than ``most`` times its own.  Documents of a null source
    form a source of their own.  Empty documents and sources of size 0 are taken by rate 0.
    Rows that repeat an id draw alike.  An empty table gives an empty result.
    """
    rows = saved(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.cast("long").alias("size"))
    )
    sources = saved(weights(rows.groupBy("source").agg(F.sum("size").alias("source_size"))))
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = source_targets(sources, total * budget, most).withColumnRenamed("source", "name").withColumn("rate", rate)

    def copies(seed) -> Column:
        draw = F.pmod(F.xxhash64(F.col("id"), seed), F.lit(1 << 30)) / F.lit(float(1 << 30))
        return F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")

    same_source = F.col("source").eqNullSafe(F.col("name"))
    planned = rows.join(targets, same_source)
    misses = [F.struct(F.abs(F.sum(F.col("size") * copies(F.lit(k))) - F.first("target")).alias("by"), F.lit(k).alias("seed")) for k in range(seeds)]
    best = planned.groupBy("name").agg(F.array_min(F.array(*misses))["seed"].alias("seed"))
    best = saved(targets.join(best.withColumnRenamed("name", "drawn"), F.col("name").eqNullSafe(F.col("drawn"))))
    return rows.join(best, same_source).select(
        F.col("id").alias(id_col),
        F.col("source").alias(source_col),
        "size",
        "source_size",
        "target",
        copies(F.col("seed")).alias("copies"),
    )


def mix_sources(docs: DataFrame, size, weights, id_col: str = "doc_id", **settings) -> DataFrame:
    """The documents of the mix, each as many times as the plan takes it.

    Rows without an id are left out, since no draw can be repeated for them.
    """
    plan = mixing_plan(docs, size, weights, id_col=id_col, **settings)
    taken = plan.where("copies > 0").groupBy(id_col).agg(F.max("copies").alias("copies of the mix"))
    return docs.join(taken, id_col).select(
        *docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies of the mix"))).alias("copy of the mix")
    ).drop("copy of the mix")


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Weights dealt in turn to the sources in order of their names, null last.

    Names are numbered in ordered blocks, so no task orders them all.
    """
    named = number_rows(sources.where(F.col("source").isNotNull()), "source", []).drop("row_count")
    last = F.lit(named.count()).cast("long")
    placed = named.unionByName(sources.where(F.col("source").isNull()).withColumn("position", last))
    cycle = F.array(*[F.lit(w) for w in weights])
    return placed.select(
        "source", "source_size", F.element_at(cycle, (F.col("position") % len(weights) + 1).cast("int")).alias("weight")
    )

"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

Ordinary banding hashes every table's key anew.  Here two small collections of keys are
computed, and each pair of one key from either forms a table, so 12 + 12 keys stand for
144 tables.  A pair of texts meets in a table when it agrees on a key of both collections.
The less similar texts may be, the more keys are taken, so that few pairs are missed.

1. Equal shingle sets become one node, whose keys are computed once.
2. Keys that only one node has are dropped, and the rest are paired.  The nodes of a table
   are linked to its smallest node, never with each other, and connected into clusters.
3. Texts of one template fall into one cluster, though most may differ too much.  So large
   clusters are taken apart again: similar sets share one of their rarest shingles, and only
   texts that do so stay together.
4. Full sets are compared within clusters only.  Clusters that are still large are cut into
   blocks, and each task compares two blocks by a matrix product and returns only the links
   that connect its documents.
5. Linked documents are connected into groups, named by their smallest id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.documents import keep_listed, saved, saved_table
from reelgraph.llm.text_blocks import Block, mix, text_blocks, window_hashes, words
from reelgraph.operators.components import connected_components

ROWS = 4  # minimum hashes in a key: sets of similarity 0.85 agree on one half the time
MISSED = 0.00015  # chance that a pair just similar enough agrees on no key of a collection
BLOCK_DOCS = 512
BLOCK_SHINGLES = 1_000_000
FEW_BLOCKS = 16  # each set is sent as often as its cluster has blocks; up to here that costs less than another look at the texts
COLUMNS_AT_ONCE = 4096
RARITY_CELLS = 1 << 20  # shingles are counted in so many cells; those that share one seem less rare


def keys_needed(similarity: float) -> int:
    """Keys in each of the two collections for texts of this similarity or more."""
    return math.ceil(math.log(MISSED) / math.log1p(-min(similarity**ROWS, 0.99)))


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, sorted, end to end; and where each row starts.

    Words ignore the case of A to Z.  A text shorter than a shingle has its whole sequence of
    words as one; a text without words has none.
    """
    found = words(block, fold=True)
    counts, rows = found.counts(), found.rows()
    whole = window_hashes(found.hashes, size)
    fits = np.arange(len(whole)) + size <= found.starts[rows[: len(whole)] + 1]
    hashes, owners = whole[fits], rows[: len(whole)][fits]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        short = found.hashes[found.starts[row] : found.starts[row + 1]]
        hashes = np.append(hashes, window_hashes(short, len(short)) ^ np.uint64(len(short)))
        owners = np.append(owners, row)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    hashes, owners = hashes[new], owners[new]
    return hashes, np.searchsorted(owners, np.arange(len(block) + 1))


def minhash_keys(hashes: np.ndarray, starts: np.ndarray, n_keys: int) -> np.ndarray:
    """Both collections' keys of each non-empty row: one array row of 2 * ``n_keys`` values."""
    seeds = np.random.default_rng(2027).integers(1, 1 << 32, (2 * n_keys * ROWS, 2), dtype=np.uint64).astype(np.uint32) | np.uint32(1)
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(starts), len(seeds)), np.uint64)
    for i, (factor, add) in enumerate(seeds):
        value = low * factor
        value += add
        value ^= value >> np.uint32(15)
        value *= np.uint32(0x2C1B3C6D)
        value ^= value >> np.uint32(13)
        least[:, i] = np.minimum.reduceat(value, starts)
    keys = np.zeros((len(starts), 2 * n_keys), np.uint64)
    for i in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + least[:, i::ROWS] + np.uint64(1))
    return keys


def signatures(docs: DataFrame, size: int, n_keys: int) -> DataFrame:
    """id, size of the shingle set, a hash of the whole set, and both collections' keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            hashes, starts = shingle_sets(block, size)
            counts = np.diff(starts)
            full = np.flatnonzero(counts)
            keys: list = [None] * len(block)
            prints = np.zeros((len(block), 2), np.uint64)
            if len(full):
                for i, row in zip(full.tolist(), minhash_keys(hashes, starts[full], n_keys).view(np.int64)):
                    keys[i] = row
                prints[full, 0] = np.add.reduceat(mix(hashes.copy()), starts[full])
                prints[full, 1] = np.add.reduceat(mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)), starts[full])
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("id"),
                    pa.array(counts),
                    pa.array(prints.view(np.int64)[:, 0]),
                    pa.array(prints.view(np.int64)[:, 1]),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "print_a", "print_b", "keys"],
            )

    return docs.mapInArrow(sign, "id long, n_shingles long, print_a long, print_b long, keys array<long>")


def candidate_clusters(nodes: DataFrame, n_keys: int) -> DataFrame:
    """Nodes that meet in a table, connected: ``node`` and ``component``."""
    single = nodes.select("id", F.posexplode("keys").alias("place", "key"))
    shared = single.groupBy("place", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    kept = single.join(shared, ["place", "key"])
    first = F.when(F.col("place") < n_keys, F.struct("place", "key"))
    second = F.when(F.col("place") >= n_keys, F.struct("place", "key"))
    sides = kept.groupBy("id").agg(F.collect_list(first).alias("first"), F.collect_list(second).alias("second"))
    tables = sides.select("id", F.explode("first").alias("f"), "second").select("id", "f", F.explode("second").alias("s"))
    tables = saved(tables.select("id", F.xxhash64("f", "s").alias("table")))
    hubs = tables.groupBy("table").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = tables.join(hubs, "table").where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    return connected_components(links.distinct())


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """In how many texts the shingles of each cell occur, up to the largest int."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(RARITY_CELLS, np.int64)
        for block in text_blocks(batches, "text"):
            hashes, _ = shingle_sets(block, size)
            cells += np.bincount((hashes % np.uint64(RARITY_CELLS)).astype(np.int64), minlength=RARITY_CELLS)
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells[used])], ["cell", "n"])

    found = docs.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(RARITY_CELLS, np.int32)
    counts[found["cell"].to_numpy()] = np.minimum(found["n"].to_numpy(), np.iinfo(np.int32).max)
    return counts


def _first_linked(keys: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """The first row that each row reaches through keys that rows share."""
    label = np.arange(n_rows)
    while True:
        least = np.full(int(keys.max()) + 1 if len(keys) else 0, n_rows)
        np.minimum.at(least, keys, label[rows])
        lower = label.copy()
        np.minimum.at(lower, rows, least[keys])
        if (lower == label).all():
            return label
        label = lower


def clusters_by_rare_shingles(docs: DataFrame, size: int, share: int, of: int) -> DataFrame:
    """Texts that may be similar, connected: ``node`` and ``component``.

    Similar sets of n shingles have ``share`` / ``of`` * n or more in common.  So if all are sorted
    alike, they share one of the first n - ``share`` / ``of`` * n + 1.  Rare ones come first, which
    unrelated texts don't share.  No link is lost, whatever the counts are.
    """
    counts = shingle_counts(docs, size)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            hashes, starts = shingle_sets(block, size)
            sizes = np.diff(starts)
            rows = np.repeat(np.arange(len(block)), sizes)
            often = counts[(hashes % np.uint64(RARITY_CELLS)).astype(np.int64)]
            order = np.lexsort((hashes, often, rows))
            first = sizes + share * sizes // -of + 1
            leading = order[np.arange(len(hashes)) - starts[rows] < first[rows]]
            leading = leading[often[leading] > 1]  # no other text has the others
            # Texts of this block are connected here, so that each shingle and each text is one row.
            shared, which = np.unique(hashes[leading], return_inverse=True)
            first_row = _first_linked(which, rows[leading], len(block))
            ids = block.column("id").to_numpy()
            moved = np.flatnonzero(first_row != np.arange(len(block)))
            holder = np.zeros(len(shared), np.int64)
            holder[which] = first_row[rows[leading]]
            keys = [*shared.view(np.int64).tolist(), *[None] * len(moved)]
            columns = [np.append(ids[holder], ids[moved]), np.append(ids[holder], ids[first_row[moved]])]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *map(pa.array, columns)], ["shingle", "a", "b"])

    found = saved(docs.mapInArrow(link, "shingle long, a long, b long"))
    single = found.where("shingle IS NOT NULL").select("shingle", "a")
    hubs = single.groupBy("shingle").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    links = single.join(hubs, "shingle").where("a <> b").select("a", "b")
    return connected_components(links.unionByName(found.where("shingle IS NULL").select("a", "b")))


def _connected(linked: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric matrix of links reaches."""
    label = np.full(len(linked), -1)
    for row in range(len(linked)):
        if label[row] < 0:
            reached = np.zeros(len(linked), bool)
            reached[row] = True
            newest = reached.copy()
            while newest.any():
                newest = linked[newest].any(axis=0) & ~reached
                reached |= newest
            label[reached] = row
    return label


def similar_sets(sets: list[np.ndarray], share: int, of: int) -> np.ndarray:
    """Which pairs of sets have ``of`` * intersection >= ``share`` * union, as a matrix."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, columns, repeats = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    common = repeats[columns] > 1
    columns, owners = columns[common], owners[common]
    _, columns = np.unique(columns, return_inverse=True)
    order = np.argsort(columns, kind="stable")
    columns, owners = columns[order], owners[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    total = int(columns[-1]) + 1 if len(columns) else 0
    for begin in range(0, total, COLUMNS_AT_ONCE):
        end = min(begin + COLUMNS_AT_ONCE, total)
        a, b = np.searchsorted(columns, [begin, end])
        members = np.zeros((len(sets), end - begin), np.float32)
        members[owners[a:b], columns[a:b] - begin] = 1
        both += members @ members.T
    met = both.astype(np.int64)
    return of * met >= share * (sizes[:, None] + sizes - met)


def confirmed_links(members: DataFrame, size: int, share: int, of: int) -> DataFrame:
    """Links that connect the similar documents of each cluster.

    ``members`` has id, text, cluster and ``blocks``, the number of blocks of its cluster.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            hashes, starts = shingle_sets(block, size)
            found = pa.LargeListArray.from_arrays(pa.array(starts), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), block.column("cluster"), block.column("blocks"), found.cast(pa.list_(pa.int64()))],
                ["id", "cluster", "blocks", "shingles"],
            )

    rows = members.mapInArrow(sets, "id long, cluster long, blocks int, shingles array<long>")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # Every two blocks of a cluster meet once; the only block of a small cluster meets itself.
    meets = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))
    )
    rows = rows.withColumn("own", own).withColumn("meets", F.explode(meets))
    rows = rows.select("id", "cluster", F.least("own", "meets").alias("p"), F.greatest("own", "meets").alias("q"), "shingles")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        linked = similar_sets([np.asarray(s) for s in group["shingles"]], share, of)
        first = _connected(linked)
        moved = first != np.arange(len(ids))
        return pd.DataFrame({"a": ids[moved], "b": ids[first[moved]]})

    return rows.groupBy("cluster", "p", "q").applyInPandas(compare, "a long, b long")


def in_blocks(sized: DataFrame) -> DataFrame:
    """Documents with their ``cluster`` and the number of ``blocks`` that it is compared in."""
    weight = F.greatest(F.count(F.lit(1)) / F.lit(BLOCK_DOCS), F.sum("n_shingles") / F.lit(BLOCK_SHINGLES))
    blocks = sized.groupBy("component").agg(F.ceil(weight).cast("int").alias("blocks"))
    return sized.join(blocks, "component").select("id", "n_shingles", F.col("component").alias("cluster"), "blocks")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    share: int = 80,
    of: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked when at least ``share`` of ``of`` parts of their shingles are common.
    ``component_id`` is the smallest id that links reach, and that document is kept.  Texts
    without words are linked with nothing, and kept.  Rows that repeat an id are one document.
    Rows without an id are left out.  Other columns are ignored.
    """
    rows = docs.where(F.col(id_col).isNotNull())
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    n_keys = keys_needed(share / of)
    signed = saved(signatures(rows, shingle_words, n_keys))
    full = signed.where("n_shingles > 0")
    prints = ["n_shingles", "print_a", "print_b"]
    nodes = full.groupBy(*prints).agg(F.min("id").alias("node"))
    clusters = candidate_clusters(full.join(nodes, prints).where("id = node").dropDuplicates(["id"]).select("id", "keys"), n_keys)
    sized = signed.select("id", "n_shingles").distinct().join(clusters.withColumnRenamed("node", "id"), "id")
    placed = in_blocks(sized)
    large = saved_table(placed.where(F.col("blocks") > FEW_BLOCKS).select("id", "n_shingles"))
    if not large.isEmpty():
        apart = clusters_by_rare_shingles(rows.join(large, "id").select("id", "text"), shingle_words, share, of)
        placed = placed.where(F.col("blocks") <= FEW_BLOCKS).unionByName(in_blocks(large.join(apart.withColumnRenamed("node", "id"), "id")))
    links = confirmed_links(rows.join(placed.drop("n_shingles"), "id"), shingle_words, share, of)
    equal = full.join(nodes, prints).where("id <> node").select(F.col("id").alias("a"), F.col("node").alias("b"))
    groups = connected_components(saved(links.unionByName(equal)))
    found = signed.join(groups.withColumnRenamed("node", "id"), "id", "left")
    component = F.coalesce("component", "id")
    return found.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The documents with one of each group of near copies; columns stay as they are.

    Different texts that share an id are documents of their own: all but one of them are
    compared under a hash of id and text.
    """
    number, content = F.col(id_col).cast("long"), F.xxhash64(text_col)
    texts = docs.select(number.alias("own id"), content.alias("content"))
    shared = texts.groupBy("own id").agg(F.min("content").alias("first text"), F.max("content").alias("last text"))
    shared = saved_table(shared.where(F.col("first text") < F.col("last text")).drop("last text"))
    rows = docs.withColumn("own id", number).join(shared, "own id", "left")
    own = F.when(content != F.col("first text"), F.xxhash64("own id", text_col)).otherwise(F.col("own id"))
    rows = rows.select(*[F.col(f"`{c}`") for c in docs.columns], own.alias("own id"))
    labels = near_duplicates(rows, id_col="own id", text_col=text_col, **settings)
    return keep_listed(rows, labels.where("kept"), "own id").drop("own id")

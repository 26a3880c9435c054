"""Ranked lexical search for many queries at once, with shared parts computed once.

Queries repeat each other's words.  Pairs of terms that several queries contain are mined and
replaced by their sum, then pairs of such sums, until no pair is shared.  The result is a graph
without cycles: its leaves are the terms' scores, and each inner node adds two earlier nodes.

1. Every text is read once.  Its number of terms and its counts of the queries' terms are
   stored, and the term statistics of the whole corpus come from that table.
2. Tasks take some documents at a time and fill in one accumulator for each node of the graph,
   so a shared part is added up once, and queries combine the nodes that they share.
3. A task keeps only the best documents of each query, and these are ranked at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.llm.documents import saved, saved_table
from reelgraph.llm.text_blocks import text_blocks, words

TOP = 10
QUERIES_AT_ONCE = 500  # about how many queries share a graph and a pass over the documents
QUERY_CHARS_AT_ONCE = 4_000_000
DOCS_AT_ONCE = 256
UNIT = 10**9  # scores are whole numbers of this part of a weight's thousandth

# Terms are runs of ASCII letters, digits and any other characters beyond ASCII.
GAPS = np.ones(256, bool)
GAPS[48:58] = GAPS[65:91] = GAPS[97:123] = GAPS[128:] = False


@dataclass
class SharedSums:
    """How queries are added up: nodes 0, 1, ... are terms, later ones the sum of two earlier.

    ``rounds`` holds the two operands of each new node, round by round; a round only needs
    nodes of earlier ones.  Query ``i`` is the sum of ``parts[starts[i]:starts[i + 1]]``.
    """

    n_terms: int
    rounds: list[np.ndarray]
    parts: np.ndarray
    starts: np.ndarray

    def totals(self, terms: np.ndarray) -> np.ndarray:
        """The sum of each query, from one row of values for each term."""
        nodes = np.empty((self.n_terms + sum(map(len, self.rounds)), terms.shape[1]), np.int64)
        nodes[: self.n_terms] = terms
        done = self.n_terms
        for pairs in self.rounds:
            np.add(nodes[pairs[:, 0]], nodes[pairs[:, 1]], out=nodes[done : done + len(pairs)])
            done += len(pairs)
        return np.add.reduceat(nodes[self.parts], self.starts, axis=0)


def share_sums(queries: list[Counter], n_terms: int) -> SharedSums:
    """Mine what the queries, each a count of term numbers, have in common.

    A term that a query repeats belongs to several layers of it, each a set; all layers of all
    queries are mined together.  Queries must not be empty.
    """
    layers = [(i, {t for t, n in query.items() if n > depth}) for i, query in enumerate(queries) for depth in range(max(query.values()))]
    rounds, size = [], n_terms
    while True:
        shared = Counter(pair for _, nodes in layers for pair in combinations(sorted(nodes), 2))
        holders: dict[int, list[set[int]]] = {}
        for _, nodes in layers:
            for node in nodes:
                holders.setdefault(node, []).append(nodes)
        made = []
        for (a, b), n in sorted(shared.items(), key=lambda item: (-item[1], item[0])):
            if n < 2:
                break
            both = [nodes for nodes in holders[a] if a in nodes and b in nodes]
            if len(both) > 1:
                for nodes in both:
                    nodes -= {a, b}
                    nodes.add(size + len(made))
                made.append((a, b))
        if not made:
            break
        rounds.append(np.array(made))
        size += len(made)
    found: list[list[int]] = [[] for _ in queries]
    for i, nodes in layers:
        found[i] += sorted(nodes)
    sizes = [len(nodes) for nodes in found]
    return SharedSums(n_terms, rounds, np.concatenate(found).astype(np.int64), np.cumsum([0, *sizes[:-1]]))


def query_terms(texts: pa.Array) -> list[np.ndarray]:
    """Hashes of the terms of each text, repeats included."""
    found = []
    for block in text_blocks(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
        terms = words(block, fold=True, gaps=GAPS)
        found += np.split(terms.hashes, terms.starts[1:-1])
    return found


def term_counts(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """id, ``n`` terms in the text, and which of the sorted ``terms`` occur how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            found = words(block, fold=True, gaps=GAPS)
            at = np.minimum(np.searchsorted(terms, found.hashes), len(terms) - 1)
            hit = terms[at] == found.hashes
            pairs, times = np.unique(found.rows()[hit] * len(terms) + at[hit], return_counts=True)
            rows, which = np.divmod(pairs, len(terms))
            ends = pa.array(np.searchsorted(rows, np.arange(len(block) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (which, times)]
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(found.counts()), *lists], ["id", "n", "terms", "times"])

    return docs.mapInArrow(count, "id long, n long, terms array<int>, times array<int>")


class BestOf:
    """The ``k`` highest scores of each query so far; equal scores go to the smaller id."""

    def __init__(self, n_queries: int, k: int):
        self.k, self.least = k, np.ones(n_queries, np.int64)
        self.queries = self.scores = self.ids = np.zeros(0, np.int64)

    def add(self, totals: np.ndarray, ids: np.ndarray) -> None:
        queries, docs = np.nonzero(totals >= self.least[:, None])
        if not len(queries):
            return
        scores = np.concatenate([self.scores, totals[queries, docs]])
        queries, ids = np.concatenate([self.queries, queries]), np.concatenate([self.ids, ids[docs]])
        order = np.lexsort((ids, -scores, queries))
        queries = queries[order]
        place = np.arange(len(queries)) - np.searchsorted(queries, queries)
        order = order[place < self.k]
        self.queries, self.scores, self.ids = queries[place < self.k], scores[order], ids[order]
        full = place[place < self.k] == self.k - 1
        self.least[self.queries[full]] = self.scores[full]


def _search(docs: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """The best documents of some queries: ``query``, its place in the table, id and score."""
    hashes = query_terms(queries["text"].combine_chunks())
    terms = np.unique(np.concatenate(hashes))
    asked = np.flatnonzero([len(h) > 0 for h in hashes])
    plan = share_sums([Counter(np.searchsorted(terms, hashes[i]).tolist()) for i in asked], len(terms))
    counted = saved_table(term_counts(docs, terms))
    n_docs, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(terms), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestOf(len(asked), k)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                ids, n, which, times = batch.slice(at, DOCS_AT_ONCE).columns
                rows = np.repeat(np.arange(len(ids)), which.value_lengths().to_numpy())
                which, times = which.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
                size = 25 + 75 * n.to_numpy() * n_docs // max(length, 1)
                scores = np.zeros((len(terms), len(ids)), np.int64)
                scores[which, rows] = weights[which] * (UNIT * times // (1000 * times + 8 * size[rows]))
                best.add(plan.totals(scores), ids.to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(asked[best.queries]), pa.array(best.ids), pa.array(best.scores)], ["query", "id", "score"])

    return counted.where("id IS NOT NULL AND size(terms) > 0").mapInArrow(rank, "query long, id long, score long")


def ranked_search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = TOP,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents of each query: its id, ``rank`` from 1, the document's id and ``score``.

    Every document is scored for every query.  A term counts more the fewer documents hold it,
    and less in longer documents; a query's repeats count as often as they occur.  Only A to Z
    ignore case.  Documents without any term of the query are not listed.  Equal scores are
    ranked by ascending id.

    Queries with a null text, or none of a term, find nothing.  Of several texts for one query
    id the smallest counts.  Documents without an id count in the statistics but can't be
    listed; rows that repeat an id are listed each.  Other columns are ignored.  The queries
    are taken in blocks of bounded size, with one pass over the documents each.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    asked = queries.where(F.col(query_text_col).isNotNull()).groupBy(F.col(query_col).alias("query id")).agg(F.min(query_text_col).alias("text"))
    asked = saved(asked.where(F.col("text").rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]")))
    n, chars = asked.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = math.ceil(max(n / QUERIES_AT_ONCE, chars / QUERY_CHARS_AT_ONCE))
    found = []
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("query id"), F.lit(blocks)) == block).toArrow()
        if some.num_rows:
            names = docs.sparkSession.createDataFrame(some.select(["query id"]).append_column("query", pa.array(range(some.num_rows), pa.int64())))
            found.append(saved(_search(texts, some, k)).join(F.broadcast(names), "query").drop("query"))
    if not found:
        empty = asked.select("query id", F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score"))
        found = [empty.where(F.lit(False))]
    place = F.row_number().over(Window.partitionBy("query id").orderBy(F.desc("score"), "id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.select(F.col("query id").alias(query_col), "rank", F.col("id").alias(id_col), "score")

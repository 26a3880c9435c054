"""Substring deduplication: passages that an earlier document already has are removed.

Windows of words are examined level by level, each twice as long as the last.  A window can
only repeat if the shorter windows inside it do, so the first level looks at half-length
windows, and only few of them: every full window is represented by the one of its
half-length windows with the smallest hash, which copies of a passage choose alike.  Full
windows are built only where that one repeats.

Texts that repeat an earlier one word for word are settled before any full window is built.

Equal windows of one task are reduced to the smallest document before the shuffle, so a
passage that very many documents share reaches its group as one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.llm.documents import saved
from reelgraph.llm.text_blocks import Block, mix, ragged, text_blocks, window_hashes, words

WINDOW_WORDS = 13


def sliding(op, values: np.ndarray, width: int) -> np.ndarray:
    """``op`` (a minimum or maximum) over each run of ``width`` values, by doubling."""
    covered = 1
    while covered * 2 <= width:
        values = op(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return op(values[: len(values) - rest], values[rest:]) if rest else values


def representatives(hashes: np.ndarray, left: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Half-length windows, the smallest of them in each full window, and whether that one fits.

    ``left`` counts the words from each one to the end of its text.
    """
    half = width // 2
    parts = window_hashes(hashes, half)
    least = sliding(np.minimum, parts, width - half + 1)
    return parts, least, left[: len(least)] >= width


def shared_in_block(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each window also occurs in a smaller document of the block, and in any other."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    begins = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
    sizes = np.diff(np.append(begins, len(hashes)))
    smallest = np.repeat(ids[begins], sizes)
    largest = np.repeat(ids[begins + sizes - 1], sizes)
    later, shared = np.empty(len(ids), bool), np.empty(len(ids), bool)
    later[order], shared[order] = ids > smallest, smallest != largest
    return later, shared


# ``place`` is twice the window's first word, plus 1 if an earlier document of the same block
# has the window.  Three numbers a row keep the shuffle small.
WINDOWS = "window long, id long, place long"
PLACE, LATER = "shiftright(place, 1)", "(place & 1) > 0"


def _batch(places: np.ndarray, hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """One row per window: its hash, document and place.

    Where the block has settled a window, a hash of its own spreads the row over all tasks.
    """
    rows = rows[places]
    later, _ = shared_in_block(hashes, ids[rows])
    own = mix(ids[rows].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + places.astype(np.uint64))
    marked = (places - starts[rows]) * 2 + later
    hashes = np.where(later, own, hashes).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(ids[rows]), pa.array(marked)], ["window", "id", "place"])


def word_sequences(docs: DataFrame) -> DataFrame:
    """The length of each text in words and a hash of all of them in order."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            found = words(block)
            places = np.arange(len(found.hashes)) - found.starts[found.rows()]
            sums = np.concatenate([[0], np.cumsum(mix(found.hashes + mix(places.astype(np.uint64))))]).astype(np.uint64)
            prints = np.diff(sums[found.starts]).view(np.int64)
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(found.counts()), pa.array(prints)], ["id", "n_words", "print"])

    return docs.mapInArrow(sign, "id long, n_words long, print long")


def later_copies(docs: DataFrame, width: int) -> DataFrame:
    """Ids of texts of ``width`` words or more that an earlier document has word for word."""
    signed = saved(word_sequences(docs).where(F.col("n_words") >= width))
    first = signed.groupBy("n_words", "print").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return signed.join(first, ["n_words", "print"]).where("id <> first").select("id").distinct()


def _row_places(block: Block, name: str, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word places listed per row, as places in the block; and the rows that list a place below 0."""
    lists = block.column(name)
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows, places = np.repeat(np.arange(len(block)), sizes), lists.flatten().to_numpy(zero_copy_only=False)
    return (places + starts[rows])[places >= 0], rows[places < 0]


def half_windows(docs: DataFrame, width: int) -> DataFrame:
    """The half-length windows that represent the full windows of each text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            found = words(block)
            if len(found.hashes) < width:
                continue
            rows = found.rows()
            left = found.starts[rows + 1] - np.arange(len(rows))
            parts, least, fits = representatives(found.hashes, left, width)
            reach = width - width // 2
            named = np.zeros(len(least) + 2 * reach, np.uint64)
            named[reach : reach + len(least)][fits] = least[fits]
            places = np.flatnonzero(sliding(np.maximum, named, reach + 1)[: len(parts)] == parts)
            ids = block.column("id").to_numpy()[rows[places]]
            # A text that repeats itself needs each window once.
            order = np.lexsort((ids, parts[places]))
            hashes, ids = parts[places][order], ids[order]
            new = np.append(True, (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1]))[: len(ids)]
            order = np.argsort(ids[new], kind="stable")
            hashes, ids = hashes[new][order], ids[new][order]
            later, shared = shared_in_block(hashes, ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(ids), pa.array(later), pa.array(shared)], ["window", "id", "later", "shared"]
            )

    return docs.mapInArrow(find, "window long, id long, later boolean, shared boolean")


def full_windows(docs: DataFrame, width: int) -> DataFrame:
    """Full windows of each text whose representative is listed in ``halves``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            found = words(block)
            if len(found.hashes) < width:
                continue
            rows = found.rows()
            left = found.starts[rows + 1] - np.arange(len(rows))
            parts, least, fits = representatives(found.hashes, left, width)
            lists = block.column("halves")
            owners = np.repeat(np.arange(len(block)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            listed = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64) + mix(owners.astype(np.uint64))
            extended = fits & np.isin(least + mix(rows[: len(least)].astype(np.uint64)), listed)
            places = np.flatnonzero(extended)
            yield _batch(places, window_hashes(found.hashes, width)[places], block.column("id").to_numpy(), found.starts, rows)

    return docs.mapInArrow(find, WINDOWS)


def without_passages(docs: DataFrame, width: int) -> DataFrame:
    """The texts without the words covered by windows that begin at ``places``.

    A place below 0 stands for every window of the text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            found = words(block)
            change = np.zeros(len(found.hashes) + 1, np.int64)
            places, whole = _row_places(block, "places", found.starts)
            np.add.at(change, places, 1)
            np.add.at(change, places + width, -1)
            np.add.at(change, found.starts[whole], 1)
            np.add.at(change, found.starts[whole + 1], -1)
            stays = np.cumsum(change[:-1]) == 0
            begins, sizes = found.begins[stays], (found.ends - found.begins)[stays]
            data = np.append(block.data, np.uint8(0x20))[ragged(begins, sizes + 1)]
            data[np.cumsum(sizes + 1) - 1] = 0x20
            kept = np.concatenate([[0], np.cumsum(stays)])[found.starts]
            ends = np.concatenate([[0], np.cumsum(sizes + 1)])[kept]
            whole = data.tobytes()
            texts = [whole[a : max(a, b - 1)] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(found.counts()), pa.array(found.counts() - np.diff(kept)), pa.array(texts, pa.binary())],
                ["id", "n_words", "n_removed", "text"],
            )

    return docs.mapInArrow(cut, "id long, n_words long, n_removed long, text binary")


def remove_repeated_passages(
    docs: DataFrame, width: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``n_words``, ``n_removed`` and ``text`` without repeated passages.

    A word goes when some window of ``width`` words around it also begins in a document with
    a smaller id; windows are judged on the whole input, not on what is left of it.  The words
    that stay are joined by single spaces.  A null text has no words.  Rows that repeat an id
    count as one document.  Rows without an id have no place in the order and are left out.
    Columns other than id and text are ignored.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")
    )
    first = F.min("id").over(Window.partitionBy("window"))

    def by_document(windows: DataFrame, repeated: Column) -> DataFrame:
        found = windows.select("id", F.expr(PLACE).cast("int").alias("place"), repeated.alias("repeated"))
        return found.where("repeated").groupBy("id").agg(F.collect_set("place").alias("places"))

    copies = saved(later_copies(rows, width))
    # Rows that their own block has settled are dealt out by document instead of meeting again.
    same = Window.partitionBy("window", F.when(F.col("later"), F.col("id")))
    halves = half_windows(rows, width).select(
        "id", "window", (F.col("shared") | (F.min("id").over(same) != F.max("id").over(same))).alias("repeated")
    )
    short = halves.where("repeated").groupBy("id").agg(F.collect_set("window").alias("halves")).join(copies, "id", "left_anti")
    long = by_document(full_windows(rows.join(short, "id"), width), F.expr(LATER) | (first < F.col("id")))
    long = long.unionByName(copies.select("id", F.expr("array(-1)").alias("places")))
    found = without_passages(rows.join(long, "id", "left"), width)
    return found.select(F.col("id").alias(id_col), "n_words", "n_removed", F.col("text").cast("string").alias("text"))

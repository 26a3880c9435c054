"""Whole texts as flat byte blocks, and their words as 64-bit hashes.

Operators that look at every word of a corpus run inside ``mapInArrow``.  The texts
of an Arrow batch already lie end to end in one buffer, so words are found and hashed
with a few numpy passes over that buffer instead of one Python object per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_RANDOM = np.random.default_rng(0x5EED)
_BYTE_CODES = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64, kept for the next block."""
    table = _powers.get(int(base))
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = _powers[int(base)] = np.multiply.accumulate(table)
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits, in place."""
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(32)
    return values


@dataclass
class Block:
    """Some rows of a batch: their columns, and their texts end to end in ``data``.

    The text of row ``i`` is ``data[offsets[i]:offsets[i + 1]]``.
    """

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def column(self, name: str) -> pa.Array:
        return self.rows.column(self.rows.schema.get_field_index(name))

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


def text_blocks(
    batches: Iterator[pa.RecordBatch], text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> Iterator[Block]:
    """Cut batches into blocks of at most ``block_bytes`` of text; a longer text is one block."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(text_col))
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            last = int(np.searchsorted(ends, ends[row] + block_bytes, side="right")) - 1
            last = min(max(last, row + 1), len(texts))
            yield Block(
                batch.slice(row, last - row),
                data[ends[row] : ends[last]],
                ends[row : last + 1] - ends[row],
            )
            row = last


def piece_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, fold: bool) -> np.ndarray:
    """A 64-bit hash of each ``data[begin:end]``; ``fold`` ignores the case of A to Z."""
    codes = _BYTE_CODES
    if fold:
        codes = codes.copy()
        codes[65:91] = codes[97:123]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _power_table(_BASE, len(data)), out=sums[1:])
    # Sums of a piece carry a factor base ** begin; take it out so that place doesn't matter.
    hashes = (sums[ends] - sums[begins]) * _power_table(_BASE_INVERSE, len(data) + 1)[begins]
    return mix(hashes)


@dataclass
class Words:
    """The words of a block: hashes, byte spans, and the first word of each row."""

    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    starts: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts())


def word_spans(block: Block, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends in the block's data; ``gaps`` marks the bytes between words."""
    inside = ~gaps[block.data]
    edge = np.zeros(len(inside) + 1, bool)  # a text's first byte starts a new word
    edge[block.offsets] = True
    before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    begins = np.flatnonzero(inside & (~before | edge[:-1]))
    return begins, np.flatnonzero(inside & (~after | edge[1:])) + 1


def words(block: Block, fold: bool = False, gaps: np.ndarray = SPACE) -> Words:
    begins, ends = word_spans(block, gaps)
    return Words(
        piece_hashes(block.data, begins, ends, fold),
        begins,
        ends,
        np.searchsorted(begins, block.offsets),
    )


def punctuation_cuts(data: np.ndarray) -> np.ndarray:
    """Places where an ASCII letter meets punctuation that starts a token of its own.

    An apostrophe may belong to a contraction and ``<|>`` to a special token, so these stay.
    """
    mark, letter = np.zeros(256, bool), np.zeros(256, bool)
    mark[[ord(c) for c in "!\"#$%&()*+,-./:;=?@[]^_`{}~"]] = True
    letter[65:91] = letter[97:123] = True
    return np.flatnonzero(mark[data[1:]] & letter[data[:-1]]) + 1


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words, by doubling; it starts at the word of its index."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    out, covered = None, 0
    level, length = hashes, 1
    rest = width
    while rest:
        if rest & 1:
            if out is None:
                out, covered = level, length
            else:
                size = min(len(out), len(level) - covered)
                out = out[:size] * _power_table(_BASE, length + 1)[length] + level[covered : covered + size]
                covered += length
        rest >>= 1
        if rest:
            level = level[:-length] * _power_table(_BASE, length + 1)[length] + level[length:]
            length *= 2
    return mix(out[: len(hashes) - width + 1].copy())


def ragged(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices begin, begin + 1, ... of every run, run after run."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(begins - (ends - lengths), lengths)

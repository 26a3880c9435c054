"""Byte-level BPE encoding and decoding with a segment tree over pair ranks.

A text is split by a pattern into pieces, and the bytes of a piece are merged pair by
pair: always the pair of lowest rank, the leftmost of equals.  The leaves of a segment tree
hold the ranks of adjacent pairs, so its root names the next merge, and each merge updates
the few leaves around it in logarithmic time.  Many pieces of one width are merged at once,
one numpy row each.  A long piece has a tree of its own, in which all places of the root's pair
are merged in one pass: pairs that arise from a merge always have a higher rank.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.pieces import PieceTokens, row_counts
from reelgraph.llm.text_blocks import Block, piece_hashes, punctuation_cuts, ragged, text_blocks

# How byte-level tokenizers split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.iinfo(np.int64).max
ROWS_AT_ONCE = 20_000
LONG_PIECE = 512
MOST_CHUNKS = 300_000  # that a worker remembers


def printable_bytes() -> list[str]:
    """The character that stands for each byte in the vocabulary.

    Visible Latin-1 characters stand for themselves, the others for 256 and on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class ByteBpe:
    """Vocabulary and merges of a tokenizer file, as arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocab = content["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        letters = printable_bytes()
        self.byte_ids = np.array([vocab[c] for c in letters], np.int64)
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = np.append(pairs[order], NONE), np.append(order, 0)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        byte_of = {c: b for b, c in enumerate(letters)}
        spelled = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items()}
        spelled |= {i: token.encode() for token, i in self.special.items()}
        texts = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.places = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(texts), np.uint8)
        self.pattern = regex.compile(PATTERN)
        marks = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.marks = regex.compile(f"({marks})") if marks else None

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or ``NONE`` where it never merges."""
        wanted = left << 32 | right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NONE)

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The ids of each piece."""
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        widths = np.left_shift(1, np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64))
        for width in np.unique(widths).tolist():
            members = np.flatnonzero(widths == width)
            if width >= LONG_PIECE:
                for i in members.tolist():
                    out[i] = self._merge_long(pieces[i], width)
                continue
            step = max(1, ROWS_AT_ONCE * 16 // width)
            for at in range(0, len(members), step):
                some = members[at : at + step]
                symbols, left = self._merge_rows([pieces[i] for i in some], lengths[some], width)
                for i, row, keep in zip(some.tolist(), symbols, left):
                    out[i] = row[keep]
        return out

    def _merge_rows(self, pieces: list[bytes], lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of each piece after all merges, and which of them are left."""
        n = len(pieces)
        filled = np.arange(width) < lengths[:, None]
        symbols = np.zeros((n, width + 1), np.int64)
        symbols[:, :width][filled] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        # Neighbours by place; place ``width`` means none.
        after = np.broadcast_to(np.arange(1, width + 2), (n, width + 1)).copy()
        after[np.arange(n), lengths - 1] = width
        before = np.broadcast_to(np.arange(-1, width), (n, width + 1)).copy()
        before[:, 0] = width
        tree = np.full((n, 2 * width), NONE, np.int64)
        rank = self.pair_ranks(symbols[:, : width - 1], symbols[:, 1:width])
        fits = (rank != NONE) & filled[:, 1:]
        tree[:, width : 2 * width - 1][fits] = (rank * width + np.arange(width - 1))[fits]
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        alive = filled
        rows = np.flatnonzero(tree[:, 1] != NONE)
        while len(rows):
            best = tree[rows, 1]
            here = best % width
            gone = after[rows, here]
            following = after[rows, gone]
            symbols[rows, here] = self.merged[best // width]
            alive[rows, gone] = False
            after[rows, here] = following
            before[rows, following] = here
            leading = before[rows, here]
            # The pair to the left, the merged pair's own place, and the place that is gone.
            places = np.stack([leading, here, gone])
            ranks = np.full(places.shape, NONE, np.int64)
            pair = self.pair_ranks(symbols[rows, here], symbols[rows, following])
            ranks[1] = np.where((following < width) & (pair != NONE), pair, NONE)
            pair = self.pair_ranks(symbols[rows, leading], symbols[rows, here])
            ranks[0] = np.where((leading < width) & (pair != NONE), pair, NONE)
            known = ranks != NONE
            values = np.where(known, np.where(known, ranks, 0) * width + places, NONE)
            # Without a left neighbour, write the place's own value twice instead.
            values[0] = np.where(leading < width, values[0], values[1])
            places[0] = np.where(leading < width, leading, here)
            nodes = places + width
            tree[rows, nodes] = values
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
            rows = rows[tree[rows, 1] != NONE]
        return symbols[:, :width], alive

    def _merge_long(self, piece: bytes, width: int) -> np.ndarray:
        """The ids of one piece, whose tree has ``width`` leaves."""
        symbols = np.append(self.byte_ids[np.frombuffer(piece, np.uint8)], 0)
        end = len(piece)  # stands for no neighbour
        after, before = np.arange(1, end + 2), np.arange(-1, end)
        before[0] = end
        alive = np.ones(end, bool)
        tree = np.full(2 * width, NONE, np.int64)
        tree[width : width + end - 1] = self.pair_ranks(symbols[: end - 1], symbols[1:end])
        level = width
        while level > 1:
            tree[level // 2 : level] = np.minimum(tree[level : 2 * level : 2], tree[level + 1 : 2 * level : 2])
            level //= 2
        while tree[1] != NONE:
            rank, nodes = tree[1], np.array([1])
            while nodes[0] < width:  # down to all leaves of this rank
                nodes = np.stack([2 * nodes, 2 * nodes + 1], axis=1).ravel()
                nodes = nodes[tree[nodes] == rank]
            here = nodes - width
            # Of places in a row that overlap, as in "aaaa", every second one from the left merges.
            starts = np.append(True, after[here[:-1]] != here[1:])
            first = np.flatnonzero(starts)[np.cumsum(starts) - 1]
            here = here[(np.arange(len(here)) - first) % 2 == 0]
            gone = after[here]
            following = after[gone]
            symbols[here] = self.merged[rank]
            alive[gone] = False
            after[here] = following
            before[following] = here
            touched = np.unique(np.append(here, before[here]))
            touched = touched[touched < end]
            beside = after[touched]
            ranks = np.where(beside < end, self.pair_ranks(symbols[touched], symbols[beside]), NONE)
            nodes = np.concatenate([touched, gone]) + width
            tree[nodes] = np.concatenate([ranks, np.full(len(gone), NONE)])
            while nodes[0] > 1:
                nodes = np.unique(nodes >> 1)
                tree[nodes] = np.minimum(tree[2 * nodes], tree[2 * nodes + 1])
        return symbols[:end][alive]

    def encode(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks, and how many each has."""
        known: dict[bytes, int] = {}
        parts: list[int] = []
        counts = np.zeros(len(chunks), np.int64)
        specials: dict[int, int] = {}
        for i, chunk in enumerate(chunks):
            text, first = chunk.decode(), len(parts)
            for piece in self.marks.split(text) if self.marks and b"<" in chunk else (text,):
                if piece in self.special:
                    parts.append(known.setdefault(b"\0special" + piece.encode(), len(known)))
                    specials[parts[-1]] = self.special[piece]
                else:
                    parts.extend(known.setdefault(x.encode(), len(known)) for x in self.pattern.findall(piece))
            counts[i] = len(parts) - first
        merged = self.merge(list(known))
        for place, name in specials.items():
            merged[place] = np.array([name])
        sizes = np.fromiter(map(len, merged), np.int64, len(merged))
        flat = np.concatenate([*merged, np.zeros(0, np.int64)])
        used = np.array(parts, np.int64)
        ids = flat[ragged((np.cumsum(sizes) - sizes)[used], sizes[used])]
        return ids.astype(np.uint32), row_counts(sizes[used], np.concatenate([[0], np.cumsum(counts)]))

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of the ids in UTF-8; bytes that form no character become U+FFFD."""
        joined = self.letters[ragged(self.places[ids], self.sizes[ids])].tobytes()
        return joined.decode("utf-8", "replace").encode()


@functools.cache  # a worker keeps its pieces from one task to the next
def loaded(path: str) -> tuple[ByteBpe, PieceTokens]:
    tokenizer = ByteBpe(path)
    return tokenizer, PieceTokens(tokenizer.encode, MOST_CHUNKS)


def chunk_spans(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begins and ends of chunks that can be encoded alone, and the first chunk of each row.

    A chunk begins at a space with a visible ASCII character on either side, or at punctuation
    after a letter: no piece of the pattern reaches across its left edge.
    """
    data = block.data
    visible = np.zeros(256, bool)
    visible[0x21:0x7F] = True
    seen = visible[data]
    cut = data == 0x20
    beside = np.zeros(len(data), bool)
    beside[1:] |= seen[:-1]
    beside[:-1] |= seen[1:]
    # The character on the other side of a text's border belongs to another text.
    starts = block.offsets[:-1][np.diff(block.offsets) > 0]
    ends = block.offsets[1:][np.diff(block.offsets) > 0] - 1
    lonely = ends[ends > 0]
    beside[lonely] = seen[lonely - 1] & ~np.isin(lonely, starts)
    cut &= beside
    cut[punctuation_cuts(data)] = True
    cut[starts] = True
    begins = np.flatnonzero(cut)
    return begins, np.append(begins[1:], len(data)), np.searchsorted(begins, block.offsets)


def map_token_ids(
    docs: DataFrame, tokenizer_path: str, columns: dict, keep: tuple[str, ...] = ("doc_id",), text_col: str = "text"
) -> DataFrame:
    """One row per document: the columns ``keep`` and ``columns`` computed from its token ids.

    ``columns`` maps a name to its SQL type and a function of the tokenizer, the array of ids
    and the text's bytes.  A null text counts as empty and has no ids.  Other columns are
    ignored; an empty table gives an empty result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, pieces = loaded(tokenizer_path)
        for block in text_blocks(batches, "text to encode"):
            begins, ends, starts = chunk_spans(block)
            ids, lengths = pieces(piece_hashes(block.data, begins, ends, False), block.data, begins, ends)
            rows = np.split(ids, np.cumsum(row_counts(lengths, starts))[:-1])
            made = [pa.array([make(tokenizer, row, block.text(i)) for i, row in enumerate(rows)]) for _, make in columns.values()]
            yield pa.RecordBatch.from_arrays([*block.rows.columns[: len(keep)], *made], [*keep, *columns])

    kinds = dict(docs.dtypes)
    schema = ", ".join([f"`{c}` {kinds[c]}" for c in keep] + [f"{name} {kind}" for name, (kind, _) in columns.items()])
    rows = docs.select(*keep, F.col(text_col).cast("binary").alias("text to encode"))
    return rows.mapInArrow(encode, schema)

"""Tokens of text pieces, looked up by hash.

A tokenizer that never joins characters across certain borders can encode the pieces
between them one by one.  Texts repeat their pieces, so each distinct piece of a task is
encoded once and the rest is array look-ups.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from reelgraph.llm.text_blocks import ragged

MOST_PIECES = 1_000_000


def as_runs(lists: list) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids as one array and the length of each list."""
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    flat = np.fromiter((x for ids in lists for x in ids), np.uint32, int(lengths.sum()))
    return flat, lengths


class PieceTokens:
    """Token ids of pieces; ``encode`` takes the bytes of new ones and returns ids and lengths.

    The store is emptied when it holds ``most`` pieces, which bounds its memory.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], most: int = MOST_PIECES):
        self.encode, self.most = encode, most
        self.clear()

    def clear(self) -> None:
        self.places: dict[int, int] = {}
        self.begins = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def add(self, hashes: list[int], pieces: list[bytes]) -> None:
        ids, lengths = self.encode(pieces)
        first = len(self.places)
        self.places.update(zip(hashes, range(first, first + len(hashes))))
        self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])

    def __call__(self, hashes: np.ndarray, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids, piece after piece, and how many each piece has."""
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        if len(self.places) + len(keys) > self.most:
            self.clear()
        new = [i for i, key in enumerate(keys) if key not in self.places]
        if new:
            spans = zip(begins[first[new]].tolist(), ends[first[new]].tolist())
            whole = data.tobytes()
            self.add([keys[i] for i in new], [whole[b:e] for b, e in spans])
        places = np.fromiter(map(self.places.__getitem__, keys), np.int64, len(keys))[which]
        lengths = self.lengths[places]
        return self.ids[ragged(self.begins[places], lengths)], lengths


def row_counts(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Ids of each row, from those of its pieces ``starts[i]:starts[i + 1]``."""
    sums = np.concatenate([[0], np.cumsum(lengths)])
    return np.diff(sums[starts])

"""Spelling variants: rare words that are one edit away from a much more frequent one.

Two words differ by one inserted, deleted or replaced character exactly when the length of
their common prefix plus that of their common suffix reaches the longer length minus one.  Words
are laid out as padded matrices of code points, and whole blocks of them are compared column by
column.

One edit leaves the first or the second half of a word as it is, so only words of like length
that share a half are compared.  Shared halves with very many words are cut into blocks, and
every two blocks meet in one task.  Tasks return one row for each word, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.documents import saved, saved_table

LETTERS = r"A-Za-z\x{C0}-\x{FF}"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH = 7
LEAST_TIMES = 2
TIMES_MORE = 10  # how much more frequent the usual form must be
BLOCK_LETTERS = 50_000  # words of a half are cut into blocks of about so many letters
ROWS_AT_ONCE = 30_000  # about how many words a task takes at a time
SMALL_GROUPS = 64  # groups are compared together until they have so many words
CELLS_AT_ONCE = 1 << 19


def word_counts(docs: DataFrame, text_col: str = "text", least: int = LEAST_LENGTH) -> DataFrame:
    """``word`` and how often it occurs, ``n``: runs of at least ``least`` letters, A to Z in lower case."""
    runs = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))).alias("run"))
    counted = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))


def shared_halves(words: DataFrame) -> DataFrame:
    """Each word under the halves by which its near words are found, and the blocks they meet in.

    ``size`` is the length of the shorter words of a group; its longer ones have one letter more.
    """
    length = F.length("word")
    halves = words.select("*", F.explode(F.array(length, length - 1)).alias("size")).where("size > 0")
    first = F.call_function("div", F.col("size"), F.lit(2)).cast("int")
    sides = F.array(
        F.struct(F.lit(True).alias("prefix"), F.xxhash64(F.substring("word", F.lit(1), first)).alias("half")),
        F.struct(F.lit(False).alias("prefix"), F.xxhash64(F.substring("word", F.lit(1) + length - (F.col("size") - first), length)).alias("half")),
    )
    rows = halves.select("word", "n", "size", F.inline(sides))
    key = ["size", "prefix", "half"]
    letters = F.count(F.lit(1)) * F.col("size")
    large = saved_table(rows.groupBy(*key).agg(F.ceil(letters / BLOCK_LETTERS).cast("int").alias("blocks")).where("blocks > 1"))
    rows = rows.join(large, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.select("word", "n", *key, "own", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"))


def _common(columns: np.ndarray, begin: int, end: int) -> np.ndarray:
    """How many leading columns two words have in common, for rows ``begin:end`` against all."""
    alike = np.ones((end - begin, columns.shape[1]), bool)
    length = np.zeros(alike.shape, np.uint16 if len(columns) < 1 << 16 else np.uint32)
    for column in columns:
        alike &= column[begin:end, None] == column
        if not alike.any():
            break
        length += alike
    return length


def near_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of different words one edit apart, each pair once, and the length of their common prefix."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    width = int(sizes.max())
    points = np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)
    _, codes = np.unique(points, return_inverse=True)
    codes = codes.reshape(points.shape).astype(np.uint8 if codes.max() < 256 else np.uint32)
    from_left = np.ascontiguousarray(codes.T)
    shift = (np.arange(width) + sizes[:, None]) % width  # the last letter comes to stand last
    from_right = np.ascontiguousarray(np.take_along_axis(codes, shift, axis=1).T[::-1])
    found = []
    step = max(1, CELLS_AT_ONCE // len(words))
    for begin in range(0, len(words), step):
        end = min(begin + step, len(words))
        prefix = _common(from_left, begin, end)
        needed = np.maximum(sizes[begin:end, None], sizes) - 1
        a, b = np.nonzero(prefix + _common(from_right, begin, end) >= needed)
        later = a + begin < b
        found.append((a[later] + begin, b[later], prefix[a[later], b[later]].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _compared(table: pa.Table) -> pa.Table:
    """Near words within each group: for each word their number and the most frequent one."""
    columns = {name: table[name].to_numpy() for name in ("n", "size", "prefix", "half", "own", "p", "q")}
    order = np.lexsort([columns[name] for name in ("q", "p", "half", "prefix", "size")])
    columns = {name: values[order] for name, values in columns.items()}
    words = table["word"].take(pa.array(order)).to_pylist()
    key = np.stack([columns[name].astype(np.int64) for name in ("size", "prefix", "half", "p", "q")])
    begins = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0)))
    sizes = np.diff(np.append(begins, len(words)))
    group = np.repeat(np.arange(len(begins)), sizes)
    rows = np.flatnonzero(sizes[group] > 1)
    ends = np.flatnonzero(np.append(group[rows][1:] != group[rows][:-1], True)) + 1 if len(rows) else rows
    pairs, at = [], 0
    for end in ends.tolist():
        if end - at >= SMALL_GROUPS or end == len(rows):
            some = rows[at:end]
            a, b, prefix = near_pairs([words[i] for i in some.tolist()])
            a, b = some[a], some[b]
            size = columns["size"][a]
            lengths = np.array([[len(words[i]), len(words[j])] for i, j in zip(a.tolist(), b.tolist())]).reshape(-1, 2)
            # A pair counts where its shorter word sets the size, and under one half only.
            fits = (group[a] == group[b]) & (lengths.min(axis=1) == size) & ((prefix >= size // 2) == columns["prefix"][a])
            fits &= (columns["p"][a] == columns["q"][a]) | (columns["own"][a] != columns["own"][b])
            pairs.append(np.stack([a[fits], b[fits]]))
            at = end
    a, b = np.concatenate([*pairs, np.zeros((2, 0), np.int64)], axis=1)
    word, near = np.append(a, b), np.append(b, a)
    rank = np.zeros(len(words), np.int64)
    seen = sorted(np.unique(near).tolist(), key=lambda i: (-columns["n"][i], words[i]))
    rank[seen] = np.arange(len(seen))
    order = np.lexsort((rank[near], word))
    word, first, times = np.unique(word[order], return_index=True, return_counts=True)
    best = near[order][first]
    return pa.table(
        {
            "word": pa.array([words[i] for i in word.tolist()], pa.string()),
            "n_near": pa.array(times, pa.int64()),
            "near": pa.array([words[i] for i in best.tolist()], pa.string()),
            "near_n": pa.array(columns["n"][best], pa.int64()),
        }
    )


def near_words(words: DataFrame) -> DataFrame:
    """For each of the different ``word``s, counted as ``n``, that has near words: ``n_near``, ``near`` and ``near_n``.

    ``near`` is the most frequent of them, of equals the first in code-point order.
    """
    rows = saved(shared_halves(words))
    tasks = max(1, rows.count() // ROWS_AT_ONCE)
    task = F.pmod(F.xxhash64("size", "prefix", "half", "p", "q"), F.lit(tasks)).alias("task")
    found = rows.groupBy(task).applyInArrow(_compared, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best["near"].alias("near"), (-best["less"]).alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the chain of forms ends.  Each round doubles the steps taken."""
    roots = saved(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        roots = roots.join(further, "root", "left")
        roots = saved(roots.select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")))
    return roots.drop("moved")


def spelling_variants(words: DataFrame, times_more: int = TIMES_MORE) -> DataFrame:
    """One row per word: ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has ``word`` and its count ``n``; words must be different and not null.  A word's
    form is its most frequent near word, if that is at least ``times_more`` times as frequent as
    the word, else null.  ``root`` is the last form reached from the word, or the word itself.
    An empty table gives an empty result.
    """
    words = saved(words.select("word", F.col("n").cast("long").alias("n")))
    usual = F.col("near_n") >= times_more * F.col("n")

    def where_usual(column: str) -> Column:
        return F.when(usual, F.col(column))

    found = words.join(near_words(words), "word", "left")
    found = saved(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), where_usual("near").alias("form"), where_usual("near_n").alias("form_n")))
    return found.join(last_forms(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def variants_in_texts(docs: DataFrame, text_col: str = "text", least: int = LEAST_LENGTH, times: int = LEAST_TIMES) -> DataFrame:
    """Spelling variants among the words of at least ``least`` letters that occur ``times`` or more.

    Words are counted over all whole texts; null texts have none, and other columns are ignored.
    """
    return spelling_variants(word_counts(docs, text_col, least).where(F.col("n") >= times))

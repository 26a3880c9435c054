"""Language identification with a small convolutional network over bytes.

A text is cut into windows of fixed length.  Filters of two, three and four bytes slide over
a window, each keeps its highest response, and a softmax layer turns these into language
probabilities.  A text's probabilities are the mean of its windows'.  The network is trained
in numpy on the driver, on a bounded sample of windows of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from reelgraph.llm.documents import saved_table
from reelgraph.llm.text_blocks import Block, text_blocks

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8  # of each width, and more for many languages
WINDOWS_PER_LANGUAGE = 1_500  # about how many windows of each language are trained on
MOST_WINDOWS = 200_000  # of all languages together
EPOCHS = 8
UNKNOWN = "und"

# Case, digits and signs say little of the language: letters are folded, the rest is a space.
FOLDED = np.full(256, 32, np.uint8)
FOLDED[97:123] = FOLDED[65:91] = np.arange(97, 123)
FOLDED[128:] = np.arange(128, 256)


@dataclass
class ByteNetwork:
    """``filters[width]`` holds one row of responses for each offset and byte."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def peaks(self, windows: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """The highest response of every filter in each window, and where it is."""
        best, where = [], {}
        for width, table in self.filters.items():
            steps = windows.shape[1] - width + 1
            response = table[0][windows[:, :steps]]
            for i in range(1, width):
                response += table[i][windows[:, i : i + steps]]
            where[width] = response.argmax(axis=1)
            best.append(np.take_along_axis(response, where[width][:, None], axis=1)[:, 0])
        return np.concatenate(best, axis=1), where

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return _softmax(np.maximum(self.peaks(windows)[0], 0) @ self.weights + self.bias)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def fit_network(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 7) -> ByteNetwork:
    """Minimise the cross-entropy by Adam over small batches."""
    random = np.random.default_rng(seed)
    n_filters = min(max(FILTERS, len(languages) // 2), 8 * FILTERS)
    filters = {w: random.normal(0, 0.3, (w, 256, n_filters)).astype(np.float32) for w in WIDTHS}
    weights = random.normal(0, 0.3, (n_filters * len(WIDTHS), len(languages))).astype(np.float32)
    network = ByteNetwork(languages, filters, weights, np.zeros(len(languages), np.float32))
    values = [*filters.values(), network.weights, network.bias]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(EPOCHS):
        order = random.permutation(len(windows))
        for at in range(0, len(order), 64):
            some = order[at : at + 64]
            peaks, where = network.peaks(windows[some])
            active = np.maximum(peaks, 0)
            error = _softmax(active @ network.weights + network.bias)
            error[np.arange(len(some)), labels[some]] -= 1
            error /= len(some)
            back = (error @ network.weights.T) * (peaks > 0)
            slopes = []
            for i, (width, table) in enumerate(filters.items()):
                slope = np.zeros_like(table)
                part = back[:, i * n_filters : (i + 1) * n_filters]
                for j in range(width):  # only the bytes under a filter's peak moved it
                    seen = np.take_along_axis(windows[some], where[width] + j, axis=1)
                    np.add.at(slope[j], (seen, np.arange(n_filters)), part)
                slopes.append(slope)
            slopes += [active.T @ error, error.sum(axis=0)]
            step += 1
            for value, slope, mean, square in zip(values, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return network


def text_windows(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Every text cut into windows, the last one filled with spaces, and each window's row."""
    sizes = np.diff(block.offsets)
    counts = -(-sizes // WINDOW)
    rows = np.repeat(np.arange(len(block)), counts)
    first = np.cumsum(counts) - counts
    begins = block.offsets[rows] + (np.arange(len(rows)) - first[rows]) * WINDOW
    places = begins[:, None] + np.arange(WINDOW)
    inside = places < block.offsets[rows + 1][:, None]
    data = FOLDED[np.append(block.data, np.uint8(32))]
    return np.where(inside, data[np.where(inside, places, len(block.data))], np.uint8(32)), rows


def train_language_network(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = WINDOWS_PER_LANGUAGE,
) -> ByteNetwork | None:
    """Train on about ``per_language`` windows of each language, chosen by the hash of the id.

    Every label is learnt.  With very many of them each has fewer windows, so that all together
    are about ``MOST_WINDOWS``.  Each chosen text gives one window, from anywhere in it.  Rows
    without a text or language are passed over.  Without any labelled text there is no network.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    counts = saved_table(labelled.where(F.col(lang_col).isNotNull()).groupBy(F.col(lang_col).alias("label")).agg(F.count(F.lit(1)).alias("texts")))
    n_labels = counts.count()
    if not n_labels:
        return None
    wanted = max(1, min(per_language, MOST_WINDOWS // n_labels))
    dice = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    begin = F.pmod(F.xxhash64(F.lit("place"), F.col(id_col)), F.greatest(F.length(text_col) - WINDOW, F.lit(0)) + 1) + 1
    rows = known.select(lang_col, dice.alias("dice"), F.col(text_col).substr(begin.cast("int"), F.lit(WINDOW)).cast("binary").alias("text"), F.xxhash64(id_col).alias("order"))
    sample = (
        rows.join(counts, F.col(lang_col) == F.col("label"))
        .where(F.col("dice") * F.col("texts") < 1.25 * wanted)
        .select(lang_col, "text", "order")
        .orderBy("order", lang_col)
        .limit(2 * wanted * n_labels)
        .toArrow()
    )
    windows, labels = [], []
    for block in text_blocks(iter(sample.to_batches())):
        found, rows = text_windows(block)
        first = np.unique(rows, return_index=True)[1]
        windows.append(found[first])
        labels += [block.column(lang_col)[i].as_py() for i in rows[first].tolist()]
    if not labels:
        return None
    languages = sorted(set(labels))
    return fit_network(np.concatenate(windows), np.array([languages.index(x) for x in labels]), languages)


def with_language(
    docs: DataFrame,
    network: ByteNetwork | None,
    text_col: str = "text",
    lang_name: str = "lang_pred",
    score_name: str = "score",
) -> DataFrame:
    """The documents with their language and the probability given to it in two new columns.

    Only the text is looked at, all of it.  A text that is null or has no letter is ``und``
    with score 0, as is every text when there is no network.
    """
    letters = "has letters"

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text_col):
            names, scores = [UNKNOWN] * len(block), np.zeros(len(block))
            if network is not None:
                windows, rows = text_windows(block)
                totals = np.zeros((len(block), len(network.languages)))
                for at in range(0, len(windows), 512):
                    np.add.at(totals, rows[at : at + 512], network.probabilities(windows[at : at + 512]))
                best = totals.argmax(axis=1)
                counts = np.maximum(np.bincount(rows, minlength=len(block)), 1)
                lettered = block.column(letters).to_numpy(zero_copy_only=False)
                names = [network.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), lettered.tolist())]
                scores = np.where(lettered, totals[np.arange(len(block)), best] / counts, 0.0)
            made = [pa.array(names, pa.string()), pa.array(np.minimum(scores, 1.0))]
            yield pa.RecordBatch.from_arrays([*block.rows.columns[:-1], *made], [*block.rows.schema.names[:-1], lang_name, score_name])

    schema = StructType([*docs.schema.fields, StructField(lang_name, StringType()), StructField(score_name, DoubleType())])
    marked = docs.select("*", F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias(letters))
    return marked.mapInArrow(predict, schema)


def identify_language(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score``; other columns are ignored."""
    return with_language(docs.select(id_col, text_col), network, text_col).drop(text_col)


def drop_unknown_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents whose text has a letter; a missing label is filled with the prediction.

    The network learns from the documents that have a label.  Where none has one, there is
    nothing to predict from, and missing labels stay null.
    """
    lettered = docs.where(F.col(text_col).rlike(r"\p{L}"))
    network = train_language_network(docs, text_col=text_col, lang_col=lang_col)
    if network is None:
        return lettered
    found = with_language(lettered, network, text_col, "predicted language", "its probability")
    label = F.coalesce(F.col(lang_col), F.col("predicted language")).alias(lang_col)
    return found.select(*[label if c == lang_col else F.col(f"`{c}`") for c in docs.columns])

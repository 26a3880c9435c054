"""Main text of web pages, by boosted trees over the elements of a page.

Trees judge each element by its kind, the words in its attributes, the density of its
subtree, its depth and its siblings.  The judgements of a page are then decoded together:
an element outside the article has nothing of the article inside it, so the most likely
choice for the whole page never keeps a paragraph of a rejected sidebar.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.boosted_trees import BoostedTrees, fit_trees
from reelgraph.llm.page_nodes import Page, node_features
from reelgraph.llm.training_pages import PageMaker

TRAINING_PAGES = 600
PAGES_AT_ONCE = 200


def article_elements(page: Page) -> np.ndarray:
    """Labels of a training page: elements in the article or around it."""
    inside = np.array(page.marks)
    for i in range(1, len(inside)):
        inside[i] = inside[i] or inside[page.parents[i]]
    labels = inside > 0
    for i in range(len(labels) - 1, 0, -1):
        labels[page.parents[i]] |= labels[i]
    return labels


@functools.cache
def train_extractor(pages: int = TRAINING_PAGES, seed: int = 11) -> BoostedTrees:
    maker = PageMaker(seed)
    parsed = [Page(maker.page()) for _ in range(pages)]
    return fit_trees(np.concatenate([node_features(p) for p in parsed]), np.concatenate([article_elements(p) for p in parsed]).astype(float))


def decode(page: Page, log_odds: np.ndarray) -> list[bool]:
    """The most likely elements to keep, given that none lies inside a rejected one."""
    gain = log_odds.tolist()
    for i in range(len(gain) - 1, 0, -1):  # children come after their parents
        if gain[i] > 0:
            gain[page.parents[i]] += gain[i]
    keep = [gain[0] > 0]
    for i in range(1, len(gain)):
        keep.append(keep[page.parents[i]] and gain[i] > 0)
    return keep


def kept_text(page: Page, keep: list[bool]) -> str:
    """The text that stands in kept elements, with single spaces."""
    return " ".join("".join(text if keep[node] else " " for node, text in page.texts).split())


def extract_main_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html_col: str = "html") -> DataFrame:
    """The columns ``keep`` of each page and its main ``text``.

    Character references are decoded, and white space becomes single spaces.  A null or empty
    page has an empty text, and plain text without any element is judged as one block.
    """
    model = train_extractor()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES_AT_ONCE):
                some = batch.slice(at, PAGES_AT_ONCE)
                parsed = [Page(html or "") for html in some.column(len(keep)).to_pylist()]
                odds = model.log_odds(np.concatenate([node_features(p) for p in parsed]))
                parts = np.split(odds, np.cumsum([len(p.tags) for p in parsed])[:-1])
                texts = [kept_text(p, decode(p, part)) for p, part in zip(parsed, parts)]
                yield pa.RecordBatch.from_arrays([*some.columns[: len(keep)], pa.array(texts, pa.string())], [*keep, "text"])

    kinds = dict(pages.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in keep) + ", text string"
    return pages.select(*keep, F.col(html_col)).mapInArrow(extract, schema)

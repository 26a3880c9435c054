"""Secret scans: an inverted index of trigrams narrows down where each rule can match.

Every rule's pattern gives a Boolean query of trigrams that any match contains.  Each block
of texts is indexed by the trigrams that some rule needs; posting lists are intersected and
united, and only the texts that remain are searched.  A pattern without mandatory trigrams,
such as a run of hexadecimal digits, searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.text_blocks import Block, text_blocks

MOST_STRINGS = 64  # spellings of one part of a pattern that are told apart


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

# All of these must hold; each holds where the text has every trigram of one of its sets.
Query = list[set[frozenset[bytes]]]


def _spellings(item) -> set[str] | None:
    """All strings that a part of a pattern matches, in lower case, if they are few."""
    code, value = item
    if code is op.LITERAL and value < 128:
        return {chr(value).lower()}
    if code is op.IN and all(c is op.LITERAL and v < 128 for c, v in value):
        return {chr(v).lower() for _, v in value}
    if code is op.SUBPATTERN:
        return _joined([_spellings(x) for x in value[-1]])
    if code is op.BRANCH:
        options = [_joined([_spellings(x) for x in branch]) for branch in value[1]]
        return None if None in options else set().union(*options)
    if code is op.MAX_REPEAT and value[1] <= 4:
        once = _joined([_spellings(x) for x in value[2]])
        repeats = [_joined([once] * n) for n in range(value[0], value[1] + 1)]
        return None if None in repeats else set().union(*repeats)
    return None


def _joined(parts: list[set[str] | None]) -> set[str] | None:
    """Every way to put one string of each part together."""
    whole = {""}
    for part in parts:
        if part is None or len(whole) * len(part) > MOST_STRINGS:
            return None
        whole = {a + b for a in whole for b in part}
    return whole


def trigram_query(pattern: str) -> Query:
    """Trigrams that every match of ``pattern`` contains, ignoring case; empty if there are none."""
    query: Query = []

    def close(run: set[str]) -> None:
        if all(len(s) >= 3 for s in run):
            query.append({frozenset(s[i : i + 3].encode() for i in range(len(s) - 2)) for s in run})

    def walk(items) -> None:
        run = {""}
        for item in items:
            more = _spellings(item)
            longer = _joined([run, more])
            if longer is not None:
                run = longer
                continue
            close(run)
            run = more or {""}
            if more is None and item[0] is op.SUBPATTERN:
                walk(item[1][-1])
            elif more is None and item[0] is op.MAX_REPEAT and item[1][0] > 0:
                walk(item[1][2])
        close(run)

    walk(parser.parse(pattern))
    return query


def _code(trigram: bytes) -> int:
    return trigram[0] << 16 | trigram[1] << 8 | trigram[2]


class TrigramIndex:
    """Rows of a block by the trigrams in ``wanted`` that they contain, ignoring ASCII case."""

    def __init__(self, block: Block, wanted: np.ndarray):
        data = block.data.astype(np.int32)
        data[(data >= 65) & (data <= 90)] += 32
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        places = np.flatnonzero(wanted[codes])
        rows = np.searchsorted(block.offsets, places, side="right") - 1
        pairs = np.unique(codes[places].astype(np.int64) * len(block) + rows)
        self.codes, self.rows = np.divmod(pairs, len(block))
        self.size = len(block)

    def postings(self, trigram: bytes) -> np.ndarray:
        begin, end = np.searchsorted(self.codes, [_code(trigram), _code(trigram) + 1])
        return self.rows[begin:end]

    def search(self, query: Query) -> np.ndarray:
        rows = np.arange(self.size)
        for options in query:
            found = np.zeros(self.size, bool)
            for trigrams in options:
                have = np.bincount(np.concatenate([self.postings(t) for t in trigrams]), minlength=self.size)
                found |= have == len(trigrams)
            rows = rows[found[rows]]
        return rows


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of kind, start and end.

    Matches of a rule don't overlap and are taken from the left; places count code points,
    and the end is exclusive.  Spans are ordered by start, then as the rules are listed.  A
    null text has none.  Columns other than id and text are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [trigram_query(rule.pattern) for rule in rules]
        patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        wanted = np.zeros(1 << 24, bool)
        wanted[[_code(t) for query in queries for options in query for some in options for t in some]] = True
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for block in text_blocks(batches, "text"):
            index = TrigramIndex(block, wanted)
            found: dict[int, list[tuple[int, int, int]]] = {}
            texts: dict[int, str] = {}
            for place, (rule, query, pattern) in enumerate(zip(rules, queries, patterns)):
                for row in index.search(query).tolist():
                    text = texts.get(row)
                    if text is None:
                        text = texts[row] = block.text(row).decode()
                    for match in pattern.finditer(text):
                        if match.end(rule.group) - match.start(rule.group) >= rule.least:
                            found.setdefault(row, []).append((match.start(), place, match.end()))
            spans = [
                [{"kind": rules[place].kind, "start": start, "end": end} for start, place, end in sorted(found.get(row, ()))]
                for row in range(len(block))
            ]
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(spans, kind)], ["id", "spans"])

    id_type = docs.select(id_col).dtypes[0][1]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = f"id {id_type}, spans array<struct<kind string, start long, end long>>"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_col)

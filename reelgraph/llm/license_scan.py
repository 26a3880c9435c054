"""License scans: ordered signature rules behind a keyword prefilter.

A text is searched further only if it contains the keyword of some rule.  Then each word that
begins a keyword is looked at with the few words after it, and the rules of that word are tried
in order: the first that matches is what stands there.  A finding that lies within one of
higher priority is suppressed, so "GNU General Public License" inside a sentence of a notice
doesn't count next to the notice.  Everything is DataFrame functions, and each text is
judged within its row.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.functions.cleaning import sql_string
from reelgraph.llm.license_rules import RULES

LETTER = r"0-9A-Za-z\x{80}-\x{10FFFF}"  # what words are made of
MOST_WORDS = 24  # longest run of words that a rule looks at
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def keyword(pattern: str) -> str:
    """The plain text that every match of ``pattern`` begins with."""
    plain = re.match(r"[a-z0-9 ]+", pattern)[0]
    return plain[:-1] if pattern[len(plain) :][:1] in ("?", "*", "{") else plain


def keyword_pattern(patterns: list[str]) -> str:
    """A pattern that finds the keyword of any of ``patterns`` in a raw text, in any case."""
    keywords = sorted({keyword(p) for p in patterns})
    needed = [k for k in keywords if not any(k != other and k.startswith(other) for other in keywords)]
    return f"(?i)(?<![{LETTER}])(?:{'|'.join(k.replace(' ', f'[^{LETTER}]+') for k in needed)})"


def first_word(pattern: str) -> str:
    """The word that every match of ``pattern`` begins with; it must be written out."""
    found = re.match(r"[a-z0-9]+(?=$| [^?*{]|\(\?: )", pattern)
    if not found:
        raise ValueError(f"a rule must begin with a plain word: {pattern}")
    return found[0]


def _rules_by_word(rules: list[tuple[str, str]]) -> str:
    """The rules as SQL: a map from the first word of a match to its rules in order."""
    groups: dict[str, list[str]] = {}
    for rank, (label, pattern) in enumerate(rules):
        cells = f"'rank', {rank}, 'label', {sql_string(label)}, 'pattern', {sql_string(f'^(?:{pattern})(?= |$)')}"
        groups.setdefault(first_word(pattern), []).append(f"named_struct({cells})")
    return "map(" + ", ".join(f"{sql_string(word)}, array({', '.join(group)})" for word, group in groups.items()) + ")"


def _bound(value: str, name: str, result: str) -> str:
    """SQL for ``result``, in which ``name`` stands for ``value``, computed once."""
    return f"transform(array({value}), {name} -> {result})[0]"


def _located(found: str, more: str) -> str:
    """SQL for the words ``found`` at the spot ``s``, with ``more`` fields."""
    return f"named_struct('start', s.start, 'end', s.start + size(split({found}, ' ')), {more})"


def find_licenses(
    docs: DataFrame,
    phrases: dict[str, str],
    rules: list[tuple[str, str]] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``n_words``, ``phrases`` and ``licenses``, both arrays of start, end and label.

    Words are runs of ASCII letters, digits and other characters beyond ASCII, numbered from 0,
    and only A to Z ignore case; ``end`` is the word after the last.  ``phrases`` maps words to
    a label: all their places are listed.  ``rules`` are pairs of a label and a pattern:
    listed are the places left after suppression.  A null text has no words, and both arrays
    are empty where nothing is found.  Rows may repeat an id or lack one.  Columns other than
    id and text are ignored.
    """
    patterns = [*phrases, *(pattern for _, pattern in rules)]
    begins = ", ".join(map(sql_string, sorted({first_word(p) for p in patterns})))
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"[{LETTER}]+"), F.lit(0))
    rows = docs.select(
        F.col(id_col),
        F.regexp_count(text, F.lit(f"[{LETTER}]+")).cast("long").alias("n_words"),
        F.when(text.rlike(keyword_pattern(patterns)), words).otherwise(F.array().cast("array<string>")).alias("words"),
    )

    places = f"array_compact(transform(ws, (w, i) -> if(w IN ({begins}), i, null)))"
    spot = f"named_struct('start', i, 'word', ws[i], 'near', array_join(slice(ws, i + 1, {MOST_WORDS}), ' '))"
    rows = rows.select(id_col, "n_words", F.expr(_bound("words", "ws", f"transform({places}, i -> {spot})")).alias("spots"))

    any_phrase = sql_string(f"^(?:{'|'.join(sorted(phrases, key=len, reverse=True))})(?= |$)")
    labels = "map(" + ", ".join(f"{sql_string(p)}, {sql_string(label)}" for p, label in phrases.items()) + ")"
    phrase = _bound(f"regexp_extract(s.near, {any_phrase}, 0)", "p", _located("p", f"'label', {labels}[p]"))
    fitting = f"filter({_rules_by_word(rules)}[s.word], r -> s.near RLIKE r.pattern)"
    found = _located("regexp_extract(s.near, r.pattern, 0)", "'label', r.label, 'rank', r.rank")
    first = _bound(f"get({fitting}, 0)", "r", f"if(r IS NULL, null, {found})")
    rows = rows.select(
        id_col,
        "n_words",
        F.expr(f"transform(filter(spots, s -> s.near RLIKE {any_phrase}), s -> {phrase})").alias("phrases"),
        F.expr(f"array_compact(transform(spots, s -> {first}))").alias("found"),
    )

    # No finding is longer than MOST_WORDS and each starts at another word, so what one lies in is near.
    before = f"slice(fs, greatest(k - {MOST_WORDS - 2}, 1), least(k, {MOST_WORDS - 1}))"
    left = f"filter(fs, (f, k) -> NOT exists({before}, b -> b.end >= f.end AND b.rank < f.rank))"
    kept = f"transform({left}, f -> named_struct('start', f.start, 'end', f.end, 'label', f.label))"
    return rows.select(id_col, "n_words", "phrases", F.expr(_bound("found", "fs", kept)).alias("licenses"))


def certainty_sql(spans: str) -> str:
    """SQL for a score from 0 for no finding towards 1: the longer the longest one, the surer."""
    return f"coalesce(1D - 1D / (1 + array_max(transform({spans}, s -> s.end - s.start))), 0D)"

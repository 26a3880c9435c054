"""License scans, ranked search and spelling variants against plain versions of each."""

import math
import re
from collections import Counter

import pytest

from reelgraph.llm import license_scan
from reelgraph.llm.license_rules import RULES
from reelgraph.llm.queries import LICENSE_PHRASES, licenses_in_documents
from reelgraph.llm.ranked_search import ranked_search, share_sums
from reelgraph.llm.spelling_variants import near_words, spelling_variants, variants_in_texts

TERM = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


# Made-up notices around real names of licences.
NOTICES = [
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file", "x_MIT-license\nmit licence apache license",
    "GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later", "CC BY-NC-SA 4.0, cc-by; CC\tBY 2.0",
    "GPLv3 or GNU GPL 2.0 or later", "permit license éMIT license mit", None, "", "  ", "gnu general public license", "mit license " * 400,
    "the quick brown fox", "GNU GENERAL PUBLIC LICENSE version 3",
]


def plain_findings(words):
    """The first rule that matches at each word, without those inside one of higher priority."""
    found = []
    for i in range(len(words)):
        near = " ".join(words[i : i + license_scan.MOST_WORDS])
        for rank, (label, pattern) in enumerate(RULES):
            match = re.match(f"(?:{pattern})(?= |$)", near)
            if match:
                found.append((i, i + len(match[0].split(" ")), rank, label))
                break
    inside = lambda f, g: g[0] <= f[0] and f[1] <= g[1] and g[2] < f[2]
    return [(a, b, label) for a, b, rank, label in found if not any(inside((a, b, rank), g) for g in found)]


def test_licenses_are_those_of_a_plain_scan(spark, no_docs):
    docs = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in license_scan.find_licenses(docs, LICENSE_PHRASES).collect()}
    for i, text in enumerate(NOTICES):
        words = terms(text)
        phrases = [
            (k, k + len(p.split()), label) for k in range(len(words)) for p, label in LICENSE_PHRASES.items() if words[k : k + len(p.split())] == p.split()
        ]
        assert got[i]["n_words"] == len(words)
        assert [tuple(s) for s in got[i]["phrases"]] == phrases, text
        assert [tuple(s) for s in got[i]["licenses"]] == plain_findings(words), text
    assert license_scan.find_licenses(no_docs, LICENSE_PHRASES).count() == 0
    assert {s["label"] for s in got[2]["licenses"]} == {"gpl-3.0-or-later"}


def test_rules_begin_with_a_keyword():
    assert len(RULES) > 200
    assert all(license_scan.first_word(pattern) for _, pattern in RULES)
    assert license_scan.keyword("mit licen[cs]e") == "mit licen" and license_scan.keyword("non ?profit") == "non"
    with pytest.raises(ValueError):
        license_scan.first_word("(?:a|b) license")


def test_license_query_names_places_and_labels(spark, tmp_path):
    rows = [(1, "one MIT License, two; CC-BY 4.0 and mit license"), (2, "no terms"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: tuple(r)[1:] for r in licenses_in_documents(spark, str(tmp_path)).collect()}
    assert got[1][:6] == (11, 3, 1, 9, "cc-by,mit", "cc-by,cc-by-4.0,mit") and 0 < got[1][6] <= 1
    assert got[2] == (2, 0, None, None, "", "", 0.0) and got[3] == (0, 0, None, None, "", "", 0.0)


def plain_ranking(rows, queries, k):
    counts = {r[0]: Counter(terms(r[1])) for r in rows}
    holding = Counter(t for c in counts.values() for t in c)
    n = sum(1 for c in counts.values() if c)
    length = sum(sum(c.values()) for c in counts.values())
    want = []
    for item, text in queries:
        scores = []
        for doc_id, count in counts.items():
            m = 25 + (75 * sum(count.values()) * n) // length
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * (10**9 * count[t] // (1000 * count[t] + 8 * m)) for t in terms(text) if count[t])
            if score > 0:
                scores.append((-score, doc_id))
        want += [(item, place, doc_id, -score) for place, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(want)


def test_ranking_is_that_of_a_plain_search(spark, docs, no_docs, rows, monkeypatch):
    texts = [r[1] for r in rows if r[1] and len(r[1]) < 800]
    queries = [(i, text) for i, text in enumerate(texts[:25])] + [(90, None), (91, " .. "), (92, "nowhere to be found"), (93, "One one a b a")]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    want = plain_ranking(rows, queries, 10)
    assert sorted(map(tuple, ranked_search(docs, asked).collect())) == want and len(want) > 100
    monkeypatch.setattr("reelgraph.llm.ranked_search.QUERIES_AT_ONCE", 7)
    monkeypatch.setattr("reelgraph.llm.ranked_search.DOCS_AT_ONCE", 5)
    assert sorted(map(tuple, ranked_search(docs, asked.union(asked), k=3).collect())) == plain_ranking(rows, queries, 3)
    assert ranked_search(no_docs, asked).count() == 0
    assert ranked_search(docs, asked.where("item_id > 89 AND item_id < 92")).count() == 0


def test_shared_sums_add_up_to_each_query():
    import numpy as np

    queries = [Counter("aab"), Counter("abcc"), Counter("abcd"), Counter("cd"), Counter("e")]
    numbered = [Counter({ord(t) - 97: n for t, n in q.items()}) for q in queries]
    plan = share_sums(numbered, 5)
    values = np.array([[1, 2], [10, 20], [100, 200], [1000, 2000], [7, 0]])
    want = [sum(n * values[t] for t, n in q.items()) for q in numbered]
    assert (plan.totals(values) == np.array(want)).all()
    assert sum(map(len, plan.rounds)) >= 2  # a + b, and c + d or (a + b) + c


def edits(word, letters):
    """All words one edit away."""
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in letters)


def plain_variants(n):
    letters = sorted({c for w in n for c in w})
    near = {w: {e for e in edits(w, letters) if e in n} - {w} for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: b for w, b in best.items() if n[b] >= 10 * n[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


# Made-up words with repeated letters, chains of forms, ties and accents.
COUNTS = {
    "running": 5000, "runnning": 400, "runnnning": 30, "runnnnning": 2, "runing": 3, "aaaaaaa": 90, "aaaaaaaa": 9, "aaaaaaab": 9, "baaaaaaa": 8,
    "éléphant": 200, "elephant": 200, "elphant": 11, "eléphant": 20, "stopped": 7, "shopped": 70, "slopped": 70, "chopped": 71, "unrelated": 4, "aé": 5, "a": 60, "é": 60,
    "x" * 3000: 50, "x" * 2999: 5,
}


def test_variants_are_those_of_all_single_edits(spark, monkeypatch):
    words = spark.createDataFrame(list(COUNTS.items()), "word string, n long")
    for block_letters, together in ((50_000, 64), (20, 1)):  # also with halves cut into blocks
        monkeypatch.setattr("reelgraph.llm.spelling_variants.BLOCK_LETTERS", block_letters)
        monkeypatch.setattr("reelgraph.llm.spelling_variants.SMALL_GROUPS", together)
        got = {r["word"]: tuple(r)[1:] for r in spelling_variants(words).collect()}
        assert got == plain_variants(COUNTS)
    assert got["runnnnning"][1] == "running"
    assert near_words(words.limit(0)).count() == 0


def test_words_of_texts_are_counted(spark, docs, no_docs, rows):
    texts = [(1, "Running RUNNING running, rumning_rumning"), (2, "running " * 30 + "Ébauche Ébauche ébauche short"), (3, None), (4, "")]
    got = {r["word"]: (r["form"], r["n"]) for r in variants_in_texts(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == {"running": (None, 33), "rumning": ("running", 2), "Ébauche": (None, 2)}
    assert variants_in_texts(no_docs).count() == 0
    want = Counter(w.encode().lower().decode() for r in rows for w in re.findall("[A-Za-zÀ-ÿ]{7,}", r[1] or ""))
    assert {r["word"]: r["n"] for r in variants_in_texts(docs).collect()} == {w: n for w, n in want.items() if n > 1}

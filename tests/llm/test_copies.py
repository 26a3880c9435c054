"""Exact copies, near copies and repeated passages against brute force."""

import re
from itertools import combinations

from pyspark.sql import functions as F

from reelgraph.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from reelgraph.llm.near_dedup import ROWS, drop_near_duplicates, keys_needed, near_duplicates
from reelgraph.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def test_exact_duplicates_keep_the_longest_text_of_each_group(docs, rows):
    bare = {r[0]: re.sub(r"[\x20\x09-\x0d]+", "", r[1] or "") for r in rows}
    groups = {}
    for r in rows:
        groups.setdefault(bare[r[0]], []).append((-len(r[1] or ""), r[0]))
    want = {i: (min(groups[t])[1], len(groups[t])) for i, t in bare.items()}
    got = exact_duplicates(docs).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in got} == want
    assert {r["doc_id"] for r in got if r["kept"]} == {keep for keep, _ in want.values()}


def test_dropping_exact_duplicates_keeps_columns_and_rows_without_an_id(spark, docs):
    extra = spark.createDataFrame([(None, "one", "x", "s1", "theirs", 1, 1), (63, "one", "x", "s1", "theirs", 1, 1)], docs.schema)
    left = drop_exact_duplicates(docs.unionByName(extra))
    assert left.columns == docs.columns
    assert left.where("doc_id IS NULL").count() == 1
    assert left.where("text = 'one' AND doc_id IS NOT NULL").count() == 1


def brute_components(rows, size, share):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        whole = {tuple(words)} if words else set()
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or whole
    label = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= share * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates_match_all_pairs(docs, rows):
    for size, share in ((3, 85), (5, 80)):
        got = near_duplicates(docs, shingle_words=size, share=share).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_components(rows, size, share)


def test_pairs_at_any_threshold_are_rarely_missed():
    for similarity in (0.7, 0.8, 0.85, 0.95):
        no_key = (1 - similarity**ROWS) ** keys_needed(similarity)
        assert 1 - (1 - no_key) ** 2 <= 0.0003
    assert keys_needed(0.85) == 12


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    from reelgraph.llm import near_dedup

    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 8)
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(words[:i] + ["new", str(i)] + words[i + 2 :])) for i in range(60)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=3, share=85)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got.collect()} == brute_components(rows, 3, 85)


def test_texts_of_one_template_are_taken_apart(spark, monkeypatch):
    from reelgraph.llm import near_dedup

    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 16)
    monkeypatch.setattr(near_dedup, "FEW_BLOCKS", 1)
    template = [f"t{i}" for i in range(140)]
    # Made-up letters: the same first part, and an ending of their own that every tenth one repeats.
    rows = [(i, " ".join(template + [f"own{i - i % 10 // 9}x{k}" for k in range(70)])) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    named = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
    clusters = near_dedup.clusters_by_rare_shingles(named, 3, 85, 100).groupBy("component").count().collect()
    assert {(r["component"], r["count"]) for r in clusters} == {(i, 2) for i in range(8, 150, 10)}
    got = near_duplicates(docs, shingle_words=3, share=85)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got.collect()} == brute_components(rows, 3, 85)


def test_dropping_near_duplicates_leaves_one_of_each_group(docs, rows):
    kept = {i for i, (_, label) in brute_components(rows, 5, 80).items() if i == label}
    assert {r["doc_id"] for r in drop_near_duplicates(docs).collect()} == kept


def test_different_texts_with_one_id_all_stay(spark):
    texts = [" ".join(f"{start}{i}" for i in range(50)) for start in "abc"]
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[2]), (3, texts[1] + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, drop_exact_duplicates(docs.union(docs)).collect())) == sorted(rows)
    left = [r["text"][0] for r in drop_near_duplicates(docs).collect()]
    assert sorted(left) == ["a", "b", "c"]


def test_repeated_passages_match_a_scan_in_order(docs, rows):
    seen, want = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 13]) for i in range(len(words) - 12)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 13)}
        seen |= set(windows)
        want[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    got = remove_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got} == want
    assert sum(removed > 0 for _, removed, _ in want.values()) >= 4


def test_no_documents_give_no_rows(no_docs):
    for made in (exact_duplicates, drop_exact_duplicates, near_duplicates, drop_near_duplicates, remove_repeated_passages):
        assert made(no_docs).count() == 0

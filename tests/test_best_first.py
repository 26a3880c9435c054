"""Searches that stop early, or read an index, find what a look at all rows finds."""

import random

import pytest
from compare import assert_same

from reelgraph.operators import graph_search, pairs
from reelgraph.operators.catalog import Graph
from reelgraph.operators.keyword_index import indexed_search, keyword_index
from reelgraph.schemas import CREDITS_DDL, MOVIES_DDL, PEOPLE_DDL


@pytest.fixture(scope="module")
def crowd(spark):
    """Made-up movies on which pairs meet often, so that a high rating seldom makes a high mean."""
    draw = random.Random(7)
    movies = [(f"t{i}", f"Title {i}", 2000, 90, None, draw.choice([None, *range(20, 100)]), 1000) for i in range(60)]
    movies = [(*m[:5], None if m[5] is None else m[5] / 10, m[6]) for m in movies]
    people = [(f"n{i}", None if i == 3 else f"Name {i // 2}", None, None) for i in range(8)]
    credits = [(m[0], place, f"n{draw.randrange(8)}", "actor", None) for m in movies for place in range(1, 5)]
    return Graph(
        movies=spark.createDataFrame(movies, MOVIES_DDL),
        people=spark.createDataFrame(people, PEOPLE_DDL),
        credits=spark.createDataFrame(credits + credits[:9], CREDITS_DDL),
    )


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_best_pairs_are_those_of_all_pairs(crowd, k):
    by_id = [r for r in pairs.pair_ratings_by_id(crowd).collect() if r["avg_rating"] is not None]
    want = sorted((-r["avg_rating"], r["nconst_a"], r["nconst_b"]) for r in by_id)[:k]
    got = pairs.top_pair_by_id(crowd, k).collect()
    assert sorted((-r["avg_rating"], r["actor_nconst"], r["director_nconst"]) for r in got) == want
    by_name = sorted((-r["avg_rating"], r["name_a"], r["name_b"]) for r in pairs.pair_ratings_by_name(crowd).collect())[:k]
    got = pairs.top_pair_by_name(crowd, k).collect()
    assert sorted((-r["avg_rating"], r["actor_name"], r["director_name"]) for r in got) == by_name


def test_no_pair_without_a_rating(crowd):
    unrated = Graph(movies=crowd.movies.where("averageRating IS NULL"), people=crowd.people, credits=crowd.credits)
    assert pairs.top_pair_by_id(unrated).collect() == []


def test_index_finds_what_a_scan_finds(spark):
    texts = ["The Other", "the\nTHE", "ΟΔΟΣ Σ", "İstanbul", "a'b\\c%_d", "ab", "", None, "naïve 😀😀 end", "The Other"]
    rows = spark.createDataFrame(list(enumerate(texts)), "key INT, title STRING")
    index = keyword_index(rows, "key", "title")
    for keyword in ["the", "THE OTHER", "e\nt", "οδοσ", "ΟΔΟΣ", "i̇st", "İst", "'b\\", "%_d", "😀😀 ", "absent", "theabsent"]:
        want = graph_search.keyword_search(rows, "title", keyword)
        assert_same(indexed_search(index, keyword).collect(), [tuple(r) for r in want.collect()], keyword)
    with pytest.raises(ValueError):
        indexed_search(index, "th")

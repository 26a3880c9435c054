"""Operators on a graph small enough to work out by hand.

Two people share the name Ann, Bo holds two credits on one movie, one name has
an apostrophe, one movie has no year, one no runtime and one no genres.
"""

import pytest

from reelgraph.operators import classifier, collaborations, graph_search, pairs, people
from reelgraph.operators.catalog import Graph
from reelgraph.operators.movie_pages import movie_pages
from reelgraph.schemas import CREDITS_DDL, MOVIES_DDL, PEOPLE_DDL

MOVIES = [
    ("t1", "Alpha", 1994, 95, ["Drama", "Crime"], 8.0, 1000),
    ("t2", "Beta", 1994, 99, ["Drama"], 6.0, 1000),
    ("t3", "Gamma", 1999, 120, ["Comedy"], 8.0, 1000),
    ("t4", "Alpha", 1994, None, ["Comedy"], 4.0, 1000),
    ("t5", "Delta", None, 90, ["Drama"], 7.0, 1000),
    ("t6", "Solo", 2025, 240, None, 10.0, 1000),
    ("t7", "Zeta", 2000, 89, ["War"], 9.0, 1000),
    ("t8", "Eta", 2009, 80, ["War"], 3.9, 1000),
]
PEOPLE = [
    ("n1", "Ann", ["actress"], None),
    ("n2", "Bo", ["actor", "director"], None),
    ("n3", "Cy O'Neil", ["director"], None),
    ("n4", "Ann", ["writer"], None),
]
CREDITS = [
    ("t1", 1, "n1", "actress", None),
    ("t1", 2, "n2", "actor", None),
    ("t1", 3, "n2", "director", None),
    ("t2", 1, "n1", "actress", None),
    ("t2", 2, "n2", "actor", None),
    ("t3", 1, "n4", "actress", None),
    ("t3", 2, "n3", "director", None),
    ("t4", 1, "n1", "actress", None),
    ("t4", 2, "n2", "director", None),
    ("t5", 1, "n1", "actress", None),
    ("t5", 2, "n3", "director", None),
    ("t6", 1, "n3", "director", None),
]


@pytest.fixture(scope="module")
def graph(spark):
    return Graph(
        movies=spark.createDataFrame(MOVIES, MOVIES_DDL),
        people=spark.createDataFrame(PEOPLE, PEOPLE_DDL),
        credits=spark.createDataFrame(CREDITS, CREDITS_DDL),
    )


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_co_credits_pair_every_two_rows(graph):
    assert graph_search.co_credits(graph.credits).count() == 14


def test_pair_average_rating(graph):
    assert pairs.pair_average_rating(graph, "Ann", "Bo").first()["avg_rating"] == pytest.approx(6.5)
    assert pairs.pair_average_rating(graph, "Bo", "Bo").first()["avg_rating"] == pytest.approx(8.0)
    assert pairs.pair_average_rating(graph, "Bo", "Cy O'Neil").collect()[0]["avg_rating"] is None


def test_rating_trend_merges_homonyms(graph):
    got = [tuple(r) for r in people.person_rating_trend(graph, "Ann").collect()]
    assert got == [(1994, 6.0), (1999, 8.0), (None, 7.0)]


def test_best_genre_per_person(graph):
    assert rows(people.best_genre_per_person(graph)) == [
        ("Ann", "Crime", 8.0),
        ("Bo", "Crime", 8.0),
        ("Cy O'Neil", "Comedy", 8.0),
    ]


def test_pair_ratings(graph):
    by_id = {(r.nconst_a, r.nconst_b): r.avg_rating for r in pairs.pair_ratings_by_id(graph).collect()}
    assert by_id[("n1", "n3")] == 7.0 and by_id[("n4", "n3")] == 8.0
    by_name = {(r.name_a, r.name_b): r.avg_rating for r in pairs.pair_ratings_by_name(graph).collect()}
    assert by_name[("Ann", "Cy O'Neil")] == 7.5
    assert rows(pairs.top_pair_by_id(graph)) == [("n2", "n2", "Bo", "Bo", 8.0)]
    assert rows(pairs.top_pair_by_name(graph)) == [("Bo", "Bo", 8.0)]


def test_collaborations_either_and_both(graph):
    got = rows(collaborations.collaborations(graph, 1994, ["actress"]))
    assert got == [("Ann", "Bo", 3, ["Alpha", "Beta"])]
    assert collaborations.collaborations(graph, 1994, ["actress"], both=True).count() == 0
    with pytest.raises(ValueError):
        collaborations.collaborations(graph, 1994, [])


def test_neighborhoods(graph):
    person = graph_search.person_neighborhood(graph, "Cy O'Neil", 50)
    assert sorted(r.tconst for r in person.collect()) == ["t3", "t5"]
    title = graph_search.title_neighborhood(graph, "Alpha", 50)
    assert sorted((r.tconst, r.ordering) for r in title.collect()) == [("t1", 1), ("t1", 2), ("t1", 3), ("t4", 1), ("t4", 2)]


def test_all_neighborhoods_are_those_of_each_name(graph):
    for limit in (1, 3, 50):
        every = rows(graph_search.person_neighborhood_all(graph, limit))
        single = [r for name in ("Ann", "Bo", "Cy O'Neil") for r in rows(graph_search.person_neighborhood(graph, name, limit))]
        assert every == sorted(single) and len(every) >= 3
    with pytest.raises(ValueError):
        graph_search.person_neighborhood_all(graph, 0)


def test_copies_of_credits_make_paths(graph):
    doubled = Graph(graph.movies, graph.people, graph.credits.unionByName(graph.credits.where("tconst = 't6'")))
    assert rows(graph_search.person_neighborhood(doubled, "Cy O'Neil"))[-2:] == 2 * [("Cy O'Neil", "n3", "t6", 1, "n3", 1)]


def test_movie_pages_list_people_and_more_movies(graph):
    pages = {r.tconst: r for r in movie_pages(graph, k=2).collect()}
    assert [(p.nconst, p.name, p.category) for p in pages["t1"].people] == [("n1", "Ann", "actress"), ("n2", "Bo", "actor"), ("n2", "Bo", "director")]
    assert {t: r.more for t, r in pages.items()} == {
        "t1": ["t5", "t2"], "t2": ["t1", "t5"], "t3": ["t6", "t5"], "t4": ["t1", "t5"], "t5": ["t6", "t1"], "t6": ["t3", "t5"], "t7": [], "t8": []
    }
    doubled = Graph(graph.movies, graph.people, graph.credits.unionByName(graph.credits))
    assert rows(movie_pages(doubled, k=2)) == rows(movie_pages(graph, k=2))


def test_feature_classes(graph):
    got = {r.tconst: (r.ratingCategory, r.runtimeCategory, r.yearCategory) for r in classifier.rating_features(graph.movies).collect()}
    assert got == {
        "t1": (2, 1, 3),
        "t2": (1, 1, 3),
        "t3": (2, 2, 3),
        "t6": (2, 5, 4),
        "t7": (2, 0, 4),
        "t8": (0, 0, 4),
    }


def test_paging_flags(graph):
    report = people.best_genre_per_person(graph)
    page = people.paginate(report, ["person"], page=2, per_page=2).collect()
    assert [(r.person, r.has_prev, r.has_next, r.total) for r in page] == [("Cy O'Neil", True, False, 3)]
    with pytest.raises(ValueError):
        people.paginate(report, ["person"], page=0)


def test_pages_join_up_to_the_report(spark):
    report = spark.range(101).selectExpr("id * 37 % 101 AS place", "id AS value")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # small blocks stay apart
    try:
        pages = [people.paginate(report, ["place"], page, 40).collect() for page in (1, 2, 3, 4)]
    finally:
        spark.conf.set(setting, before)
    assert [r.place for page in pages for r in page] == list(range(101))
    assert [{(r.has_prev, r.has_next, r.total) for r in page} for page in pages] == [
        {(False, True, 101)}, {(True, True, 101)}, {(True, False, 101)}, set()
    ]

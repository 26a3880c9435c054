"""Collaboration rankings and the person-to-person link graph.

Two people are linked when they have credits on the same movie.  Everything
here starts from distinct (movie, person) edges: repeated credits change no
link, and de-duplicating first shrinks the pair join to one row per person per
movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.functions.sketches import approx_distinct
from reelgraph.operators.catalog import Graph

DEFAULT_PROFESSIONS = ("actor", "actress")
DEFAULT_YEAR = 2022
DEFAULT_TOP = 10


def _collab_order() -> list:
    return [F.desc("collab_count"), F.asc("person1"), F.asc("person2")]


def person_movie_edges(credits: DataFrame) -> DataFrame:
    """Distinct (tconst, nconst) pairs of the credit table, dealt out by movie so that
    no task holds all movies of a prolific person."""
    return credits.select("tconst", "nconst").repartition("tconst").distinct()


def _check_professions(professions) -> list[str]:
    professions = list(professions or [])
    if not professions:
        raise ValueError("professions must be a non-empty list")
    return professions


def _named_edges(graph: Graph, movies: DataFrame, professions: list[str], both: bool) -> DataFrame:
    """Distinct person-movie edges on ``movies`` with name and profession flag."""
    wanted = F.array(*[F.lit(p) for p in professions])
    people = graph.people.where(F.col("primaryName").isNotNull()).select(
        "nconst",
        F.col("primaryName").alias("name"),
        F.coalesce(F.arrays_overlap("primaryProfession", wanted), F.lit(False)).alias("match"),
    )
    if both:
        people = people.where(F.col("match"))
    edges = person_movie_edges(graph.credits.join(movies.select("tconst"), "tconst", "left_semi"))
    return edges.join(people, "nconst")


def _collaboration_pairs(graph: Graph, movies: DataFrame, professions, both: bool, keys: list[str]) -> DataFrame:
    """Name pairs of two different people per movie, one row per (keys, pair, movie)."""
    professions = _check_professions(professions)
    edges = _named_edges(graph, movies, professions, both)
    a, b = edges.alias("a"), edges.alias("b")
    cond = (F.col("a.tconst") == F.col("b.tconst")) & (F.col("a.nconst") < F.col("b.nconst"))
    pairs = a.join(b, cond).where(F.col("a.match") | F.col("b.match"))
    pairs = pairs.select(
        F.col("a.tconst").alias("tconst"),
        F.least(F.col("a.name"), F.col("b.name")).alias("person1"),
        F.greatest(F.col("a.name"), F.col("b.name")).alias("person2"),
    ).distinct()
    return pairs.join(movies.select("tconst", *keys, "primaryTitle"), "tconst")


def _aggregate(pairs: DataFrame, keys: list[str]) -> DataFrame:
    return pairs.groupBy(*keys, "person1", "person2").agg(
        F.count(F.lit(1)).alias("collab_count"),
        F.array_sort(F.collect_set("primaryTitle")).alias("movie_list"),
    )


def collaborations(graph: Graph, year: int = DEFAULT_YEAR, professions=DEFAULT_PROFESSIONS, both: bool = False) -> DataFrame:
    """Pairs of different people on movies of ``year`` where either (or, with
    ``both``, each) has one of ``professions``; keyed by the two names.

    collab_count counts distinct movies; movie_list holds their distinct titles.
    """
    movies = graph.movies.where(F.col("startYear") == F.lit(year))
    return _aggregate(_collaboration_pairs(graph, movies, professions, both, []), []).orderBy(*_collab_order())


def collaborations_by_year(graph: Graph, professions=DEFAULT_PROFESSIONS, both: bool = False) -> DataFrame:
    """``collaborations`` for every release year at once, tagged with the year."""
    movies = graph.movies.where(F.col("startYear").isNotNull()).withColumn("year", F.col("startYear"))
    out = _aggregate(_collaboration_pairs(graph, movies, professions, both, ["year"]), ["year"])
    return out.select("year", "person1", "person2", "collab_count", "movie_list")


def top_collaborations(graph: Graph, year: int = DEFAULT_YEAR, professions=DEFAULT_PROFESSIONS, k: int = DEFAULT_TOP) -> DataFrame:
    """The first k collaborations of a year by shared movies, then names."""
    return collaborations(graph, year, professions).orderBy(*_collab_order()).limit(k)


def top_collaborations_by_year(graph: Graph, professions=DEFAULT_PROFESSIONS, k: int = DEFAULT_TOP) -> DataFrame:
    """The first k collaborations of every year (a per-year group limit)."""
    w = Window.partitionBy("year").orderBy(*_collab_order())
    return (
        collaborations_by_year(graph, professions)
        .withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= k)
        .drop("rn")
    )


def linked_pairs(credits: DataFrame) -> DataFrame:
    """Ordered pairs (a, b) of different people sharing a movie, one row per movie."""
    edges = person_movie_edges(credits)
    a, b = edges.alias("a"), edges.alias("b")
    return a.join(b, (F.col("a.tconst") == F.col("b.tconst")) & (F.col("a.nconst") != F.col("b.nconst"))).select(
        F.col("a.nconst").alias("a"), F.col("b.nconst").alias("b")
    )


def collaborator_counts(graph: Graph) -> DataFrame:
    """Exact number of distinct other people each person shares a movie with.

    The distinct step shuffles on the (a, b) pair, not on the person, so a
    prolific person's links are spread over all tasks; the count per person is
    then combined map-side.
    """
    counts = linked_pairs(graph.credits).distinct().groupBy("a").agg(F.count(F.lit(1)).alias("collaborators"))
    return (
        graph.people.select("nconst", "primaryName")
        .join(counts.withColumnRenamed("a", "nconst"), "nconst", "left")
        .select("nconst", "primaryName", F.coalesce("collaborators", F.lit(0)).cast("bigint").alias("collaborators"))
    )


def approx_distinct_collaborators(graph: Graph) -> DataFrame:
    """HyperLogLog estimate of each person's distinct collaborators.

    No distinct pass over the pairs is needed: the sketch absorbs repeats, is merged
    map-side, and stays small for people with few collaborators.
    """
    est = linked_pairs(graph.credits).groupBy("a").agg(approx_distinct("b").alias("collaborators"))
    return (
        graph.people.select("nconst")
        .join(est.withColumnRenamed("a", "nconst"), "nconst", "left")
        .select("nconst", F.coalesce("collaborators", F.lit(0)).cast("bigint").alias("collaborators"))
    )

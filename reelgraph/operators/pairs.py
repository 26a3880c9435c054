"""Mean ratings of pairs of people who share a movie.

A pair is an ordered pair of two different credit rows on one movie, so a
repeated row pairs with its copy and a person with two credits on a movie pairs
with themselves.  Pairs are aggregated from multiplicity-weighted credit rows
(see ``graph_search.weighted_pairs``) and ratings are summed as integer tenths,
which keeps every mean exact and independent of the cluster layout.

Name-keyed results merge homonyms.  They are computed from the id-keyed
partial sums: names are joined to one row per id pair, never to every credit
pair, so a prolific person does not swamp the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.functions.ratings import RATING_SCALE, exact_mean, tenths
from reelgraph.operators.catalog import Graph
from reelgraph.operators.graph_search import _roles, _value, credit_rows, pair_weight, weighted_pairs
from reelgraph.session import shared_dir

ACTING_ROLES = ("actor", "actress")
DIRECTING_ROLES = ("director",)


def _rated_pairs(pairs: DataFrame, movies: DataFrame) -> DataFrame:
    ratings = movies.select("tconst", tenths("averageRating").alias("units"))
    return pairs.join(ratings, "tconst")


def pair_sums_by_id(graph: Graph) -> DataFrame:
    """Per ordered id pair: ``pairs`` (all credit pairs), ``units`` and ``n``
    (weighted rating tenths and the weighted count of rated pairs)."""
    rows = credit_rows(graph.credits)
    pairs = _rated_pairs(weighted_pairs(rows, rows), graph.movies)
    return pairs.groupBy("nconst_a", "nconst_b").agg(
        F.sum("w").alias("pairs"),
        F.sum(F.col("units") * F.col("w")).alias("units"),
        F.sum(F.when(F.col("units").isNotNull(), F.col("w")).otherwise(F.lit(0))).alias("n"),
    )


def pair_ratings_by_id(graph: Graph) -> DataFrame:
    """Mean movie rating of every ordered pair of people, keyed by person id."""
    return pair_sums_by_id(graph).select(
        "nconst_a", "nconst_b", F.col("pairs").cast("bigint").alias("pairs"), exact_mean("units", "n").alias("avg_rating")
    )


def pair_ratings_by_name(graph: Graph) -> DataFrame:
    """Mean movie rating of every ordered pair of names; homonyms merge.

    Pairs on unrated movies and pairs with a nameless person are dropped.
    """
    sums = pair_sums_by_id(graph).where(F.col("n") > 0)
    names = graph.names.where(F.col("primaryName").isNotNull())
    named = sums.join(
        names.select(F.col("nconst").alias("nconst_a"), F.col("primaryName").alias("name_a")), "nconst_a"
    ).join(names.select(F.col("nconst").alias("nconst_b"), F.col("primaryName").alias("name_b")), "nconst_b")
    return (
        named.groupBy("name_a", "name_b")
        .agg(F.sum("n").alias("n"), F.sum("units").alias("units"))
        .select("name_a", "name_b", F.col("n").cast("bigint").alias("pairs"), exact_mean("units", "n").alias("avg_rating"))
    )


def pair_average_rating(graph: Graph, name_a: str | Column, name_b: str | Column) -> DataFrame:
    """Mean rating over the credit pairs of two names; exactly one row.

    Both sides are narrowed to the named people before the pair join, so only
    their shared movies are paired.  No shared movie gives a null.
    """
    people = graph.names

    def side(name: str | Column) -> DataFrame:
        named = people.where(F.col("primaryName") == _value(name))
        return credit_rows(graph.credits.join(named, "nconst", "left_semi"))

    side_a, side_b = side(name_a), side(name_b)
    pairs = _rated_pairs(weighted_pairs(side_a, side_b), graph.movies)
    sums = pairs.agg(
        F.sum(F.col("units") * F.col("w")).alias("units"),
        F.sum(F.when(F.col("units").isNotNull(), F.col("w")).otherwise(F.lit(0))).alias("n"),
    )
    return sums.select(exact_mean("units", F.coalesce("n", F.lit(0))).alias("avg_rating"))


def _best_pairs(graph: Graph, k: int, by_name: bool) -> DataFrame:
    """The k best-rated pairs of ids or names: ``a``, ``b`` and ``avg_rating``, ties to the smaller pair.

    No mean exceeds the best rating of a movie that the pair shares.  So only pairs on movies
    rated ``floor`` or more are averaged, over all that they share, and ``floor`` falls in
    growing steps until k pairs reach it: any other pair is below.  The rated credits are
    saved once, so that no step reads the graph again.
    """
    shared_dir(graph.credits.sparkSession)
    rated = graph.movies.select("tconst", tenths("averageRating").alias("units")).where(F.col("units").isNotNull())
    rows = credit_rows(graph.credits).join(rated, "tconst").withColumnRenamed("nconst", "person")
    if by_name:
        named = graph.names.where(F.col("primaryName").isNotNull()).toDF("person", "name")
        rows = rows.join(named, "person").drop("person").withColumnRenamed("name", "person")
    rows = rows.select("tconst", "ordering", "person", "m", "units").checkpoint()

    def paired(side: DataFrame) -> DataFrame:
        both = side.alias("a").join(side.alias("b"), F.col("a.tconst") == F.col("b.tconst"))
        columns = F.col("a.person").alias("a"), F.col("b.person").alias("b"), F.col("a.units").alias("units")
        return both.select(*columns, pair_weight().alias("w")).where("w > 0")

    highest, lowest = rows.agg(F.max("units"), F.min("units")).first()
    floor, step = highest or 0, 1
    while True:
        wanted = paired(rows.where(F.col("units") >= floor)).select("a", "b").distinct().checkpoint()
        theirs = rows.join(wanted.select(F.col("a").alias("person")).distinct(), "person", "left_semi")
        sums = paired(theirs).join(wanted, ["a", "b"], "left_semi").groupBy("a", "b")
        means = sums.agg(F.sum(F.col("units") * F.col("w")).alias("units"), F.sum("w").alias("n"))
        best = means.select("a", "b", exact_mean("units", "n").alias("avg_rating")).orderBy(F.desc("avg_rating"), "a", "b").limit(k).checkpoint()
        found, least = best.agg(F.count(F.lit(1)), F.min("avg_rating")).first()
        if lowest is None or floor <= lowest or (found == k and least >= floor / RATING_SCALE):
            return best
        floor, step = floor - step, 2 * step


def top_pair_by_id(graph: Graph, k: int = 1) -> DataFrame:
    """The k best-rated id pairs, ties to the smaller ids, with their names."""
    best = _best_pairs(graph, k, by_name=False).toDF("actor_nconst", "director_nconst", "avg_rating")
    return (
        best.join(graph.names.toDF("actor_nconst", "actor_name"), "actor_nconst", "left")
        .join(graph.names.toDF("director_nconst", "director_name"), "director_nconst", "left")
        .select("actor_nconst", "director_nconst", "actor_name", "director_name", "avg_rating")
    )


def top_pair_by_name(graph: Graph, k: int = 1) -> DataFrame:
    """The k best-rated name pairs, ties to the smaller names in code-point order."""
    return _best_pairs(graph, k, by_name=True).toDF("actor_name", "director_name", "avg_rating")


def actor_director_ratings(graph: Graph, left_roles=ACTING_ROLES, right_roles=DIRECTING_ROLES) -> DataFrame:
    """Mean movie rating of every two people who worked together in the given roles.

    Credits are narrowed to their roles before they are paired.  Sums are taken per movie
    first, so the number of movies needs no second pass over the pairs.
    """
    rows = credit_rows(graph.credits)
    per_movie = weighted_pairs(_roles(rows, left_roles), _roles(rows, right_roles)).groupBy("nconst_a", "nconst_b", "tconst").agg(
        F.sum("w").alias("w")
    )
    sums = _rated_pairs(per_movie, graph.movies).groupBy("nconst_a", "nconst_b").agg(
        F.sum("w").alias("pairs"),
        F.count(F.lit(1)).alias("movies"),
        F.sum(F.col("units") * F.col("w")).alias("units"),
        F.sum(F.when(F.col("units").isNotNull(), F.col("w")).otherwise(F.lit(0))).alias("n"),
    )
    names = graph.names
    return (
        sums.join(names.toDF("nconst_a", "actor_name"), "nconst_a", "left")
        .join(names.toDF("nconst_b", "director_name"), "nconst_b", "left")
        .select(
            F.col("nconst_a").alias("actor_nconst"),
            F.col("nconst_b").alias("director_nconst"),
            "actor_name",
            "director_name",
            "pairs",
            "movies",
            exact_mean("units", "n").alias("avg_rating"),
        )
    )

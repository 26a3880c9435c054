"""What a movie's page shows: its details, its people, and more movies by them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.operators.catalog import Graph
from reelgraph.operators.collaborations import person_movie_edges

DEFAULT_MORE = 10


def more_by_same_people(graph: Graph, k: int = DEFAULT_MORE) -> DataFrame:
    """``tconst`` and ``more``: up to ``k`` other movies that share a person with it, best rated first.

    One of a movie's best ``k`` is among the best ``k`` + 1 of the person they share, as only
    the movie itself may stand before it.  So each credit meets ``k`` + 1 movies at most, however
    many the person has, and Spark cuts a prolific person's movies down before the shuffle.
    """
    edges = person_movie_edges(graph.credits)
    order = [F.desc_nulls_last("averageRating"), F.asc("other")]
    movies = graph.movies.select(F.col("tconst").alias("other"), "averageRating")
    of_person = F.row_number().over(Window.partitionBy("nconst").orderBy(*order))
    best = edges.withColumnRenamed("tconst", "other").join(movies, "other").withColumn("place", of_person).where(F.col("place") <= k + 1)
    others = edges.join(best.drop("place"), "nconst").where("tconst <> other").drop("nconst").distinct()
    place = F.row_number().over(Window.partitionBy("tconst").orderBy(*order))
    found = others.withColumn("place", place).where(F.col("place") <= k)
    listed = F.array_sort(F.collect_list(F.struct("place", "other")))
    return found.groupBy("tconst").agg(listed["other"].alias("more"))


def movie_pages(graph: Graph, k: int = DEFAULT_MORE) -> DataFrame:
    """One row per movie: its details, its ``people`` in the order of their credits, and ``more`` movies.

    Copies of a credit row are listed once; someone with several credits is listed for each.
    """
    if k < 1:
        raise ValueError("k must be a positive integer")
    rows = graph.credits.select("tconst", "ordering", "nconst", "category", "characters").distinct()
    people = F.array_sort(F.collect_list(F.struct("ordering", "nconst", F.col("primaryName").alias("name"), "category", "characters")))
    cast = rows.join(graph.names, "nconst").groupBy("tconst").agg(people.alias("people"))
    pages = graph.movies.select("tconst", "primaryTitle", "startYear", "genres", "averageRating")
    pages = pages.join(cast, "tconst", "left").join(more_by_same_people(graph, k), "tconst", "left")
    return pages.selectExpr(
        "tconst",
        "primaryTitle",
        "startYear",
        "genres",
        "averageRating",
        "coalesce(transform(people, p -> named_struct('nconst', p.nconst, 'name', p.name, 'category', p.category, 'characters', p.characters)), array()) AS people",
        "coalesce(more, array()) AS more",
    )

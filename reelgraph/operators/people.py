"""Per-person statistics: genre ratings, best genre, yearly trend, careers.

A person's credits are weighted one each, so a movie credited twice counts
twice.  Name-keyed results merge homonyms.

Credits are aggregated per person id first (per genre or per year), which is a
map-side-combined aggregation even for a person holding a large share of all
credits; only those small partial sums are joined to names and re-aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.functions.ratings import exact_mean, tenths
from reelgraph.operators.catalog import Graph
from reelgraph.operators.graph_search import _value
from reelgraph.session import shared_dir

DEFAULT_PAGE_SIZE = 20
# Sorts credits without a year last.
AFTER_ALL_YEARS = 1 << 40
# Two letters and four digits: up to 10,000 blocks of title ids in a year.
ID_BLOCK_LENGTH = 6


def _credit_ratings(graph: Graph, movie_cols: list[str], name: str | Column | None = None) -> DataFrame:
    """Credits with their movie's columns and rating; of one name, only that name's credits."""
    movies = graph.movies.select("tconst", *movie_cols, tenths("averageRating").alias("units"))
    credits = graph.credits.select("tconst", "nconst")
    if name is not None:
        credits = credits.join(_names(graph, name).select("nconst"), "nconst", "left_semi")
    return credits.join(movies, "tconst")


def _names(graph: Graph, name: str | Column | None) -> DataFrame:
    people = graph.names.where(F.col("primaryName").isNotNull())
    if name is not None:
        people = people.where(F.col("primaryName") == _value(name))
    return people.select("nconst", F.col("primaryName").alias("person"))


def _sums(units: str = "units") -> list[Column]:
    return [F.sum(units).alias("units"), F.count(units).alias("n")]


def person_genre_ratings(graph: Graph, name: str | Column | None = None) -> DataFrame:
    """Credit-weighted mean rating per person name and genre, unrounded."""
    rows = _credit_ratings(graph, ["genres"], name).withColumn("genre", F.explode("genres"))
    per_id = rows.groupBy("nconst", "genre").agg(*_sums())
    per_name = per_id.join(_names(graph, name), "nconst").groupBy("person", "genre").agg(
        F.sum("units").alias("units"), F.sum("n").alias("n")
    )
    return per_name.where(F.col("n") > 0).select("person", "genre", exact_mean("units", "n").alias("avg_rating"))


def _best_genre(ratings: DataFrame) -> DataFrame:
    w = Window.partitionBy("person").orderBy(F.desc("avg_rating"), F.asc("genre"))
    return (
        ratings.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") == 1)
        .select("person", F.col("genre").alias("most_popular_genre"), "avg_rating")
    )


def best_genre_per_person(graph: Graph) -> DataFrame:
    """Each name's single highest-rated genre; ties to the first genre by code point."""
    return _best_genre(person_genre_ratings(graph)).orderBy("person")


def person_best_genre(graph: Graph, name: str | Column) -> DataFrame:
    """The highest-rated genre of the people holding ``name``; at most one row."""
    return (
        person_genre_ratings(graph, name)
        .orderBy(F.desc("avg_rating"), F.asc("genre"))
        .limit(1)
        .select("genre", "avg_rating")
    )


def paginate(report: DataFrame, order_by: list[str], page: int = 1, per_page: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One 1-based page of ``report`` with has_prev, has_next and total.

    The report is saved in ordered blocks.  Their row counts tell which blocks hold the
    page, and only those are sorted, so a late page costs no more than an early one.
    """
    if page < 1 or per_page < 1:
        raise ValueError("page and per_page must be at least 1")
    start = (page - 1) * per_page
    end = start + per_page
    shared_dir(report.sparkSession)
    blocked = report.repartitionByRange(*order_by).withColumn("block", F.spark_partition_id()).checkpoint()
    blocks = blocked.groupBy("block").agg(F.count(F.lit(1)).alias("n"))
    blocks = blocks.select(
        "block",
        "n",
        (F.sum("n").over(Window.orderBy("block")) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )
    holding = blocks.where((F.col("before") < end) & (F.col("before") + F.col("n") > start)).drop("n")
    place = F.row_number().over(Window.partitionBy("block").orderBy(*order_by)) - 1
    return (
        blocked.join(holding, "block")
        .withColumn("position", F.col("before") + place)
        .where((F.col("position") >= start) & (F.col("position") < end))
        .orderBy("position")
        .select(*report.columns, F.lit(start > 0).alias("has_prev"), (F.lit(end) < F.col("total")).alias("has_next"), "total")
    )


def filmography_pages(
    graph: Graph, name: str | Column | None = None, page: int | None = None, per_page: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """The credits of every name, or of one, numbered by year and cut into pages.

    A prolific person may hold a large share of all credits, so no task numbers all credits
    of a name.  They are numbered within blocks of a year and the first characters of the
    title id, which sort as the ids do, and each block starts after those before it.
    """
    if per_page < 1 or (page is not None and page < 1):
        raise ValueError("page and per_page must be at least 1")
    rows = (
        graph.credits.select("tconst", "ordering", "nconst", "category")
        .join(graph.movies.select("tconst", "primaryTitle", "startYear"), "tconst")
        .join(_names(graph, name), "nconst")
        .withColumn("year_key", F.coalesce(F.col("startYear").cast("bigint"), F.lit(AFTER_ALL_YEARS)))
        .withColumn("id_block", F.substring("tconst", 1, ID_BLOCK_LENGTH))
    )
    block = ["person", "year_key", "id_block"]
    whole = Window.partitionBy("person")
    earlier = whole.orderBy("year_key", "id_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*block).agg(F.count(F.lit(1)).alias("n")).select(
        *block, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("total")
    )
    in_block = F.row_number().over(Window.partitionBy(*block).orderBy("tconst", "ordering", "category"))
    numbered = rows.withColumn("place", in_block).join(blocks, block).withColumn("position", F.col("before") + F.col("place"))
    paged = numbered.withColumn("page", F.expr(f"(position - 1) div {int(per_page)} + 1"))
    if page is not None:
        paged = paged.where(F.col("page") == page)
    return paged.select(
        "person",
        "position",
        "page",
        "tconst",
        "primaryTitle",
        "startYear",
        "category",
        (F.col("page") > 1).alias("has_prev"),
        (F.col("page") * per_page < F.col("total")).alias("has_next"),
    )


def rating_trend(graph: Graph, name: str | Column | None = None) -> DataFrame:
    """Credit-weighted mean rating per person name and release year.

    The null year is its own group; null ratings are skipped.
    """
    rows = _credit_ratings(graph, ["startYear"], name)
    per_id = rows.groupBy("nconst", "startYear").agg(*_sums())
    per_name = per_id.join(_names(graph, name), "nconst").groupBy("person", "startYear").agg(
        F.sum("units").alias("units"), F.sum("n").alias("n")
    )
    return per_name.select("person", F.col("startYear").alias("year"), exact_mean("units", "n").alias("avg_rating"))


def person_rating_trend(graph: Graph, name: str | Column) -> DataFrame:
    """The yearly trend of one name, ascending with the null year last."""
    return rating_trend(graph, name).orderBy(F.asc_nulls_last("year")).select("year", "avg_rating")


def person_profiles(graph: Graph, name: str | Column | None = None) -> DataFrame:
    """Best genre next to the yearly trend; names without a genre are absent."""
    best = _best_genre(person_genre_ratings(graph, name)).select(
        "person", F.col("most_popular_genre").alias("best_genre")
    )
    return rating_trend(graph, name).join(best, "person").select("person", "best_genre", "year", "avg_rating")


def person_career_summary(graph: Graph) -> DataFrame:
    """Per person id: credits, distinct movies, first and last year, mean rating."""
    rows = _credit_ratings(graph, ["startYear"])
    per_id = rows.groupBy("nconst").agg(
        F.count(F.lit(1)).alias("credits"),
        F.count_distinct("tconst").alias("movies"),
        F.min("startYear").alias("first_year"),
        F.max("startYear").alias("last_year"),
        *_sums(),
    )
    return per_id.join(graph.names, "nconst").select(
        "nconst",
        "primaryName",
        "credits",
        "movies",
        "first_year",
        "last_year",
        exact_mean("units", "n").alias("mean_rating"),
    )


def shared_names(people: DataFrame) -> DataFrame:
    """Names held by two or more people; they merge in every name-keyed result."""
    return (
        people.where(F.col("primaryName").isNotNull())
        .groupBy("primaryName")
        .agg(F.count_distinct("nconst").alias("people"))
        .where(F.col("people") > 1)
    )

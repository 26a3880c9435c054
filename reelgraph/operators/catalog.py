"""Cleaning the raw dumps into the person-to-movie graph.

The graph is three DataFrames: ``movies`` and ``people`` are the vertices and
``credits`` the edges, person to movie.  Credits are a multiset: a row delivered
twice becomes two parallel edges and a person with several credits on a movie
keeps each of them.

The cleaning cascades: titles restrict credits, and credits restrict people.
It is one lazy plan of filters, projections and semi-joins, so Catalyst pushes
the type and vote filters into the Parquet scans and prunes every unused column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.functions.cleaning import (
    is_int_text,
    null_marker_to_null_sql,
    parse_int_text_sql,
    split_list_sql,
    sql_string,
    strip_double_quotes_sql,
)
from reelgraph.schemas import NULL_MARKER

# Credit categories kept as graph edges.
EDGE_ROLES = ("actor", "actress", "director")
MOVIE_TITLE_TYPE = "movie"
MIN_VOTES = 1000


Part = DataFrame | Callable[[], DataFrame]


def _deferred(part: Part) -> Callable[[], DataFrame]:
    """A function returning ``part``, or ``part()`` planned once on first use."""
    if isinstance(part, DataFrame):
        return lambda: part
    planned: list[DataFrame] = []

    def get() -> DataFrame:
        if not planned:
            planned.append(part())
        return planned[0]

    return get


class Graph:
    """The person-to-movie graph as three DataFrames.

    Each table is a DataFrame or a function that plans it; a planned table is
    kept, and a query touching only movies never plans people or credits.
    """

    def __init__(self, movies: Part, people: Part, credits: Part, names: Part | None = None):
        self._movies = _deferred(movies)
        self._people = _deferred(people)
        self._credits = _deferred(credits)
        self._names = self._people if names is None else _deferred(names)

    @property
    def movies(self) -> DataFrame:
        return self._movies()

    @property
    def people(self) -> DataFrame:
        return self._people()

    @property
    def credits(self) -> DataFrame:
        return self._credits()

    @property
    def names(self) -> DataFrame:
        """``nconst`` and ``primaryName`` of everyone in ``people``, and maybe of people without a credit.

        Queries that join names to credits need no check that the people are credited, and
        finding out who is takes a pass over all credits.
        """
        return self._names().select("nconst", "primaryName")


def filter_titles(title_basics: DataFrame, title_type: str = MOVIE_TITLE_TYPE, min_year: int | None = None) -> DataFrame:
    """Titles of one exact type (case matters); adult titles are not filtered.

    With ``min_year``, titles of earlier years go; those without a year stay.
    """
    titles = title_basics.where(f"titleType = {sql_string(title_type)}")
    return titles if min_year is None else titles.where(f"coalesce({parse_int_text_sql('startYear')} >= {int(min_year)}, true)")


def filter_min_votes(ratings: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Ratings rows with at least ``min_votes`` votes."""
    return ratings.where(f"numVotes >= {int(min_votes)}")


def type_titles(titles: DataFrame) -> DataFrame:
    """Typed movie columns from raw title text.

    The title stays verbatim except that ``\\N`` becomes null; year and runtime
    are integers where the text is a signed integer, else null; genres split on
    commas in stored order.
    """
    return titles.selectExpr(
        "tconst",
        f"{null_marker_to_null_sql('primaryTitle')} AS primaryTitle",
        f"{parse_int_text_sql('startYear')} AS startYear",
        f"{parse_int_text_sql('runtimeMinutes')} AS runtimeMinutes",
        f"{split_list_sql(null_marker_to_null_sql('genres'))} AS genres",
    )


def build_movies(
    title_basics: DataFrame,
    title_ratings: DataFrame,
    min_votes: int = MIN_VOTES,
    title_type: str = MOVIE_TITLE_TYPE,
    min_year: int | None = None,
) -> DataFrame:
    """Movie vertices: titles of type ``movie`` whose ratings row has enough votes.

    Titles without a ratings row drop out and ratings without a title are
    ignored, so the join is inner.
    """
    titles = type_titles(filter_titles(title_basics, title_type, min_year))
    ratings = filter_min_votes(title_ratings, min_votes).select("tconst", "averageRating", "numVotes")
    return titles.join(ratings, "tconst", "inner").select(
        "tconst", "primaryTitle", "startYear", "runtimeMinutes", "genres", "averageRating", "numVotes"
    )


def clean_principals(title_principals: DataFrame) -> DataFrame:
    """Credit rows with every double quote deleted from the text columns."""
    return title_principals.selectExpr(
        f"{strip_double_quotes_sql('tconst')} AS tconst",
        "ordering",
        f"{strip_double_quotes_sql('nconst')} AS nconst",
        f"{strip_double_quotes_sql('category')} AS category",
        f"{strip_double_quotes_sql('job')} AS job",
        f"{strip_double_quotes_sql('characters')} AS characters",
    )


def kept_credits(title_principals: DataFrame, movies: DataFrame, roles: tuple[str, ...] = EDGE_ROLES) -> DataFrame:
    """Credit rows of the kept roles whose title is a movie vertex.

    A semi-join, so a movie is never multiplied; repeated credit rows stay.
    """
    wanted = ", ".join(sql_string(r) for r in roles)
    principals = clean_principals(title_principals).where(f"category IN ({wanted})")
    return principals.join(movies.select("tconst"), "tconst", "left_semi")


def build_people(name_basics: DataFrame, kept: DataFrame) -> DataFrame:
    """Person vertices: name rows with at least one kept credit.

    The credit ids are de-duplicated first, which collapses each prolific
    person's many credits map-side before the shuffle, so a person holding a
    large share of all credits does not overload one task.
    """
    credited = kept.select("nconst").distinct()
    return name_basics.join(credited, "nconst", "left_semi").selectExpr(
        "nconst",
        f"{null_marker_to_null_sql('primaryName')} AS primaryName",
        f"{split_list_sql(null_marker_to_null_sql('primaryProfession'))} AS primaryProfession",
        f"{split_list_sql(null_marker_to_null_sql('knownForTitles'))} AS knownForTitles",
    )


def build_credits(kept: DataFrame, name_basics: DataFrame) -> DataFrame:
    """Credit edges whose movie and person both exist; dangling rows vanish.

    Every person with a kept credit is a person vertex, so a semi-join with the
    name dump equals a semi-join with the people vertices.
    """
    names = name_basics.select("nconst")
    return kept.join(names, "nconst", "left_semi").selectExpr(
        "tconst",
        "ordering",
        "nconst",
        "category",
        f"{null_marker_to_null_sql('characters')} AS characters",
    )


def dangling_credits(kept: DataFrame, name_basics: DataFrame) -> DataFrame:
    """Quarantine: kept credits naming a person absent from the name dump."""
    return kept.join(name_basics.select("nconst"), "nconst", "left_anti").select(
        "tconst", "ordering", "nconst", "category"
    )


def invalid_title_numbers(title_basics: DataFrame) -> DataFrame:
    """Quarantine: year or runtime cells that are neither ``\\N`` nor an integer.

    One row per rejected cell with the stored, untrimmed text.
    """
    cells = title_basics.select(
        "tconst",
        F.inline(
            F.array(
                F.struct(F.lit("startYear").alias("column_name"), F.col("startYear").alias("raw_value")),
                F.struct(F.lit("runtimeMinutes").alias("column_name"), F.col("runtimeMinutes").alias("raw_value")),
            )
        ),
    )
    marker = F.lit(NULL_MARKER)
    return cells.where(
        F.col("raw_value").isNotNull() & (F.col("raw_value") != marker) & ~is_int_text("raw_value")
    )


def build_graph(
    title_basics: Part,
    title_ratings: Part,
    title_principals: Part,
    name_basics: Part,
    min_votes: int = MIN_VOTES,
    roles: tuple[str, ...] = EDGE_ROLES,
    min_year: int | None = None,
) -> Graph:
    """The whole cleaning cascade as one lazy plan.

    Each dump may be a DataFrame or a function that reads it; a dump is read,
    and a table planned, only when a query uses it.
    """
    basics, ratings, principals, names = map(_deferred, (title_basics, title_ratings, title_principals, name_basics))
    movies = _deferred(lambda: build_movies(basics(), ratings(), min_votes, min_year=min_year))
    kept = _deferred(lambda: kept_credits(principals(), movies(), roles))
    return Graph(
        movies=movies,
        people=lambda: build_people(names(), kept()),
        credits=lambda: build_credits(kept(), names()),
        names=lambda: names().selectExpr("nconst", f"{null_marker_to_null_sql('primaryName')} AS primaryName"),
    )

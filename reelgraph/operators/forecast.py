"""Estimated ratings of movies that have none yet, or too few votes to trust."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.functions.cleaning import sql_string

LOWEST, HIGHEST = 1.0, 10.0
RUNTIME_STEPS = (60, 75, 90, 105, 120, 150, 180)
YEAR_STEPS = tuple(range(1900, 2030, 10))
RIDGE = 30.0  # as if so many movies had voted for each feature to change nothing


def _features(genres: list[str]) -> Column:
    """One flag for each genre, for each step of runtime and year reached, and for missing numbers."""

    def reached(column: str, steps: tuple[int, ...]) -> str:
        return f"transform(array({', '.join(map(str, steps))}), s -> coalesce({column} >= s, false))"

    names = ", ".join(map(sql_string, genres))
    flags = [
        f"transform(CAST(array({names}) AS array<string>), g -> coalesce(array_contains(genres, g), false))",
        reached("runtimeMinutes", RUNTIME_STEPS),
        reached("startYear", YEAR_STEPS),
        "array(runtimeMinutes IS NULL, startYear IS NULL)",
    ]
    return array_to_vector(F.expr(f"transform(concat({', '.join(flags)}), f -> CAST(f AS double))"))


def forecast_ratings(titles: DataFrame, movies: DataFrame) -> DataFrame:
    """``tconst`` and ``estimate``, from 1 to 10, for each of ``titles`` that isn't among the rated ``movies``.

    A linear model learns from the movies how genres, runtime and year go with ratings.  What a
    title lacks, or no movie has, leaves its estimate near the movies' mean.  Without any
    rated movie all estimates are the middle of the scale.
    """
    wanted = titles.join(movies.select("tconst"), "tconst", "left_anti")
    rated = movies.where(F.col("averageRating").isNotNull())
    n = rated.count()
    if not n:
        return wanted.select("tconst", F.lit((LOWEST + HIGHEST) / 2).alias("estimate"))
    genres = [r["genre"] for r in rated.select(F.explode("genres").alias("genre")).where("genre IS NOT NULL").distinct().orderBy("genre").collect()]
    features = _features(genres).alias("features")
    model = LinearRegression(labelCol="averageRating", regParam=RIDGE / n, standardization=False, solver="normal").fit(
        rated.select("averageRating", features)
    )
    estimate = F.least(F.greatest(F.col("prediction"), F.lit(LOWEST)), F.lit(HIGHEST))
    return model.transform(wanted.select("tconst", features)).select("tconst", estimate.alias("estimate"))

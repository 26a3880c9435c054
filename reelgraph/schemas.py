"""Declared schemas of the raw dumps, the graph tables and the stored reports."""

from __future__ import annotations

from pyspark.sql import types as T

# The text that marks a missing value in the raw dumps.
NULL_MARKER = "\\N"

# Columns each raw dump must provide, read by header name.  Every raw cell is
# text except the typed rating columns and the credit ``ordering``.
TITLE_BASICS_COLUMNS = {
    "tconst": T.StringType(),
    "titleType": T.StringType(),
    "primaryTitle": T.StringType(),
    "startYear": T.StringType(),
    "runtimeMinutes": T.StringType(),
    "genres": T.StringType(),
}
TITLE_RATINGS_COLUMNS = {
    "tconst": T.StringType(),
    "averageRating": T.DoubleType(),
    "numVotes": T.LongType(),
}
TITLE_PRINCIPALS_COLUMNS = {
    "tconst": T.StringType(),
    "ordering": T.IntegerType(),
    "nconst": T.StringType(),
    "category": T.StringType(),
    "job": T.StringType(),
    "characters": T.StringType(),
}
NAME_BASICS_COLUMNS = {
    "nconst": T.StringType(),
    "primaryName": T.StringType(),
    "primaryProfession": T.StringType(),
    "knownForTitles": T.StringType(),
}

DUMP_COLUMNS = {
    "title_basics": TITLE_BASICS_COLUMNS,
    "title_ratings": TITLE_RATINGS_COLUMNS,
    "title_principals": TITLE_PRINCIPALS_COLUMNS,
    "name_basics": NAME_BASICS_COLUMNS,
}

MOVIES_DDL = (
    "tconst STRING, primaryTitle STRING, startYear INT, runtimeMinutes INT, "
    "genres ARRAY<STRING>, averageRating DOUBLE, numVotes BIGINT"
)
PEOPLE_DDL = (
    "nconst STRING, primaryName STRING, primaryProfession ARRAY<STRING>, "
    "knownForTitles ARRAY<STRING>"
)
CREDITS_DDL = "tconst STRING, ordering INT, nconst STRING, category STRING, characters STRING"

RATING_UPDATES_DDL = (
    "update_id BIGINT, tconst STRING, averageRating DOUBLE, numVotes BIGINT, "
    "updated_at TIMESTAMP, ingested_at TIMESTAMP"
)

RUNTIME_REPORT_DDL = "runtimeBucket BIGINT, averageRating DOUBLE"
GENRE_DECADE_REPORT_DDL = "decade INT, genre STRING, avgRating DOUBLE"
TOP_GENRES_REPORT_DDL = "decade INT, genre STRING, maxAvgRating DOUBLE, topMovies STRING"
BEST_GENRE_REPORT_DDL = "person STRING, most_popular_genre STRING, avg_rating DOUBLE"

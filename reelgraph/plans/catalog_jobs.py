"""Jobs that clean the raw dumps and store or validate the graph.

Each job takes a session and the folder holding the raw dumps and returns a
DataFrame.  Jobs that store results write them under the warehouse folder of
that input (see ``reelgraph.session.warehouse_dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgraph.operators import catalog
from reelgraph.session import warehouse_dir
from reelgraph.sources.dumps import input_signature, read_dump
from reelgraph.sources.tables import database, publish, published, save_bucketed

DUMPS = ("title_basics", "title_ratings", "title_principals", "name_basics")
GRAPH_TABLES = ("movies", "people", "credits")


def read_dumps(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four raw dumps with their declared columns."""
    return {name: read_dump(spark, data_dir, name) for name in DUMPS}


def load_graph(spark: SparkSession, data_dir: str, fmt: str = "parquet", min_year: int | None = None) -> catalog.Graph:
    """The cleaned graph as one lazy plan over the raw dumps (``parquet`` or ``tsv``); each
    dump is read only if a query uses a table built from it.  With ``min_year``, movies of
    earlier years are left out."""
    return catalog.build_graph(*[(lambda name=name: read_dump(spark, data_dir, name, fmt)) for name in DUMPS], min_year=min_year)


def build_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie vertices: movie-type titles with at least 1000 votes, typed, rated."""
    return load_graph(spark, data_dir).movies


def build_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person vertices: people with a kept actor, actress or director credit."""
    return load_graph(spark, data_dir).people


def build_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit edges person to movie, repeated rows kept."""
    return load_graph(spark, data_dir).credits


def _quarantined(rows: DataFrame, data_dir: str, name: str) -> DataFrame:
    """The rows as stored in the quarantine table ``name``, for whoever mends the dumps."""
    path = f"{warehouse_dir(rows.sparkSession, data_dir)}/quarantine/{name}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def dangling_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept-role credits on kept movies whose person is missing from the name dump."""
    d = read_dumps(spark, data_dir)
    movies = catalog.build_movies(d["title_basics"], d["title_ratings"])
    kept = catalog.kept_credits(d["title_principals"], movies)
    return _quarantined(catalog.dangling_credits(kept, d["name_basics"]), data_dir, "dangling_credits")


def invalid_title_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and runtime cells that are neither the null marker nor an integer."""
    found = catalog.invalid_title_numbers(read_dump(spark, data_dir, "title_basics"))
    return _quarantined(found, data_dir, "invalid_title_numbers")


def graph_database(spark: SparkSession, data_dir: str) -> str:
    """The catalogue's database with the stored movies, people and credits of this input."""
    return database(spark, f"{warehouse_dir(spark, data_dir)}/graph.db")


def store_graph(spark: SparkSession, data_dir: str, movies: DataFrame, fmt: str = "parquet", revisions: str = "") -> dict[str, int]:
    """Stores ``movies`` with their credits and people, all three at once, and returns their row counts.

    Readers see either the former three tables or the new ones, and so does a rerun after a
    stop.  Credits are picked by the stored movies and people by the stored credits, so no
    dump is cleaned twice.  ``revisions`` notes which rating revisions the movies include.
    """
    db, source = graph_database(spark, data_dir), input_signature(spark, data_dir, DUMPS, fmt)
    names = read_dump(spark, data_dir, "name_basics", fmt)
    stored = {"movies": save_bucketed(movies, db, "movies", "tconst", "primaryTitle")}
    kept = catalog.kept_credits(read_dump(spark, data_dir, "title_principals", fmt), spark.table(stored["movies"]))
    stored["credits"] = save_bucketed(catalog.build_credits(kept, names), db, "credits", "tconst")
    stored["people"] = save_bucketed(catalog.build_people(names, spark.table(stored["credits"])), db, "people", "nconst", "primaryName")
    publish(spark, db, stored | {"source": source, "revisions": revisions})
    return {name: spark.table(table).count() for name, table in stored.items()}


def ingest_graph(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Cleans the dumps (``parquet`` or ``tsv``), stores movies, people and credits, and
    reports row counts."""
    counts = store_graph(spark, data_dir, load_graph(spark, data_dir, fmt).movies, fmt)
    return spark.createDataFrame([(name, counts[name]) for name in GRAPH_TABLES], "table_name STRING, row_count BIGINT")


def stored_graph(spark: SparkSession, data_dir: str) -> catalog.Graph:
    """The graph as last stored for this input.

    Queries run on it skip the cleaning cascade, and joins of credits with movies need no
    shuffle.  All three tables come from one look at the catalogue; a graph never stored
    raises ``FileNotFoundError``.
    """
    current = published(spark, graph_database(spark, data_dir))
    if current is None:
        raise FileNotFoundError(f"no graph was stored for {data_dir}")
    return catalog.Graph(*[spark.table(current[name]) for name in GRAPH_TABLES])

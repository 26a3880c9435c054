"""Jobs that keep ratings, movies and the genre report current from the
revision feed, and load credit files as they arrive.

Each job runs its stream over the input available now and returns the stored
result.  Stream checkpoints and stored tables sit under the input's warehouse
folder, so running a job again resumes where it stopped and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph import schemas
from reelgraph.operators import catalog, history, reports
from reelgraph.operators.changes import graph_changes
from reelgraph.plans.catalog_jobs import DUMPS, graph_database, read_dumps, store_graph, stored_graph
from reelgraph.session import warehouse_dir
from reelgraph.sources.dumps import input_signature, read_dump
from reelgraph.sources.reports import read_report, write_report
from reelgraph.sources.tables import publish, published, save_bucketed
from reelgraph.streaming import credit_files, revisions


def _latest_dir(spark: SparkSession, data_dir: str) -> str:
    return f"{warehouse_dir(spark, data_dir)}/live/latest_revisions"


def _checkpoint(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{warehouse_dir(spark, data_dir)}/streams/{name}"


def stream_rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the revision feed and returns the stored latest revision per title."""
    table = _latest_dir(spark, data_dir)
    revisions.run_latest_revisions(spark, data_dir, table, _checkpoint(spark, data_dir, "latest_revisions"))
    return revisions.stored_revisions(spark, table)


def revised_movies(spark: SparkSession, data_dir: str, latest: DataFrame) -> DataFrame:
    """Movie vertices computed with revised ratings in place of the ratings dump."""
    d = read_dumps(spark, data_dir)
    return catalog.build_movies(d["title_basics"], revisions.effective_ratings(d["title_ratings"], latest))


def merge_graph(spark: SparkSession, data_dir: str, latest: DataFrame, applied: str) -> None:
    """Merges revised ratings into the stored graph, which follows from the same dumps.

    Only what changes is read from the dumps: titles with a revision, credits of movies that
    come in, and people who come in with them.  The rest is taken from the stored tables.
    """
    db = graph_database(spark, data_dir)
    current, old, d = published(spark, db), stored_graph(spark, data_dir), read_dumps(spark, data_dir)
    revised = catalog.build_movies(d["title_basics"], latest)
    stored = {"movies": save_bucketed(old.movies.join(latest, "tconst", "left_anti").unionByName(revised), db, "movies", "tconst", "primaryTitle")}
    movies = spark.table(stored["movies"])
    entering = movies.select("tconst").join(old.movies, "tconst", "left_anti")
    more = catalog.build_credits(catalog.kept_credits(d["title_principals"], entering), d["name_basics"])
    stored["credits"] = save_bucketed(old.credits.join(movies, "tconst", "left_semi").unionByName(more), db, "credits", "tconst")
    credited = spark.table(stored["credits"]).select("nconst").distinct()
    people = catalog.build_people(d["name_basics"], credited.join(old.people, "nconst", "left_anti"))
    stored["people"] = save_bucketed(old.people.join(credited, "nconst", "left_semi").unionByName(people), db, "people", "nconst", "primaryName")
    publish(spark, db, current | stored | {"revisions": applied})


def bring_graph_up_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makes the stored graph follow from the dumps and the feed as they are now; returns the latest revisions.

    New dumps are cleaned afresh, new revisions merged in.  Where neither changed, the stored
    tables stay as they are.
    """
    latest = stream_rating_revisions(spark, data_dir)
    marks = F.sum(F.xxhash64("tconst", "update_id").cast("decimal(38,0)"))
    applied = str(latest.agg(marks).first()[0])
    current = published(spark, graph_database(spark, data_dir))
    if current is None or current["source"] != input_signature(spark, data_dir, DUMPS):
        store_graph(spark, data_dir, revised_movies(spark, data_dir, latest), revisions=applied)
    elif current["revisions"] != applied:
        merge_graph(spark, data_dir, latest, applied)
    return latest


def upsert_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the latest revisions into the stored movies table by tconst, and returns it.

    Credits and people of the stored graph follow the movies, so no stored credit lacks its movie.
    """
    bring_graph_up_to_date(spark, data_dir)
    return stored_graph(spark, data_dir).movies


def refresh_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brings the stored graph in line with the latest rating revisions, and lists what they change.

    Movies that reach the vote limit bring in their credits and people, and those that fall
    below it take them out.  The list compares the stored graph with that of the dumps, so
    it is the same however often the revisions are applied.
    """
    latest = bring_graph_up_to_date(spark, data_dir)
    d = read_dumps(spark, data_dir)
    before = catalog.build_movies(d["title_basics"], d["title_ratings"].join(latest, "tconst", "left_semi"))

    def credits_before(movies: DataFrame) -> DataFrame:
        return catalog.build_credits(catalog.kept_credits(d["title_principals"], movies), d["name_basics"])

    return graph_changes(before, latest, stored_graph(spark, data_dir), credits_before)


def stream_genre_decade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the revision feed and rewrites the genre and decade report after
    each batch from the movies with revised ratings.

    Each state of the dumps has a report of its own, so new dumps give a new report even
    when no revision arrives.
    """
    table = f"{warehouse_dir(spark, data_dir)}/live_report/latest_revisions"
    source = input_signature(spark, data_dir, ("title_basics", "title_ratings"))
    path = f"{warehouse_dir(spark, data_dir)}/reports/genre_decade_live/{source}"

    def refresh(latest: DataFrame) -> None:
        report = reports.rating_by_genre_decade(revised_movies(spark, data_dir, latest))
        write_report(report, path, ["decade", "genre"])

    revisions.run_latest_revisions(
        spark, data_dir, table, _checkpoint(spark, data_dir, "genre_decade_live"), after_batch=refresh
    )
    try:
        return read_report(spark, path, schemas.GENRE_DECADE_REPORT_DDL)
    except FileNotFoundError:  # the feed brought nothing new since the dumps changed
        refresh(revisions.stored_revisions(spark, table))
        return read_report(spark, path, schemas.GENRE_DECADE_REPORT_DDL)


def rating_revisions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the feed into a de-duplicated revision log and counts per event day."""
    log_dir = f"{warehouse_dir(spark, data_dir)}/live/revision_log"
    revisions.run_revision_log(spark, data_dir, log_dir, _checkpoint(spark, data_dir, "revision_log"))
    return revisions.daily_counts(spark.read.parquet(log_dir))


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating that each title has had, and the time for which it held."""
    feed = spark.read.schema(schemas.RATING_UPDATES_DDL).parquet(f"{data_dir.rstrip('/')}/{revisions.FEED_FILES}")
    return history.rating_history(read_dump(spark, data_dir, "title_ratings"), feed)


def ingest_credit_files(spark: SparkSession, watch_dir: str, table_dir: str, checkpoint: str) -> DataFrame:
    """Loads the new credit files of a watched folder and returns all stored credits."""
    credit_files.ingest_credit_files(spark, watch_dir, table_dir, checkpoint)
    return credit_files.stored_credits(spark, table_dir)

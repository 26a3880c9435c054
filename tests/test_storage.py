"""Stored tables, models and streams keep all rows, whatever their files look like."""

import os
import time

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from reelgraph.functions.sketches import approx_distinct
from reelgraph.operators import catalog
from reelgraph.operators.collaborations import person_movie_edges
from reelgraph.operators.components import connected_components
from reelgraph.operators.graph_search import credit_rows
from reelgraph.plans import catalog_jobs, ml_jobs, stream_jobs
from reelgraph.sources.dumps import input_signature
from reelgraph.streaming import revisions


def test_a_feed_stored_as_a_folder_is_read(spark, data_dir, tmp_path):
    feed = spark.read.parquet(str(data_dir / "odd" / "rating_updates.parquet"))
    feed.repartition(3).write.parquet(str(tmp_path / "feed" / "rating_updates.parquet"))
    revisions.run_latest_revisions(spark, str(tmp_path / "feed"), str(tmp_path / "tables"), str(tmp_path / "progress"))
    stored = revisions.stored_revisions(spark, str(tmp_path / "tables"))
    assert stored.count() == revisions.latest_revisions(feed).count() > 0


def test_revised_ratings_reach_the_stored_graph(spark, data_dir):
    folder = str(data_dir / "odd")
    catalog_jobs.ingest_graph(spark, folder)
    merged = {r["tconst"]: r["averageRating"] for r in stream_jobs.upsert_movie_ratings(spark, folder).collect()}
    stored = catalog_jobs.stored_graph(spark, folder).movies.collect()
    assert {r["tconst"]: r["averageRating"] for r in stored} == merged


def copied(spark, source, folder):
    """The dumps and the feed, each copied to a folder of files."""
    for name in (*catalog_jobs.DUMPS, "rating_updates"):
        spark.read.parquet(str(source / f"{name}.parquet")).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_model_belongs_to_its_input(spark, data_dir, tmp_path):
    folder = copied(spark, data_dir / "odd", str(tmp_path))
    before = ml_jobs.model_dir(spark, folder)
    assert before == ml_jobs.model_dir(spark, folder)
    extra = spark.read.parquet(str(data_dir / "sf0.001" / "title_ratings.parquet"))
    extra.write.mode("append").parquet(f"{folder}/title_ratings.parquet")
    assert before != ml_jobs.model_dir(spark, folder)


def test_new_dumps_reach_the_stored_graph_and_the_live_report(spark, data_dir, tmp_path):
    old, new = copied(spark, data_dir / "odd", str(tmp_path / "old")), copied(spark, data_dir / "odd", str(tmp_path / "new"))
    stream_jobs.upsert_movie_ratings(spark, old), stream_jobs.stream_genre_decade_report(spark, old)
    for folder in (old, new):
        halved = spark.read.parquet(str(data_dir / "odd" / "title_ratings.parquet")).where("xxhash64(tconst) % 2 = 0")
        halved.write.mode("overwrite").parquet(f"{folder}/title_ratings.parquet")
    for job in (stream_jobs.upsert_movie_ratings, stream_jobs.stream_genre_decade_report):
        assert_same(job(spark, old).collect(), job(spark, new).collect())


def test_merged_revisions_give_the_graph_of_a_fresh_build(spark, data_dir, tmp_path):
    folder = copied(spark, data_dir / "odd", str(tmp_path))
    feed = spark.read.parquet(str(data_dir / "odd" / "rating_updates.parquet"))
    feed.where("update_id % 3 = 0").write.mode("overwrite").parquet(f"{folder}/rating_updates.parquet")
    catalog_jobs.ingest_graph(spark, folder)
    stream_jobs.refresh_graph(spark, folder)
    feed.where("update_id % 3 > 0").write.parquet(f"{folder}/rating_updates_more.parquet")
    stream_jobs.refresh_graph(spark, folder)  # merges twice
    graph = catalog_jobs.stored_graph(spark, folder)
    movies = stream_jobs.revised_movies(spark, folder, revisions.latest_revisions(feed))
    assert_same(graph.movies.collect(), movies.collect())
    dumps = catalog_jobs.read_dumps(spark, folder)
    kept = catalog.kept_credits(dumps["title_principals"], movies)
    assert_same(graph.credits.collect(), catalog.build_credits(kept, dumps["name_basics"]).collect())
    assert_same(graph.people.collect(), catalog.build_people(dumps["name_basics"], kept).collect())
    assert graph.credits.join(graph.movies, "tconst", "left_anti").count() == 0


def test_stored_credits_join_stored_movies_without_a_shuffle(spark, data_dir):
    folder = str(data_dir / "odd")
    catalog_jobs.ingest_graph(spark, folder)
    graph = catalog_jobs.stored_graph(spark, folder)
    joined = graph.credits.hint("merge").join(graph.movies, "tconst")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_a_signature_follows_the_files(spark, data_dir, tmp_path):
    folder = copied(spark, data_dir / "odd", str(tmp_path))
    before = input_signature(spark, folder, catalog_jobs.DUMPS)
    assert before == input_signature(spark, folder, catalog_jobs.DUMPS)
    assert before != input_signature(spark, folder, catalog_jobs.DUMPS[:3])


def test_credits_are_dealt_out_by_movie_before_grouping(spark, data_dir):
    credits = catalog_jobs.build_credits(spark, str(data_dir / "odd"))
    for rows in (credit_rows(credits), person_movie_edges(credits)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(tconst" in plan.split("HashAggregate")[2].split("Exchange")[1]


def test_estimates_of_small_groups_are_near_exact(spark):
    rows = spark.range(100 * 3000).select((F.col("id") % 3000).alias("g"), F.xxhash64("id").alias("v"))
    worst = rows.groupBy("g").agg(approx_distinct("v").alias("n")).agg(F.max(F.abs(F.col("n") - 100))).first()[0]
    assert worst <= 2


def test_chains_and_stars_are_connected(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (60, 61), (61, 60)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)} | {60: 60, 61: 60}

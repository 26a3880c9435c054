"""Models must beat plain guesses, and never see what they are to estimate."""

from compare import assert_same
from pyspark.sql import functions as F

from reelgraph.operators import catalog, classifier, forecast
from reelgraph.operators.history import ratings_at
from reelgraph.plans import catalog_jobs, ml_jobs, stream_jobs


def test_estimates_are_nearer_than_the_mean(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    found = ml_jobs.forecast_unrated_movies(spark, folder)
    movies, dumps = catalog_jobs.build_movies(spark, folder), catalog_jobs.read_dumps(spark, folder)
    assert found.where("estimate IS NULL OR estimate NOT BETWEEN 1 AND 10").count() == 0
    assert found.count() == dumps["title_basics"].where("titleType = 'movie'").count() - movies.count()
    mean = movies.agg(F.avg("averageRating")).first()[0]
    error = lambda guess: F.avg((guess - F.col("averageRating")) ** 2)
    ours, plain = found.join(dumps["title_ratings"], "tconst").agg(error(F.col("estimate")), error(F.lit(mean))).first()
    assert ours < 0.97 * plain


def test_little_voted_ratings_are_no_input(spark, data_dir):
    dumps = catalog_jobs.read_dumps(spark, str(data_dir / "odd"))
    titles = catalog.type_titles(catalog.filter_titles(dumps["title_basics"]))
    other = dumps["title_ratings"].withColumn("averageRating", F.when(F.col("numVotes") >= 1000, F.col("averageRating")).otherwise(1.0))
    made = [forecast.forecast_ratings(titles, catalog.build_movies(dumps["title_basics"], ratings)).collect() for ratings in (dumps["title_ratings"], other)]
    assert_same(*made)
    nothing = forecast.forecast_ratings(titles, catalog.build_movies(dumps["title_basics"], other.limit(0)))
    assert {r["estimate"] for r in nothing.collect()} == {5.5}


def test_classifier_finds_the_usual_band(spark, data_dir):
    movies = catalog_jobs.build_movies(spark, str(data_dir / "sf0.1"))
    bands = classifier.training_rows(movies).groupBy(classifier.rating_class().alias("band")).count().collect()
    largest = max(r["count"] for r in bands) / sum(r["count"] for r in bands)
    assert classifier.holdout_accuracy(movies).first()["accuracy"] > largest - 0.05


def test_history_has_every_past_day(spark, data_dir):
    folder = str(data_dir / "odd")
    history = stream_jobs.rating_history(spark, folder)
    latest = history.where("valid_to IS NULL")
    assert latest.groupBy("tconst").count().where("count > 1").count() == 0
    revised = latest.where("valid_from IS NOT NULL").select("tconst", "averageRating", "numVotes")
    assert_same(revised.collect(), stream_jobs.stream_rating_revisions(spark, folder).select("tconst", "averageRating", "numVotes").collect())
    assert_same(ratings_at(history, "1990-01-01").collect(), catalog_jobs.read_dumps(spark, folder)["title_ratings"].collect())
    assert_same(ratings_at(history, "2990-01-01").collect(), latest.select("tconst", "averageRating", "numVotes").collect())

"""Jobs that train, store and apply the rating-band classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgraph.operators import catalog, classifier, forecast
from reelgraph.plans.catalog_jobs import load_graph
from reelgraph.session import warehouse_dir
from reelgraph.sources.dumps import input_signature, read_dump
from reelgraph.sources.tables import read_if_present


def model_dir(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> str:
    """Folder of the model that belongs to the dumps as they are now."""
    source = input_signature(spark, data_dir, ("title_basics", "title_ratings"), fmt)
    return f"{warehouse_dir(spark, data_dir)}/models/rating_band/{source}"


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre names used as classifier features, in feature order."""
    return classifier.genre_vocabulary(classifier.training_rows(load_graph(spark, data_dir).movies))


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and feature vector of every training movie."""
    return classifier.rating_features(load_graph(spark, data_dir).movies)


def train_and_store(spark: SparkSession, data_dir: str, movies: DataFrame | None = None, fmt: str = "parquet"):
    """Train on the whole input and store the model; a note beside it says that it is complete.

    ``movies`` are those of the input where they are stored already.
    """
    model = classifier.train_rating_model(load_graph(spark, data_dir, fmt).movies if movies is None else movies)
    path = model_dir(spark, data_dir, fmt)
    classifier.save_model(model, f"{path}/model")
    spark.createDataFrame([(True,)], "complete BOOLEAN").coalesce(1).write.mode("overwrite").parquet(f"{path}/complete")
    return classifier.load_model(f"{path}/model")


def stored_model(spark: SparkSession, data_dir: str, fmt: str = "parquet"):
    """The stored model of this input, trained first if there is none or the input has changed."""
    path = model_dir(spark, data_dir, fmt)
    if read_if_present(spark, f"{path}/complete") is None:
        return train_and_store(spark, data_dir, fmt=fmt)
    return classifier.load_model(f"{path}/model")


def train_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains on all training movies, stores the model and returns its weights."""
    return classifier.model_weights(spark, train_and_store(spark, data_dir))


def predict_rating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating band of every requested movie, from the stored model."""
    requests = spark.read.parquet(f"{data_dir.rstrip('/')}/rating_requests.parquet")
    return classifier.predict_rating_band(stored_model(spark, data_dir), requests, "request_id")


def score_catalog_rating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating band of every catalogue movie from its genres, runtime and year."""
    movies = load_graph(spark, data_dir).movies
    return classifier.predict_rating_band(stored_model(spark, data_dir), movies, "tconst")


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on a 10% holdout after training on the other 90%."""
    return classifier.holdout_accuracy(load_graph(spark, data_dir).movies)


def rating_band_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out movies by true and predicted band."""
    return classifier.rating_band_confusion(load_graph(spark, data_dir).movies)


def forecast_unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimated rating for every movie without one, or with too few votes."""
    titles = catalog.type_titles(catalog.filter_titles(read_dump(spark, data_dir, "title_basics")))
    return forecast.forecast_ratings(titles, load_graph(spark, data_dir).movies)

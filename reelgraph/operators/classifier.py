"""Rating-band classifier: multinomial Naive Bayes over genre flags and
runtime and year classes.

Everything a prediction needs is stored in one ``PipelineModel``: the defaults
for missing inputs, the runtime and year bucket edges, the sorted genre
vocabulary, the Naive Bayes weights and the list of trained labels.  Spark's
Naive Bayes numbers classes by position among the labels present in training,
so a final stage maps the position back to the label; a reloaded model
therefore predicts exactly like the trained one, even when a band was absent
from the training data.

Training is one aggregation job (Spark sums the feature vectors per class), and
scoring is a map-only transform of the table being scored.
"""

from __future__ import annotations

import math
import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import Bucketizer, CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rating bands of the three labels, in label order.
BANDS = ("0-4", "4-7", "7-10")
# Label from the integer part t of the rating: 0 if t < 4, 1 if t < 7, else 2.
RATING_SPLITS = (4, 7)
# Runtime classes 0-5: below 90, 120, 180, 210, 240 minutes, then the rest.
RUNTIME_SPLITS = (-math.inf, 90.0, 120.0, 180.0, 210.0, 240.0, math.inf)
# Year classes 0-4: below 1925, 1950, 1975, 2000, then the rest.
YEAR_SPLITS = (-math.inf, 1925.0, 1950.0, 1975.0, 2000.0, math.inf)
# Inputs assumed when a request leaves them out.
DEFAULT_RUNTIME = 120
DEFAULT_YEAR = 2000
SMOOTHING = 1.0
HOLDOUT_SEED = 42


def training_rows(movies: DataFrame) -> DataFrame:
    """Movies with a rating, a runtime and a year; nothing else is dropped."""
    return movies.where(
        F.col("averageRating").isNotNull() & F.col("runtimeMinutes").isNotNull() & F.col("startYear").isNotNull()
    )


def rating_class(rating: str = "averageRating") -> F.Column:
    """Label 0, 1 or 2 from the rating truncated to an integer."""
    t = F.col(rating).cast("int")
    low, high = RATING_SPLITS
    return F.when(t < low, 0).when(t < high, 1).otherwise(2).cast("int")


def genre_vocabulary(training: DataFrame) -> DataFrame:
    """Distinct genres of the training rows in code-point order (feature order)."""
    return training.select(F.explode("genres").alias("genre")).distinct().orderBy("genre")


def _prepare_stage() -> SQLTransformer:
    return SQLTransformer(
        statement=(
            "SELECT *, coalesce(genres, array()) AS genre_list, "
            f"CAST(coalesce(runtimeMinutes, {DEFAULT_RUNTIME}) AS DOUBLE) AS runtime_value, "
            f"CAST(coalesce(startYear, {DEFAULT_YEAR}) AS DOUBLE) AS year_value FROM __THIS__"
        )
    )


def feature_stages(vocabulary: list[str]) -> list:
    """Stages that turn (genres, runtimeMinutes, startYear) into ``features``."""
    return [
        _prepare_stage(),
        Bucketizer(splits=list(RUNTIME_SPLITS), inputCol="runtime_value", outputCol="runtimeCategoryD"),
        Bucketizer(splits=list(YEAR_SPLITS), inputCol="year_value", outputCol="yearCategoryD"),
        CountVectorizerModel.from_vocabulary(vocabulary, inputCol="genre_list", outputCol="genre_flags", binary=True),
        VectorAssembler(inputCols=["genre_flags", "runtimeCategoryD", "yearCategoryD"], outputCol="features"),
    ]


def _label_stage(labels: list[int]) -> SQLTransformer:
    label_list = ", ".join(str(int(x)) for x in labels)
    bands = ", ".join(f"'{b}'" for b in BANDS)
    return SQLTransformer(
        statement=(
            f"SELECT *, element_at(array({label_list}), CAST(prediction AS INT) + 1) AS label, "
            f"element_at(array({bands}), element_at(array({label_list}), CAST(prediction AS INT) + 1) + 1) AS band "
            "FROM __THIS__"
        )
    )


def rating_features(movies: DataFrame, vocabulary: list[str] | None = None) -> DataFrame:
    """Label and feature vector of every training movie."""
    training = training_rows(movies)
    if vocabulary is None:
        vocabulary = collect_vocabulary(training)
    featurized = Pipeline(stages=feature_stages(vocabulary)).fit(training).transform(
        training.withColumn("ratingCategory", rating_class())
    )
    return featurized.select(
        "tconst",
        "ratingCategory",
        F.col("runtimeCategoryD").cast("int").alias("runtimeCategory"),
        F.col("yearCategoryD").cast("int").alias("yearCategory"),
        vector_to_array("features").alias("features"),
    )


def collect_vocabulary(training: DataFrame) -> list[str]:
    """The genre vocabulary as a Python list: model metadata, one entry per genre."""
    return [r["genre"] for r in genre_vocabulary(training).collect()]


def train_rating_model(movies: DataFrame, vocabulary: list[str] | None = None) -> PipelineModel:
    """Fits the whole pipeline on every training movie; their genres are the vocabulary by default."""
    training = training_rows(movies).withColumn("ratingCategory", rating_class())
    if vocabulary is None:
        vocabulary = collect_vocabulary(training)
    featurize = Pipeline(stages=feature_stages(vocabulary)).fit(training)
    features = featurize.transform(training)
    nb = NaiveBayes(
        smoothing=SMOOTHING, modelType="multinomial", labelCol="ratingCategory", featuresCol="features"
    ).fit(features)
    labels = [r["ratingCategory"] for r in features.select("ratingCategory").distinct().orderBy("ratingCategory").collect()]
    return PipelineModel(stages=[*featurize.stages, nb, _label_stage(labels)])


def model_weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The trained weights: one row per present label and feature index.

    The weights are a few hundred numbers of model metadata, built into a
    DataFrame on the driver.
    """
    nb = model.stages[-2]
    labels = _labels_of(model)
    pi = nb.pi.toArray()
    theta = nb.theta.toArray()
    rows = [
        (int(labels[c]), int(j), float(pi[c]), float(theta[c][j]))
        for c in range(len(labels))
        for j in range(theta.shape[1])
    ]
    return spark.createDataFrame(rows, "label INT, feature INT, log_prior DOUBLE, log_theta DOUBLE")


def _labels_of(model: PipelineModel) -> list[int]:
    """The trained labels, in class-position order, from the label stage."""
    statement = model.stages[-1].getStatement()
    found = re.search(r"array\(([0-9, ]+)\)", statement)
    return [int(x) for x in found.group(1).split(",")]


def save_model(model: PipelineModel, path: str) -> None:
    """Stores the model, replacing the previous one at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def predict_rating_band(model: PipelineModel, candidates: DataFrame, key: str) -> DataFrame:
    """Label and band of every candidate row (genres, runtimeMinutes, startYear).

    Missing runtime and year take the defaults; a null genre list counts as
    empty; names outside the vocabulary are ignored and repeats count once.
    """
    scored = model.transform(candidates.select(key, "genres", "runtimeMinutes", "startYear"))
    return scored.select(key, F.col("label").cast("int").alias("label"), "band")


def holdout_accuracy(movies: DataFrame, test_percent: int = 10, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Accuracy on a held-out share of the training movies.

    The split hashes the movie id with a seed, so it does not depend on how the
    data is partitioned, and the held-out movies never reach training.
    """
    bucket = F.pmod(F.xxhash64(F.col("tconst"), F.lit(seed)), F.lit(100))
    held_out = bucket < F.lit(test_percent)
    training = training_rows(movies)
    model = train_rating_model(training.where(~held_out))
    test = training.where(held_out).withColumn("ratingCategory", rating_class())
    predictions = model.transform(test).withColumn("label_d", F.col("label").cast("double")).withColumn(
        "truth", F.col("ratingCategory").cast("double")
    )
    accuracy = MulticlassClassificationEvaluator(
        labelCol="truth", predictionCol="label_d", metricName="accuracy"
    ).evaluate(predictions)
    counts = predictions.agg(F.count(F.lit(1)).alias("test_rows")).first()["test_rows"]
    spark = movies.sparkSession
    return spark.createDataFrame(
        [(float(accuracy), int(counts), test_percent / 100.0, seed)],
        "accuracy DOUBLE, test_rows BIGINT, test_fraction DOUBLE, seed INT",
    )


def rating_band_confusion(movies: DataFrame, held_out_ending: str = "0") -> DataFrame:
    """How many held-out movies of each true band the model puts into each band.

    Movies whose id ends in ``held_out_ending`` are held out, so the split never changes; the
    model is fitted to the others with the genres of all.  All nine pairs of bands have a row.
    """
    training = training_rows(movies)
    held_out = F.col("tconst").endswith(held_out_ending)
    model = train_rating_model(training.where(~held_out), collect_vocabulary(training))
    tested = model.transform(training.where(held_out).withColumn("ratingCategory", rating_class()))
    bands = F.array(*[F.lit(band) for band in BANDS])
    counts = tested.groupBy(bands[F.col("ratingCategory")].alias("true_band"), F.col("band").alias("predicted_band")).agg(
        F.count(F.lit(1)).alias("movies")
    )
    pairs = movies.sparkSession.createDataFrame([(a, b) for a in BANDS for b in BANDS], "true_band STRING, predicted_band STRING")
    return pairs.join(counts, ["true_band", "predicted_band"], "left").fillna(0, ["movies"])

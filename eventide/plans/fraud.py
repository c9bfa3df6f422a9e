"""Fraud model: training on labelled transactions, scoring the live stream."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import ml
from eventide.plans.common import drain_append, topic_rows
from eventide.session import scratch_path
from eventide.tables import FRAUD_TRAINING, read_table

TOPIC = "live_transactions"
LABEL = "is_fraud"


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with every feature and the label present; repeats kept."""
    rows = read_table(spark, data_dir, FRAUD_TRAINING)
    complete = F.lit(True)
    for c in ml.FRAUD_FEATURES + [LABEL]:
        complete = complete & F.col(c).isNotNull()
    return rows.where(complete)


def train_and_save(spark: SparkSession, data_dir: str, model_dir: str):
    """Fit the classifier and save it (with its feature assembly) to ``model_dir``."""
    model = ml.train(training_rows(spark, data_dir), ml.FRAUD_FEATURES, LABEL)
    ml.save_model(model, model_dir)
    return model


def fraud_model_train(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train and save the model; return each training row with its probability and prediction."""
    model_dir = model_dir or scratch_path(spark, "fraud-model")
    train_and_save(spark, data_dir, model_dir)
    scored = ml.score(training_rows(spark, data_dir), ml.load_model(model_dir))
    return scored.select(*ml.FRAUD_FEATURES, LABEL, "probability", "prediction")


def fraud_stream_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score the live transaction stream with the saved model; keep predicted fraud.

    Without a ``model_dir`` the model is first trained and saved as in
    :func:`fraud_model_train`. Messages with a null feature are skipped.
    """
    if model_dir is None:
        model_dir = scratch_path(spark, "fraud-model")
        train_and_save(spark, data_dir, model_dir)
    model = ml.load_model(model_dir)
    stream = ml.flag(topic_rows(spark, data_dir, TOPIC, stream=True), model)
    stream = stream.select("transaction_id", *ml.FRAUD_FEATURES, "prediction")
    return drain_append(spark, stream, "fraud-scoring")


def held_out_scores(rows: DataFrame, folds: int = 5) -> DataFrame:
    """Each labelled row with its ``probability`` of fraud under a model that did not learn from it.

    Rows are dealt to ``folds`` parts by a hash of their values, so equal rows are held out together.
    Needs rows of at least two parts.
    """
    dealt = rows.withColumn("fold", F.pmod(F.xxhash64(*ml.FRAUD_FEATURES, LABEL), F.lit(folds)))
    parts = []
    for (fold,) in dealt.select("fold").distinct().orderBy("fold").collect():
        model = ml.train(dealt.where(F.col("fold") != fold), ml.FRAUD_FEATURES, LABEL)
        parts.append(ml.score(dealt.where(F.col("fold") == fold), model).select(LABEL, "probability"))
    return reduce(DataFrame.union, parts)


def threshold_report(scores: DataFrame, percents: list[int]) -> DataFrame:
    """Right and wrong decisions, precision and recall for each threshold, counted in one pass."""
    fraud = F.col(LABEL) == 1
    counts = scores.agg(*(F.array(*(F.count_if(hit & fact) for hit in (flagged, ~flagged) for fact in (fraud, ~fraud))).alias(str(t))
                          for t in percents for flagged in [F.col("probability") > t / 100]))
    each = counts.select(F.explode(F.array(*(F.struct(F.lit(t).alias("threshold_percent"), F.col(str(t)).alias("n")) for t in percents))).alias("r"))
    n = lambda i: F.col("r.n")[i]
    return each.select("r.threshold_percent", n(0).alias("true_positives"), n(1).alias("false_positives"), n(3).alias("true_negatives"),
                       n(2).alias("false_negatives"), F.try_divide(n(0), n(0) + n(1)).alias("precision"), F.try_divide(n(0), n(0) + n(2)).alias("recall"))


def fraud_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the fraud model does on transactions it was not trained on, at thresholds from 10 to 90 percent."""
    return threshold_report(held_out_scores(training_rows(spark, data_dir)), list(range(10, 100, 10)))

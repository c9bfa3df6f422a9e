"""Fraud scoring with MLlib: feature assembly, logistic regression, model files."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAUD_FEATURES = ["amount", "hour_of_day", "is_foreign_transaction"]


def features(columns: list[str], handle_invalid: str = "skip") -> VectorAssembler:
    """One unscaled feature vector from numeric columns; rows with a null feature are skipped."""
    return VectorAssembler(inputCols=columns, outputCol="features", handleInvalid=handle_invalid)


def train(df: DataFrame, feature_columns: list[str], label: str) -> PipelineModel:
    """Fit feature assembly and a binary logistic regression with default settings."""
    labelled = df.withColumn("label", F.col(label).cast("double"))
    pipeline = Pipeline(stages=[features(feature_columns), LogisticRegression()])
    return pipeline.fit(labelled)


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline, replacing any earlier one."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline."""
    return PipelineModel.load(path)


def score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``probability`` (of class 1) and ``prediction``; works on tables and streams."""
    scored = model.transform(df)
    return scored.withColumn("probability", vector_to_array(F.col("probability"))[1])


def flag(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Scored rows predicted as class 1."""
    return score(df, model).where(F.col("prediction") == F.lit(1.0))

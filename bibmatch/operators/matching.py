"""Matching models: the shared-id rule, the reproducible split and boosted trees."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
TRAIN_PERCENT = 70

# Boosted-tree settings of the matcher.
GBT_PARAMS = dict(
    maxIter=20,
    maxDepth=5,
    stepSize=0.1,
    maxBins=32,
    lossType="logistic",
    subsamplingRate=1.0,
)


def match_by_id(x: str = "original_id_x", y: str = "original_id_y") -> Column:
    """1 when both ids are non-null and equal as exact text, else 0."""
    return F.coalesce(F.col(x) == F.col(y), F.lit(False)).cast("int")


def split_bucket(id_text: Column | str, seed: int = SEED) -> Column:
    """``int(md5('<seed>:<id>')[:8], 16) % 100``: stable under repartitioning
    and row order, and equal for all rows of one id."""
    c = F.col(id_text) if isinstance(id_text, str) else id_text
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def is_training(id_text: Column | str, seed: int = SEED, percent: int = TRAIN_PERCENT) -> Column:
    return split_bucket(id_text, seed) < percent


def split_train_validation(df: DataFrame, id_col: str = "input_id", seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    flag = is_training(id_col, seed)
    return df.filter(flag), df.filter(~flag)


def to_vector(df: DataFrame, features: str = "features") -> DataFrame:
    return df.withColumn(features, array_to_vector(F.col(features)))


def train_matcher(df: DataFrame, seed: int = SEED, **overrides) -> GBTClassificationModel:
    """Fit binary boosted trees on ``features`` (array<double>) and ``label``."""
    params = {**GBT_PARAMS, **overrides}
    gbt = GBTClassifier(labelCol="label", featuresCol="features", seed=seed, **params)
    return gbt.fit(to_vector(df.filter(F.col("label").isNotNull())))


def score_pairs(model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    """Append ``raw_score`` (the duplicate-class margin), ``probability`` of a
    duplicate and ``prediction`` (1.0 when probability > 0.5)."""
    scored = model.transform(to_vector(df))
    raw = vector_to_array(F.col("rawPrediction"))
    prob = vector_to_array(F.col("probability"))
    return (
        scored.withColumn("raw_score", raw[1])
        .withColumn("probability", prob[1])
        .withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))
        .withColumn("features", vector_to_array(F.col("features")))
        .drop("rawPrediction")
    )

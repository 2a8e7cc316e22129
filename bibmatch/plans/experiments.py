"""The main pipeline and its model experiments.

``prepare_pairs`` goes from raw records, lookups and a pair list to one
feature row per attached pair, writing the cleaned wide pairs on the way.
The experiments fit boosted trees on those features.  Feature rows are
materialised once in the shared work folder and read by every fit and
scoring pass, so the joins and the Python similarity stage run once.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import features as ft
from ..operators import matching, metrics, pairs as pr, review, versions
from ..operators.cleaning import clean_records
from ..operators.ordering import restore_input_order
from ..sources import files, sinks, storage
from ..sources.tables import read_hidden_pairs, read_lookups, read_records, read_train_pairs
from .pairs import check_positional
from .records import CLEAN_COLUMNS

SPLIT_COL = "is_train"


# ---------------------------------------------------------------- the main job

def build_wide_pairs(pairs: DataFrame, records: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Clean records once, then attach both records to each pair.  Columns
    keep the record table's order, with each id replaced by its name."""
    return pr.attach_records(pairs, clean_records(records, lookups))


def prepare_pair_features(
    pairs: DataFrame,
    records: DataFrame,
    lookups: dict[str, DataFrame],
    wide_path: str,
    feature_set=ft.fuzzy_features,
) -> DataFrame:
    """Clean, attach, write the wide pairs to ``wide_path`` and return the
    feature rows computed from the written table."""
    wide = build_wide_pairs(pairs, records, lookups)
    sinks.sink_cleaned_pairs(wide, wide_path)
    stored = records.sparkSession.read.parquet(wide_path)
    return feature_set(stored)


def prepare_pairs_from_files(
    spark: SparkSession,
    records_path: str,
    lookup_paths: dict[str, str],
    pairs_path: str,
    out_dir: str,
) -> DataFrame:
    """The main job over exported files: CSV record shards and a CSV pair
    list (all text, bound by header name) and five JSON lookups in either
    layout, keyed by the record id column they resolve."""
    records = files.scan_records(spark, records_path)
    pairs = files.scan_pairs(spark, pairs_path)
    lookups = {id_col: files.scan_lookup(spark, p) for id_col, p in lookup_paths.items()}
    return prepare_pair_features(pairs, records, lookups, os.path.join(out_dir, "wide_pairs"))


def prepare_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feature rows of the labelled pairs; the cleaned wide pairs are written
    to the shared work folder on the way."""
    out_dir = out_dir or storage.new_run_dir(spark, "prepare_pairs")
    return prepare_pair_features(
        read_train_pairs(spark, data_dir),
        read_records(spark, data_dir),
        read_lookups(spark, data_dir),
        os.path.join(out_dir, "wide_pairs"),
    )


def hard_positive_review(spark: SparkSession, data_dir: str, wide_pairs: str | None = None) -> DataFrame:
    """True duplicates whose original ids differ, read from the written wide
    pair table, nulls filled for display, columns in name order.  ``wide_pairs``
    names the table that ``prepare_pairs`` wrote; without it one is written."""
    if wide_pairs is None:
        out_dir = storage.new_run_dir(spark, "hard_positive_review")
        wide_pairs = os.path.join(out_dir, "wide_pairs")
        wide = build_wide_pairs(read_train_pairs(spark, data_dir), read_records(spark, data_dir), read_lookups(spark, data_dir))
        sinks.sink_cleaned_pairs(wide, wide_pairs)
    return pr.side_by_side_view(review.fill_nulls_by_type(review.hard_positives(spark.read.parquet(wide_pairs))))


# ---------------------------------------------------------------- holdout experiments

def _labelled_features(
    spark: SparkSession, data_dir: str, add_features, out_dir: str, keep_wide: bool = False
) -> DataFrame:
    """Labelled pairs with features, the encoded label and the split flag,
    materialised once (with every wide column when ``keep_wide``).  The split
    reads the input_id text as given."""
    pairs = read_train_pairs(spark, data_dir).withColumn(SPLIT_COL, matching.is_training("input_id"))
    wide = build_wide_pairs(pairs, read_records(spark, data_dir), read_lookups(spark, data_dir))
    rows = add_features(wide, label_col="label_int").filter(F.col("label_int").isNotNull())
    if not keep_wide:
        rows = rows.select("label_int", "features", "original_id_engineered", SPLIT_COL)
    return storage.materialize(rows, os.path.join(out_dir, "features"))


def _fit_rows(df: DataFrame) -> DataFrame:
    return df.select(F.col("label_int").alias("label"), "features")


def _holdout_scored(spark: SparkSession, data_dir: str, add_features, job: str) -> DataFrame:
    """Every labelled row (training and holdout) scored by a model fitted on
    the training part; ``is_train`` tells the parts apart."""
    out_dir = storage.new_run_dir(spark, job)
    rows = _labelled_features(spark, data_dir, add_features, out_dir)
    model = matching.train_matcher(_fit_rows(rows.filter(F.col(SPLIT_COL))))
    return matching.score_pairs(model, rows.select(
        F.col("label_int").alias("label"), "features", "original_id_engineered", SPLIT_COL
    ))


def _holdout(spark: SparkSession, data_dir: str, add_features, job: str) -> DataFrame:
    scored = _holdout_scored(spark, data_dir, add_features, job)
    hold = ~F.col(SPLIT_COL)
    rule = (F.col("original_id_engineered") == 1).cast("double")
    label = F.col("label").cast("double")
    n_hold = F.count_if(hold).cast("double")
    return scored.agg(
        F.count_if(F.col(SPLIT_COL)).alias("train_rows"),
        F.count_if(hold).alias("holdout_rows"),
        F.try_divide(F.count_if(hold & (label == F.col("prediction"))).cast("double"), n_hold).alias("accuracy"),
        F.try_divide(F.count_if(hold & (label == rule)).cast("double"), n_hold).alias("rule_accuracy"),
    )


def matcher_threshold_sweep(spark: SparkSession, data_dir: str, steps: int = 20) -> DataFrame:
    """Holdout precision, recall and accuracy of the matcher when a pair is
    called a duplicate at probability above each threshold k/steps.

    Each holdout row falls into the bucket ``ceil(p * steps) - 1`` (from -1 to
    ``steps - 1``), so ``p > k/steps`` exactly when its bucket is at least
    ``k``.  One pass builds a histogram of at most ``steps + 1`` buckets;
    cumulative sums over it give every threshold."""
    scored = _holdout_scored(spark, data_dir, ft.add_fuzzy_features, "matcher_threshold_sweep")
    hold = scored.filter(~F.col(SPLIT_COL))
    bucket = (F.ceil(F.col("probability") * steps) - 1).cast("int")
    hist = hold.groupBy(bucket.alias("k")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    ks = spark.range(-1, steps).select(F.col("id").cast("int").alias("k"))
    full = ks.join(hist, "k", "left").select(
        "k", F.coalesce("pos", F.lit(0)).alias("pos"), F.coalesce("neg", F.lit(0)).alias("neg")
    )
    at_or_above = Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cum = full.select(
        "k",
        F.sum("pos").over(at_or_above).alias("tp"),
        F.sum("neg").over(at_or_above).alias("fp"),
        F.sum("pos").over(everything).alias("all_pos"),
        F.sum("neg").over(everything).alias("all_neg"),
    ).filter(F.col("k") >= 1)
    tp, fp = F.col("tp"), F.col("fp")
    fn, tn = F.col("all_pos") - tp, F.col("all_neg") - fp
    return cum.select(
        (F.col("k") / F.lit(steps)).alias("threshold"),
        tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        fn.cast("bigint").alias("fn"),
        tn.cast("bigint").alias("tn"),
        F.try_divide(tp.cast("double"), (tp + fp).cast("double")).alias("precision"),
        F.try_divide(tp.cast("double"), (tp + fn).cast("double")).alias("recall"),
        F.try_divide((tp + tn).cast("double"), (tp + fp + fn + tn).cast("double")).alias("accuracy"),
    ).orderBy("threshold")


def holdout_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pair features, split 70/30 by a seeded hash, train boosted
    trees and report holdout accuracy next to the shared-id rule's."""
    return _holdout(spark, data_dir, ft.add_fuzzy_features, "holdout_experiment")


def overlap_holdout_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holdout experiment with the token-overlap feature set."""
    return _holdout(spark, data_dir, ft.add_overlap_features, "overlap_holdout_experiment")


def _slots_of(name: str) -> list[int]:
    col = f"{name}_engineered"
    return [i for i, c in enumerate(ft.SLOT_COLUMNS) if c == col]


def _ablation_accuracy(rows: DataFrame, name: str) -> tuple[str, float | None]:
    slots = _slots_of(name)
    df = rows
    if slots:
        df = rows.withColumn(
            "features",
            F.transform("features", lambda v, i: F.when(i.isin(slots), F.lit(0.0)).otherwise(v)),
        )
    model = matching.train_matcher(df.filter(F.col(SPLIT_COL)).drop(SPLIT_COL))
    scored = matching.score_pairs(model, df.filter(~F.col(SPLIT_COL)).drop(SPLIT_COL))
    acc = scored.agg(metrics.accuracy().alias("a")).first()["a"]
    return name, (float(acc) if acc is not None else None)


def feature_ablation(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """Holdout accuracy with each feature's slots zeroed in turn, and the
    drop against the run that keeps every feature.

    The 16 fits read one materialised feature table and are independent, so
    ``parallelism`` of them are submitted at a time (as a cross-validator
    does); Spark schedules their tasks side by side."""
    out_dir = storage.new_run_dir(spark, "feature_ablation")
    rows = _labelled_features(spark, data_dir, ft.add_fuzzy_features, out_dir)
    rows = rows.select(F.col("label_int").alias("label"), "features", SPLIT_COL)
    names = ["none", *ft.FEATURE_NAMES]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(inheritable_thread_target(spark)(lambda n: _ablation_accuracy(rows, n)), names))
    base = dict(results)["none"]
    out = [(n, a, (base - a) if (base is not None and a is not None) else None) for n, a in results]
    return spark.createDataFrame(out, "left_out string, accuracy double, drop double")


# ---------------------------------------------------------------- fitted matcher

def _fit_all(spark: SparkSession, data_dir: str, out_dir: str, records: DataFrame | None = None):
    pairs = read_train_pairs(spark, data_dir)
    recs = records if records is not None else read_records(spark, data_dir)
    wide = build_wide_pairs(pairs, recs, read_lookups(spark, data_dir))
    rows = storage.materialize(
        ft.fuzzy_features(wide).filter(F.col("label").isNotNull()), os.path.join(out_dir, "training_features")
    )
    model = matching.train_matcher(rows.select("label", "features"))
    return model, rows


def train_matcher(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit boosted trees on every labelled pair, save the model for scoring
    jobs (``<out_dir>/model``) and describe the fit."""
    out_dir = out_dir or storage.new_run_dir(spark, "train_matcher")
    model, rows = _fit_all(spark, data_dir, out_dir)
    model.write().save(os.path.join(out_dir, "model"))
    scored = matching.score_pairs(model, rows.select("label", "features"))
    stats = scored.agg(F.count("*").alias("training_rows"), metrics.accuracy().alias("training_accuracy"))
    return stats.select(
        "training_rows",
        F.lit(model.getNumTrees).cast("int").alias("trees"),
        F.lit(model.getOrDefault("maxDepth")).cast("int").alias("max_depth"),
        "training_accuracy",
    )


def load_matcher(path: str) -> GBTClassificationModel:
    return GBTClassificationModel.load(path)


def score_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Score every hidden pair row (each pair set runs the same way, without
    labels) with the matcher saved by :func:`train_matcher` at ``model_path``,
    or with one fitted here on the labelled pairs when no path is given."""
    out_dir = out_dir or storage.new_run_dir(spark, "score_pairs")
    if model_path is not None:
        model = load_matcher(model_path)
    else:
        model, _ = _fit_all(spark, data_dir, out_dir)
    hidden = prepare_pair_features(
        read_hidden_pairs(spark, data_dir),
        read_records(spark, data_dir),
        read_lookups(spark, data_dir),
        os.path.join(out_dir, "hidden_wide_pairs"),
    )
    scored = matching.score_pairs(model, hidden)
    return scored.select("input_id", "pair_set", "key1", "key2", "raw_score", "probability", "prediction")


def score_unlabeled_sets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on every labelled pair over the newest version of each record,
    score both hidden pair sets, and write per pair set the scored pairs (CSV,
    feature values as plain numbers) and the positional submission file."""
    out_dir = out_dir or storage.new_run_dir(spark, "score_unlabeled_sets")
    hidden_pairs = read_hidden_pairs(spark, data_dir)
    check_positional(hidden_pairs)
    latest = versions.latest_record_versions(read_records(spark, data_dir))
    lookups = read_lookups(spark, data_dir)
    recs = storage.materialize(
        clean_records(latest, lookups).select(*CLEAN_COLUMNS), os.path.join(out_dir, "clean_records")
    )
    # All pair lists in one join, so that the records are shuffled once.
    train = read_train_pairs(spark, data_dir).withColumn("is_hidden", F.lit(False))
    both = train.unionByName(hidden_pairs.withColumn("is_hidden", F.lit(True)), allowMissingColumns=True)
    rows = storage.materialize(
        ft.fuzzy_features(pr.attach_records(both, recs), extra=["is_hidden"]), os.path.join(out_dir, "features")
    )
    model = matching.train_matcher(rows.filter("not is_hidden and label is not null").select("label", "features"))
    model.write().save(os.path.join(out_dir, "model"))
    hidden = rows.filter("is_hidden").drop("is_hidden")
    scored = storage.materialize(
        matching.score_pairs(model, hidden).drop("raw_score"), os.path.join(out_dir, "scored")
    )
    sinks.write_csv(sinks.plain_numbers(scored), os.path.join(out_dir, "predictions"), partition_by=["pair_set"])
    lines = restore_input_order(scored, within=["pair_set"]).select(
        "pair_set", "position", F.when(F.col("prediction") != 0, "True").otherwise("False").alias("line")
    )
    sinks.sink_submissions(lines, os.path.join(out_dir, "submissions"))
    return scored.select("pair_set", "input_id", "key1", "key2", "probability", "prediction")


def model_error_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows the matcher gets wrong, both records side by side, with
    the model's prediction and probability."""
    out_dir = storage.new_run_dir(spark, "model_error_review")
    rows = _labelled_features(spark, data_dir, ft.add_fuzzy_features, out_dir, keep_wide=True)
    model = matching.train_matcher(_fit_rows(rows.filter(F.col(SPLIT_COL))))
    hold = rows.filter(~F.col(SPLIT_COL))
    wide_cols = [c for c in hold.columns if c.endswith(("_x", "_y")) or c in ("input_id", "key1", "key2", "label")]
    scored = matching.score_pairs(
        model, hold.select(*wide_cols, "label_int", "features").withColumnRenamed("label", "label_text")
        .withColumnRenamed("label_int", "label")
    )
    wrong = scored.filter(F.col("prediction") != F.col("label").cast("double"))
    out = wrong.drop("label", "features").withColumnRenamed("label_text", "label")
    return pr.side_by_side_view(out.select(*wide_cols, "prediction", "probability"))


def suspect_labels(spark: SparkSession, data_dir: str, confidence: float = 0.95) -> DataFrame:
    """Labelled pairs whose label is probably wrong: an out-of-fold matcher
    prediction made with probability at least ``confidence`` (either way) and
    the shared-id rule agree with each other but not with the label.

    Each half of the seeded split is scored by a model fitted on the other
    half, so no pair is judged by a model that saw it."""
    out_dir = storage.new_run_dir(spark, "suspect_labels")
    rows = _labelled_features(spark, data_dir, ft.add_fuzzy_features, out_dir, keep_wide=True)
    scored = None
    for part in (True, False):
        model = matching.train_matcher(_fit_rows(rows.filter(F.col(SPLIT_COL) != part)))
        side = matching.score_pairs(
            model,
            rows.filter(F.col(SPLIT_COL) == part).select(
                "input_id", "key1", "key2", F.col("label").alias("label_text"),
                F.col("label_int").alias("label"), "features", "original_id_engineered",
            ),
        )
        scored = side if scored is None else scored.unionByName(side)
    rule = (F.col("original_id_engineered") == 1).cast("double")
    confident = (F.col("probability") >= confidence) | (F.col("probability") <= 1 - confidence)
    out = scored.filter(
        confident & (F.col("prediction") == rule) & (F.col("prediction") != F.col("label").cast("double"))
    )
    return out.select(
        "input_id", "key1", "key2", F.col("label_text").alias("label"), "probability",
        rule.alias("rule_prediction"),
    )

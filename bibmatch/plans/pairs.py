"""Pair-level jobs: attaching records, the shared-id rule, label and pair
audits, splits, ordering and positional submission files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.labels import encode_label as label_expr
from ..operators import matching, metrics, pairs as pr, review
from ..operators.ordering import restore_input_order as order_by_input
from ..operators.validation import pair_status
from ..operators.versions import newest_ids
from ..sources import sinks, storage
from ..sources.sinks import check_positional
from ..sources.tables import read_hidden_pairs, read_records, read_train_pairs
from . import sqltext as q
from .records import CLEAN_RECORDS_SQL, cleaned

TRAIN_PAIR_COLUMNS = ["input_id", "key1", "key2", "label"]


def wide_train_pairs(spark: SparkSession, data_dir: str, how: str = "left") -> DataFrame:
    return pr.attach_records(read_train_pairs(spark, data_dir), cleaned(spark, data_dir), how)


# ---------------------------------------------------------------- attaching records

def attach_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled pair with both cleaned records (``_x`` / ``_y``)."""
    return wide_train_pairs(spark, data_dir)


ATTACH_RECORDS_SQL = q.wide_pairs("train_pairs", CLEAN_RECORDS_SQL, TRAIN_PAIR_COLUMNS)


def attach_records_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """As attach_records, keeping only pairs whose two keys both have records."""
    return wide_train_pairs(spark, data_dir, "inner")


ATTACH_RECORDS_INNER_SQL = q.wide_pairs("train_pairs", CLEAN_RECORDS_SQL, TRAIN_PAIR_COLUMNS, "INNER")


def side_by_side_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide pair columns ordered by name so each field's sides sit together."""
    return pr.side_by_side_view(wide_train_pairs(spark, data_dir))


def _sorted_select(sql: str, columns: list[str]) -> str:
    return f"SELECT {', '.join(sorted(columns))} FROM ({sql})"


WIDE_COLUMNS = TRAIN_PAIR_COLUMNS + [
    f"{c}_{s}" for s in ("x", "y") for c in q.CLEAN_COLUMNS if c != "pkey"
]
SIDE_BY_SIDE_VIEW_SQL = _sorted_select(ATTACH_RECORDS_SQL, WIDE_COLUMNS)


# ---------------------------------------------------------------- labels, order, split

def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw label text and its 1 / 0 / null encoding."""
    return read_train_pairs(spark, data_dir).select(
        F.col("input_id").try_cast("bigint").alias("input_id"),
        F.col("label").alias("label_text"),
        label_expr("label").alias("label"),
    )


ENCODE_LABEL_SQL = f"SELECT {q.input_id()} AS input_id, label AS label_text, {q.label()} AS label FROM train_pairs"


def restore_input_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled pairs in numeric input_id order with their 1-based position."""
    ordered = order_by_input(read_train_pairs(spark, data_dir))
    return ordered.select("input_id", "position", "key1", "key2", "label")


RESTORE_INPUT_ORDER_SQL = f"""
SELECT {q.input_id()} AS input_id, row_number() OVER (ORDER BY {q.input_id()}) AS position, key1, key2, label
FROM train_pairs
"""


def split_train_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible ~70/30 split by a seeded hash of the input_id text."""
    pairs = read_train_pairs(spark, data_dir)
    return pairs.select(
        F.col("input_id").try_cast("bigint").alias("input_id"),
        F.when(matching.is_training("input_id"), "train").otherwise("holdout").alias("split"),
    )


_SPLIT_BUCKET = "(('0x' || substr(md5('42:' || input_id), 1, 8))::BIGINT % 100)"
SPLIT_TRAIN_VALIDATION_SQL = (
    f"SELECT {q.input_id()} AS input_id, CASE WHEN {_SPLIT_BUCKET} < 70 THEN 'train' ELSE 'holdout' END AS split "
    "FROM train_pairs"
)


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw label text: rows, distinct unordered pairs, rows naming an
    unknown record."""
    pairs = read_train_pairs(spark, data_dir)
    keys = read_records(spark, data_dir).select("pkey").distinct()
    k1 = keys.select(F.col("pkey").alias("key1"), F.lit(True).alias("_k1"))
    k2 = keys.select(F.col("pkey").alias("key2"), F.lit(True).alias("_k2"))
    df = pairs.join(k1, "key1", "left").join(k2, "key2", "left")
    key_a, key_b = pr.unordered_pair()
    return df.groupBy("label").agg(
        F.count("*").alias("pairs"),
        F.count_distinct(key_a, key_b).alias("distinct_pairs"),
        F.count_if(F.col("_k1").isNull() | F.col("_k2").isNull()).alias("unknown_key_pairs"),
    )


LABEL_BALANCE_SQL = """
WITH k AS (SELECT DISTINCT pkey FROM pubs)
SELECT t.label, count(*) AS pairs, count(DISTINCT (least(t.key1, t.key2), greatest(t.key1, t.key2))) AS distinct_pairs,
       count(*) FILTER (WHERE k1.pkey IS NULL OR k2.pkey IS NULL) AS unknown_key_pairs
FROM train_pairs t LEFT JOIN k k1 ON k1.pkey = t.key1 LEFT JOIN k k2 ON k2.pkey = t.key2
GROUP BY t.label
"""


# ---------------------------------------------------------------- shared-id rule

def match_by_id_rows(spark: SparkSession, data_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Raw records inner-joined twice onto the labelled pairs, with the rule's
    prediction; ``records`` may replace the raw table (same keys and ids)."""
    recs = records if records is not None else read_records(spark, data_dir)
    wide = pr.attach_records(read_train_pairs(spark, data_dir), recs.select("pkey", "original_id"), "inner")
    return wide.select(
        "input_id", "key1", "key2", label_expr("label").alias("label"),
        matching.match_by_id().alias("prediction"),
    )


def match_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule baseline: a pair is a duplicate exactly when both original ids match."""
    return match_by_id_rows(spark, data_dir)


MATCH_BY_ID_SQL = f"""
SELECT {q.input_id('t.input_id')} AS input_id, t.key1, t.key2, {q.label('t.label')} AS label,
       CAST(coalesce(x.original_id = y.original_id, false) AS INTEGER) AS prediction
FROM train_pairs t JOIN pubs x ON x.pkey = t.key1 JOIN pubs y ON y.pkey = t.key2
"""


def misclassified_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule rows whose prediction differs from the label or whose label is missing."""
    return review.misclassified_pairs(match_by_id_rows(spark, data_dir))


MISCLASSIFIED_PAIRS_SQL = f"SELECT * FROM ({MATCH_BY_ID_SQL}) WHERE coalesce(label <> prediction, true)"


def id_rule_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, accuracy, recall and precision of the shared-id rule."""
    rows = match_by_id_rows(spark, data_dir)
    counts = rows.agg(*metrics.confusion_aggregates(total_name="joined_rows"))
    return counts.select("joined_rows", "tp", "fp", "fn", "tn", *metrics.rate_columns("joined_rows"))


def _metric_sql(source: str, total: str, group: str | None = None) -> str:
    g = f"{group}, " if group else ""
    gb = f" GROUP BY {group}" if group else ""
    return f"""
SELECT {g}{total}, tp, fp, fn, tn,
  CASE WHEN {total} > 0 THEN (tp + tn)::DOUBLE / {total} END AS accuracy,
  CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS recall,
  CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision
FROM (SELECT {g}count(*) AS {total},
        count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
        count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
        count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
        count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
      FROM ({source}){gb})
"""


ID_RULE_BASELINE_SQL = _metric_sql(MATCH_BY_ID_SQL, "joined_rows")


def rule_metrics_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared-id rule's metrics per cleaned type of the first record."""
    recs = cleaned(spark, data_dir).select("pkey", "original_id", "source_type")
    wide = pr.attach_records(read_train_pairs(spark, data_dir), recs, "inner")
    rows = wide.select(
        F.col("source_type_x").alias("source_type"),
        label_expr("label").alias("label"),
        matching.match_by_id().alias("prediction"),
    )
    counts = rows.groupBy("source_type").agg(*metrics.confusion_aggregates())
    return counts.select("source_type", "pairs", "tp", "fp", "fn", "tn", *metrics.rate_columns())


RULE_METRICS_BY_TYPE_SQL = _metric_sql(
    f"""SELECT x.source_type, {q.label('t.label')} AS label,
           CAST(coalesce(x.original_id = y.original_id, false) AS INTEGER) AS prediction
        FROM train_pairs t JOIN ({CLEAN_RECORDS_SQL}) x ON x.pkey = t.key1
        JOIN ({CLEAN_RECORDS_SQL}) y ON y.pkey = t.key2""",
    "pairs",
    "source_type",
)


# ---------------------------------------------------------------- pair audits

def _all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_train_pairs(spark, data_dir).select(
        F.lit("train").alias("pair_set"), "input_id", "key1", "key2", "label"
    )
    hidden = read_hidden_pairs(spark, data_dir).select(
        "pair_set", "input_id", "key1", "key2", F.lit(None).cast("string").alias("label")
    )
    return train.unionByName(hidden)


def most_paired_records(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` keys named by the most pair rows (train and hidden)."""
    mentions = _all_pairs(spark, data_dir).select(
        F.explode(F.array_distinct(F.array("key1", "key2"))).alias("pkey")
    )
    counts = mentions.groupBy("pkey").agg(F.count("*").alias("pairs"))
    best = counts.orderBy(F.desc("pairs"), F.asc("pkey")).limit(top)
    w = Window.orderBy(F.desc("pairs"), F.asc("pkey"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "pkey", "pairs")


MOST_PAIRED_RECORDS_SQL = """
WITH p AS (SELECT key1, key2 FROM train_pairs UNION ALL SELECT key1, key2 FROM hidden_pairs),
m AS (SELECT key1 AS pkey FROM p UNION ALL SELECT key2 FROM p WHERE key2 <> key1),
c AS (SELECT pkey, count(*) AS pairs FROM m GROUP BY pkey)
SELECT CAST(row_number() OVER (ORDER BY pairs DESC, pkey ASC) AS INTEGER) AS rank, pkey, pairs
FROM c ORDER BY pairs DESC, pkey ASC LIMIT 100
"""


def pair_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs present in more than one of train, validation and test."""
    key_a, key_b = pr.unordered_pair()
    df = _all_pairs(spark, data_dir).select(key_a, key_b, "pair_set", "label")
    grouped = df.groupBy("key_a", "key_b").agg(
        F.count_if(F.col("pair_set") == "train").alias("train_rows"),
        F.count_if(F.col("pair_set") == "validation").alias("validation_rows"),
        F.count_if(F.col("pair_set") == "test").alias("test_rows"),
        # Distinct label texts of one pair: bounded by the label vocabulary.
        F.array_join(
            F.array_sort(F.collect_set(F.when(F.col("pair_set") == "train", F.col("label")))), ","
        ).alias("train_labels"),
    )
    sets = sum((F.col(c) > 0).cast("int") for c in ("train_rows", "validation_rows", "test_rows"))
    return grouped.filter(sets >= 2)


PAIR_LEAKAGE_CHECK_SQL = """
WITH p AS (SELECT 'train' AS pair_set, key1, key2, label FROM train_pairs
           UNION ALL SELECT pair_set, key1, key2, NULL FROM hidden_pairs),
g AS (SELECT least(key1, key2) AS key_a, greatest(key1, key2) AS key_b,
             count(*) FILTER (WHERE pair_set = 'train') AS train_rows,
             count(*) FILTER (WHERE pair_set = 'validation') AS validation_rows,
             count(*) FILTER (WHERE pair_set = 'test') AS test_rows,
             coalesce(array_to_string(list_sort(list_distinct(list(label) FILTER (WHERE pair_set = 'train' AND label IS NOT NULL))), ','), '') AS train_labels
      FROM p GROUP BY 1, 2)
SELECT * FROM g
WHERE (train_rows > 0)::INT + (validation_rows > 0)::INT + (test_rows > 0)::INT >= 2
"""


def validate_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check labelled and unlabelled pairs; write ok pairs and a quarantine
    table; return one status row per pair row."""
    keys = read_records(spark, data_dir).select("pkey").distinct()
    checked = pair_status(_all_pairs(spark, data_dir), keys)
    out_dir = out_dir or storage.new_run_dir(spark, "validate_pairs")
    stored = storage.materialize(checked, f"{out_dir}/checked")
    stored.filter(F.col("status") == "ok").drop("status").write.partitionBy("pair_set").parquet(f"{out_dir}/accepted")
    stored.filter(F.col("status") != "ok").write.parquet(f"{out_dir}/quarantine")
    return stored.select("pair_set", "input_id", "key1", "key2", "status")


VALIDATE_PAIRS_SQL = """
WITH p AS (SELECT 'train' AS pair_set, input_id, key1, key2, label FROM train_pairs
           UNION ALL SELECT pair_set, input_id, key1, key2, NULL FROM hidden_pairs),
c AS (SELECT pair_set, input_id, count(*) AS n FROM p GROUP BY ALL),
k AS (SELECT DISTINCT pkey FROM pubs)
SELECT p.pair_set, p.input_id, p.key1, p.key2,
  CASE WHEN p.input_id IS NULL OR NOT regexp_full_match(p.input_id, '[0-9]+') THEN 'bad_id'
       WHEN c.n > 1 THEN 'repeated_id'
       WHEN k1.pkey IS NULL OR k2.pkey IS NULL THEN 'unknown_key'
       WHEN p.pair_set = 'train' AND NOT coalesce(p.label IN ('True', 'False'), false) THEN 'bad_label'
       ELSE 'ok' END AS status
FROM p LEFT JOIN c ON c.pair_set = p.pair_set AND c.input_id = p.input_id
LEFT JOIN k k1 ON k1.pkey = p.key1 LEFT JOIN k k2 ON k2.pkey = p.key2
"""


# ---------------------------------------------------------------- positional submission

def shared_id_predictions(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """``line`` True when a newest row of key1 and one of key2 share an id."""
    ids = newest_ids(records)
    left = pairs.select("pair_set", "input_id", "key1", "key2").join(
        ids.withColumnRenamed("pkey", "key1"), "key1"
    )
    hits = (
        left.join(ids.withColumnRenamed("pkey", "key2"), ["key2", "original_id"], "left_semi")
        .select("pair_set", "input_id")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    out = pairs.join(hits, ["pair_set", "input_id"], "left")
    return out.withColumn("prediction", F.when(F.col("_hit"), 1.0).otherwise(0.0)).drop("_hit")


def write_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shared-id rule answers for the hidden pair sets, written as one
    headerless text folder per pair set (parts in position order)."""
    pairs = read_hidden_pairs(spark, data_dir)
    check_positional(pairs)
    scored = shared_id_predictions(pairs, read_records(spark, data_dir))
    lines = order_by_input(scored, within=["pair_set"]).select(
        "pair_set", "input_id", "position",
        F.when(F.col("prediction") != 0, "True").otherwise("False").alias("line"),
    )
    out_dir = out_dir or storage.new_run_dir(spark, "write_submission")
    stored = storage.materialize(lines, f"{out_dir}/lines")
    sinks.sink_submissions(stored, f"{out_dir}/files")
    return stored


WRITE_SUBMISSION_SQL = """
WITH n AS (SELECT pkey, max(loaded_at) AS m FROM pubs GROUP BY pkey),
ids AS (SELECT DISTINCT p.pkey, p.original_id FROM pubs p JOIN n ON n.pkey = p.pkey AND p.loaded_at = n.m
        WHERE p.original_id IS NOT NULL),
h AS (SELECT DISTINCT h.pair_set, h.input_id FROM hidden_pairs h
      JOIN ids a ON a.pkey = h.key1 JOIN ids b ON b.pkey = h.key2 AND b.original_id = a.original_id)
SELECT p.pair_set, TRY_CAST(p.input_id AS BIGINT) AS input_id,
       row_number() OVER (PARTITION BY p.pair_set ORDER BY TRY_CAST(p.input_id AS BIGINT)) AS position,
       CASE WHEN h.input_id IS NOT NULL THEN 'True' ELSE 'False' END AS line
FROM hidden_pairs p LEFT JOIN h ON h.pair_set = p.pair_set AND h.input_id = p.input_id
"""

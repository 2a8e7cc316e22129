"""Evaluation of answers for the hidden pair sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import encode_label
from ..functions.numbers import numeric_id
from ..sources.tables import read_hidden_pairs, read_records, read_train_pairs
from .pairs import WRITE_SUBMISSION_SQL, shared_id_predictions


def evaluate_answers(predictions: DataFrame, answers: DataFrame | None = None) -> DataFrame:
    """Per pair set: pairs, predicted duplicates, labelled pairs and accuracy
    over the labelled ones.  ``answers`` holds ``pair_set, input_id, label``
    (``True``/``False``); without it accuracy is null."""
    preds = predictions
    if dict(preds.dtypes)["input_id"] == "string":
        preds = preds.withColumn("input_id", numeric_id("input_id"))
    if answers is not None:
        ans = answers.select("pair_set", numeric_id("input_id").alias("input_id"), encode_label("label").alias("_label"))
        preds = preds.join(ans, ["pair_set", "input_id"], "left")
    else:
        preds = preds.withColumn("_label", F.lit(None).cast("int"))
    labelled = F.col("_label").isNotNull()
    hit = labelled & (F.col("_label").cast("double") == F.col("prediction"))
    return preds.groupBy("pair_set").agg(
        F.count("*").alias("pairs"),
        F.count_if(F.col("prediction") == 1.0).alias("predicted_duplicates"),
        F.count_if(labelled).alias("labelled_pairs"),
        F.try_divide(F.count_if(hit).cast("double"), F.count_if(labelled).cast("double")).alias("accuracy"),
    )


def known_answers(hidden: DataFrame, labelled: DataFrame) -> DataFrame:
    """``pair_set``, ``input_id`` and ``label`` of the hidden pairs whose two keys,
    in either order, ``labelled`` calls ``True`` or ``False``, but not both."""
    a, b = F.least("key1", "key2").alias("a"), F.greatest("key1", "key2").alias("b")
    answers = labelled.filter("label in ('True', 'False')").groupBy(a, b).agg(F.min("label").alias("label"), F.max("label").alias("other"))
    return hidden.select("pair_set", "input_id", a, b).distinct().join(answers.filter("label = other"), ["a", "b"]).select("pair_set", "input_id", "label")


def hidden_set_evaluation(spark: SparkSession, data_dir: str, answers: DataFrame | None = None) -> DataFrame:
    """Evaluate the shared-id answers for the validation and test sets.  The
    hidden pair lists carry no labels; ``answers`` are by default taken from the
    labelled pairs of the same keys."""
    hidden = read_hidden_pairs(spark, data_dir).withColumn("input_id", numeric_id("input_id"))
    preds = shared_id_predictions(hidden, read_records(spark, data_dir))
    return evaluate_answers(preds, answers if answers is not None else known_answers(hidden, read_train_pairs(spark, data_dir)))


HIDDEN_SET_EVALUATION_SQL = f"""
WITH known AS (SELECT least(key1, key2) AS a, greatest(key1, key2) AS b, min(label) AS label
               FROM train_pairs WHERE label IN ('True', 'False') GROUP BY 1, 2 HAVING count(DISTINCT label) = 1),
given AS (SELECT DISTINCT h.pair_set, TRY_CAST(h.input_id AS BIGINT) AS input_id, k.label
          FROM hidden_pairs h JOIN known k ON k.a = least(h.key1, h.key2) AND k.b = greatest(h.key1, h.key2))
SELECT l.pair_set, count(*) AS pairs, count(*) FILTER (WHERE line = 'True') AS predicted_duplicates,
       count(label) AS labelled_pairs,
       CASE WHEN count(label) > 0 THEN count(*) FILTER (WHERE line = label)::DOUBLE / count(label) END AS accuracy
FROM ({WRITE_SUBMISSION_SQL}) l LEFT JOIN given g ON g.pair_set = l.pair_set AND g.input_id = l.input_id GROUP BY l.pair_set
"""

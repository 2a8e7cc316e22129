"""Writers: CSV tables, scored pairs and positional submission files."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ..operators.ordering import restore_input_order


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Headered CSV part files, no index column; values are written exactly
    (no trimming) and quotes are escaped by doubling.  ``partition_by`` writes
    one folder per value, each filled by every task that holds such rows."""
    writer = (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def sink_cleaned_pairs(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write the cleaned wide pair table, as parquet or as headered CSV
    (``file_format='csv'``); no index column is added."""
    if file_format == "csv":
        write_csv(df, path)
    else:
        df.write.mode("errorifexists").format(file_format).save(path)


def plain_numbers(df: DataFrame) -> DataFrame:
    """Vector and array columns as JSON text, so CSV can hold them."""
    out = {}
    for field in df.schema.fields:
        if isinstance(field.dataType, VectorUDT):
            out[field.name] = F.to_json(vector_to_array(F.col(field.name)))
        elif isinstance(field.dataType, ArrayType):
            out[field.name] = F.to_json(F.col(field.name))
    return df.withColumns(out) if out else df


def sink_predictions(df: DataFrame, path: str) -> None:
    """Write scored pairs as CSV with feature values as plain numbers."""
    write_csv(plain_numbers(df), path)


def check_positional(pairs: DataFrame) -> None:
    """Refuse a pair set whose input_id repeats or is not a whole number."""
    bad = (
        pairs.groupBy("pair_set", "input_id")
        .agg(F.count("*").alias("n"))
        .filter((F.col("n") > 1) | F.col("input_id").isNull() | ~F.col("input_id").rlike(r"^[0-9]+\z"))
        .select("pair_set")
        .distinct()
        .limit(10)
        .collect()
    )
    if bad:
        sets = sorted(r["pair_set"] for r in bad)
        raise ValueError(f"pair sets with repeated or non-numeric input ids: {sets}")


def submission_lines(scored: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """``input_id``, ``position`` and ``line`` (``True``/``False``) in numeric
    input_id order.  Refuses repeated or non-numeric input ids, which would
    shift every later line of a positional file."""
    check_positional(scored if "pair_set" in scored.columns else scored.withColumn("pair_set", F.lit("pairs")))
    ordered = restore_input_order(scored)
    return ordered.select(
        "input_id",
        "position",
        F.when(F.col(prediction_col) != 0, F.lit("True")).otherwise(F.lit("False")).alias("line"),
    )


def sink_submission(lines: DataFrame, path: str) -> None:
    """Headerless text, one ``True``/``False`` per line in position order.

    A global range sort on ``position`` orders the part files, so reading the
    folder's parts in name order gives the positional file; no single task has
    to hold the whole list."""
    lines.orderBy("position").select("line").write.mode("errorifexists").text(path)


def sink_submissions(lines: DataFrame, path: str) -> None:
    """One folder per ``pair_set`` (``pair_set=<name>``) of ordered parts."""
    (
        lines.orderBy("pair_set", "position")
        .select("pair_set", "line")
        .write.mode("errorifexists")
        .partitionBy("pair_set")
        .text(path)
    )

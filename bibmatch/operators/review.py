"""Review and display helpers: column dropping, null filling, error filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def non_null_counts(df: DataFrame) -> dict[str, int]:
    """One aggregation pass: the number of non-null values per column (a single
    row of counts reaches the driver).  NaN counts as missing."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("double", "float"):
            c = F.when(~F.isnan(c), c)
        aggs.append(F.count(c).alias(f.name))
    aggs.append(F.count("*").alias("__rows__"))
    row = df.agg(*aggs).first()
    return row.asDict()


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Keep the columns that hold at least one value, in their order."""
    counts = non_null_counts(df)
    return df.select(*[c for c in df.columns if counts[c] > 0])


def drop_incomplete_columns(df: DataFrame) -> DataFrame:
    """Keep the columns that are never null, in their order."""
    counts = non_null_counts(df)
    rows = counts["__rows__"]
    return df.select(*[c for c in df.columns if counts[c] == rows])


def fill_nulls_by_type(df: DataFrame) -> DataFrame:
    """Numeric nulls become 0 and text nulls the empty string; other types
    (timestamps, arrays) are left as they are."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if numeric:
        df = df.fillna(0, subset=numeric)
    if texts:
        df = df.fillna("", subset=texts)
    return df


def hard_positives(df: DataFrame, label_is_true=None) -> DataFrame:
    """True duplicates whose original ids differ; a missing id counts as different."""
    cond = label_is_true if label_is_true is not None else (F.col("label") == "True")
    differ = F.coalesce(F.col("original_id_x") != F.col("original_id_y"), F.lit(True))
    return df.filter(cond & differ)


def misclassified_pairs(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows whose prediction differs from the label, or whose label is missing."""
    return df.filter(F.coalesce(F.col(label) != F.col(prediction), F.lit(True)))

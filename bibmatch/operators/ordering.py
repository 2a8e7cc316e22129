"""Numeric input order for positional outputs.

Positions are ranks of ``input_id`` in ascending numeric order.  A global
``row_number()`` window would put every row into one task, so ranks are built
in two levels instead: ids fall into fixed-width buckets, a tiny table of
per-bucket counts gives each bucket its offset, and rows are numbered inside
their bucket.  Ids are row numbers of a pair file, so a bucket never holds more
than ``bucket_width`` distinct ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..functions.numbers import numeric_id

BUCKET_WIDTH = 1 << 20


def with_numeric_id(df: DataFrame, id_col: str = "input_id") -> DataFrame:
    if isinstance(df.schema[id_col].dataType, LongType):
        return df
    return df.withColumn(id_col, numeric_id(id_col))


def restore_input_order(
    df: DataFrame,
    id_col: str = "input_id",
    within: list[str] | None = None,
    bucket_width: int = BUCKET_WIDTH,
) -> DataFrame:
    """Add ``position``, the 1-based rank of the numeric ``id_col`` (within each
    group of ``within`` columns), and sort by it."""
    within = list(within or [])
    df = with_numeric_id(df, id_col)
    bucket = F.floor(F.col(id_col) / F.lit(bucket_width))
    df = df.withColumn("_bucket", bucket)
    counts = df.groupBy(*within, "_bucket").agg(F.count("*").alias("_n"))
    offset_w = (
        Window.partitionBy(*within)
        .orderBy(F.col("_bucket").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    keys = [*within, "_bucket"]
    offsets = counts.select(
        *[F.col(k).alias(f"_o{i}") for i, k in enumerate(keys)],
        F.coalesce(F.sum("_n").over(offset_w), F.lit(0)).alias("_offset"),
    )
    inner_w = Window.partitionBy(*within, "_bucket").orderBy(F.col(id_col).asc_nulls_last())
    ranked = df.withColumn("_inner", F.row_number().over(inner_w))
    # Null-safe keys: ids that are not numbers share the null bucket, ranked last.
    cond = [F.col(k).eqNullSafe(F.col(f"_o{i}")) for i, k in enumerate(keys)]
    out = ranked.join(offsets, cond, "left").withColumn(
        "position", (F.col("_offset") + F.col("_inner")).cast("bigint")
    )
    out = out.drop("_bucket", "_inner", "_offset", *[f"_o{i}" for i in range(len(keys))])
    return out.orderBy(*within, "position")

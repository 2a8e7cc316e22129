"""Column profiles of a text table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

BLANK_PATTERN = r"^[ \t\n\r\f\x0B]*$"


def column_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per text column: rows, nulls, blanks (empty or white space only),
    exact distinct non-null values and the greatest length.

    The table is unpivoted to (column, value) rows, so one aggregation with
    per-column partial aggregates profiles every column at once."""
    columns = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    long = df.select(*columns).unpivot([], columns, "column_name", "value")
    v = F.col("value")
    return long.groupBy("column_name").agg(
        F.count("*").alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(v.rlike(BLANK_PATTERN)).alias("blanks"),
        F.count_distinct(v).alias("distinct_values"),
        F.max(F.length(v)).cast("int").alias("max_length"),
    )

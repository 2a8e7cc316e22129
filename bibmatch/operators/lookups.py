"""Resolving record id columns through small id-to-name lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import whole_number
from ..sources.tables import LOOKUPS

# Record id column -> resolved name column.
ID_TO_NAME = {id_col: name_col for id_col, name_col in LOOKUPS.values()}


def resolve_lookup(
    df: DataFrame,
    lookup: DataFrame,
    id_col: str,
    name_col: str,
) -> DataFrame:
    """Replace ``id_col`` by the lookup ``name`` whose ``id`` equals its whole
    numeric value (``812`` and ``812.0`` match 812; fractions, non-numbers,
    null and unknown ids give null).  Names are copied raw.  Does nothing when
    ``id_col`` is already gone, so resolving twice changes nothing."""
    if id_col not in df.columns:
        return df
    key = f"_{id_col}_key"
    # Lookup ids are unique, so each record row matches at most one name.
    dim = lookup.select(F.col("id").alias(key), F.col("name").alias(name_col))
    cols = [name_col if c == id_col else c for c in df.columns]
    found = whole_number(id_col)
    # Most rows lack some id.  Dealt by their record key, they don't all meet in
    # one task when the lookup is too large to broadcast.
    dealt = F.xxhash64(*(["pkey"] if "pkey" in df.columns else df.columns))
    rows = df.withColumn("_has_id", found.isNotNull()).withColumn("_dealt", F.coalesce(found, dealt))
    return rows.join(dim, (F.col("_dealt") == F.col(key)) & F.col("_has_id"), "left").select(*cols)


def resolve_lookups(df: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Star join of the record table with its five lookups; each id column
    is replaced in place by its name column.  Spark broadcasts a lookup
    by its size in bytes, so the record table is not shuffled for small ones."""
    for id_col, lookup in lookups.items():
        df = resolve_lookup(df, lookup, id_col, ID_TO_NAME[id_col])
    return df


def lookup_coverage(df: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Per id column: filled, resolved, null-name, unresolved rows and the
    number of distinct unresolved texts.  One join per lookup and a
    single aggregation pass per column."""
    parts = []
    for id_col, lookup in lookups.items():
        key = "_key"
        dim = (
            lookup.select(F.col("id").alias(key), F.col("name"), F.lit(True).alias("_hit"))
        )
        base = df.select(F.col(id_col).alias("_raw"), whole_number(id_col).alias(key)).withColumn(
            "_filled", F.col("_raw").isNotNull() & (F.trim(F.col("_raw")) != "")
        )
        joined = base.join(dim, key, "left")
        resolved = F.col("_filled") & F.col("_hit").isNotNull()
        unresolved = F.col("_filled") & F.col("_hit").isNull()
        parts.append(
            joined.agg(
                F.lit(id_col).alias("id_column"),
                F.count_if(F.col("_filled")).alias("filled_rows"),
                F.count_if(resolved).alias("resolved_rows"),
                F.count_if(resolved & F.col("name").isNull()).alias("null_name_rows"),
                F.count_if(unresolved).alias("unresolved_rows"),
                F.count_distinct(F.when(unresolved, F.trim(F.col("_raw")))).alias("distinct_unresolved"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

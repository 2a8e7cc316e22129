"""Attaching both records of a candidate pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import with_numeric_id


def suffix_columns(df: DataFrame, suffix: str, key: str = "pkey", key_as: str | None = None) -> DataFrame:
    """Append ``suffix`` to every column but ``key``; rename ``key`` to ``key_as``."""
    mapping = {c: c + suffix for c in df.columns if c != key}
    if key_as is not None:
        mapping[key] = key_as
    return df.withColumnsRenamed(mapping)


def attach_records(
    pairs: DataFrame, records: DataFrame, how: str = "left", key: str = "pkey"
) -> DataFrame:
    """Join the records whose ``pkey`` equals ``key1`` (columns suffixed
    ``_x``) and ``key2`` (``_y``) onto each pair.

    With ``how='left'`` an unknown key leaves that side null; with ``'inner'``
    the pair is dropped.  Repeated pkeys multiply rows.  Both sides join the
    same record frame on its own key column, so the shuffled record table is
    computed once and reused for the second join.  Hot keys (a few records
    used by many pairs) are split by adaptive skew-join handling.
    """
    pairs = with_numeric_id(pairs)
    rec_cols = [c for c in records.columns if c != key]
    x, y = records.alias("_x"), records.alias("_y")
    p = pairs.alias("_p")
    out = p.join(x, F.col("_p.key1") == F.col(f"_x.{key}"), how).join(
        y, F.col("_p.key2") == F.col(f"_y.{key}"), how
    )
    return out.select(
        *[F.col(f"_p.{c}").alias(c) for c in pairs.columns],
        *[F.col(f"_x.{c}").alias(f"{c}_x") for c in rec_cols],
        *[F.col(f"_y.{c}").alias(f"{c}_y") for c in rec_cols],
    )


def attach_records_inner(pairs: DataFrame, records: DataFrame) -> DataFrame:
    return attach_records(pairs, records, "inner")


def pair_key_columns(df: DataFrame) -> list[str]:
    return [c for c in ("input_id", "pair_set", "key1", "key2") if c in df.columns]


def side_by_side_view(df: DataFrame, drop: list[str] | None = None) -> DataFrame:
    """Columns in ascending name order (by code point), so each field's
    ``_x`` and ``_y`` sit together; optionally drop some."""
    cols = sorted(c for c in df.columns if c not in set(drop or []))
    return df.select(*cols)


def unordered_pair(k1: str = "key1", k2: str = "key2"):
    a, b = F.col(k1), F.col(k2)
    return F.least(a, b).alias("key_a"), F.greatest(a, b).alias("key_b")

"""Concatenating record shards whose columns differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_shards(frames: list[DataFrame], columns: list[str] | None = None) -> DataFrame:
    """All rows of all frames matched by column name (repeats kept); columns
    missing from a frame are null.  ``columns`` fixes the output order (by
    default the first frame's order followed by columns first seen later)."""
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    if columns is not None:
        out = out.select(*columns)
    return out

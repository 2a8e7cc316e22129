"""Cheap whole-table estimates: distinct authors per group, score quantiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.text import PIPE
from .cleaning import pipe_or_length_rule

# Theta sketches are exact while a group has fewer distinct values than the
# nominal size (2**14 here), and within about 0.8% relative error above it.
THETA_LG_NOM_ENTRIES = 14

# Rank accuracy of percentile estimates: 1 / 10_000 of a group's size.
PERCENTILE_ACCURACY = 10_000


def author_names(author: str = "pauthor", title: str = "ptitle") -> Column:
    """Distinct authors of a raw record after the exchange rule: the pipe-split
    pieces, trimmed, lowercased, empty pieces ignored."""
    a = F.when(pipe_or_length_rule(author, title), F.col(title)).otherwise(F.col(author))
    pieces = F.transform(F.split(a, "[" + PIPE + "]"), lambda p: F.lower(F.trim(p)))
    return F.array_distinct(F.filter(pieces, lambda p: p != ""))


def distinct_estimate(c: Column | str, lg_nom_entries: int = THETA_LG_NOM_ENTRIES) -> Column:
    return F.theta_sketch_estimate(F.theta_sketch_agg(c, lg_nom_entries))


def score_quantiles(c: str, probabilities: list[float], accuracy: int = PERCENTILE_ACCURACY) -> Column:
    return F.percentile_approx(F.col(c), probabilities, accuracy)

"""Record repair and normalisation.

Order matters in :func:`clean_records`: author/title exchange reads the pipes
that normalisation erases, and type bucketing measures normalised text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import numbers, text
from .lookups import ID_TO_NAME, resolve_lookups

# Text columns reduced to lowercase ASCII letters by clean_records.
NORMALIZED_COLUMNS = [
    "peditor",
    "pauthor",
    "ptitle",
    "book_title_full",
    "book_title",
    "journal_full",
    "journal",
    "source_type",
]

# Canonical publication types by the length of the normalised type name:
# up to 4 characters book, 7 article, 9 phdthesis, 12 incollection, 13
# inproceedings.  Corrupted spellings land by length, so ``inprớcéédings``
# (normalised to ``inpr c dings``, 12 characters) becomes incollection.
TYPE_BY_MAX_LENGTH = [
    (4, "book"),
    (7, "article"),
    (9, "phdthesis"),
    (12, "incollection"),
    (13, "inproceedings"),
]


def swap_when(df: DataFrame, condition: Column, a: str, b: str) -> DataFrame:
    """Exchange columns ``a`` and ``b`` where ``condition`` is true (null means
    no exchange).  Both new values read the old ones."""
    return df.withColumns(
        {
            a: F.when(condition, F.col(b)).otherwise(F.col(a)),
            b: F.when(condition, F.col(a)).otherwise(F.col(b)),
        }
    )


def pipe_or_length_rule(author: str = "pauthor", title: str = "ptitle") -> Column:
    """Title has a pipe, or neither has one and the author is strictly longer."""
    a, t = F.col(author), F.col(title)
    return text.has_pipe(t) | (~text.has_pipe(a) & (F.length(a) > F.length(t)))


def token_count_rule(title: str = "ptitle", min_tokens: int = 5) -> Column:
    """Title has a pipe or fewer than ``min_tokens`` white-space tokens."""
    t = F.col(title)
    return text.has_pipe(t) | (F.size(text.whitespace_tokens(t)) < min_tokens)


def repair_author_title(df: DataFrame) -> DataFrame:
    """Undo swapped author and title by the pipe-and-length rule."""
    return swap_when(df, pipe_or_length_rule(), "pauthor", "ptitle")


def repair_by_token_count(df: DataFrame) -> DataFrame:
    """Alternative repair: exchange when the title has a pipe or fewer than
    five tokens.  A null title is never exchanged."""
    return swap_when(df, token_count_rule(), "pauthor", "ptitle")


def normalize_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    columns = [c for c in (columns or NORMALIZED_COLUMNS) if c in df.columns]
    return df.withColumns({c: text.normalize_letters(c) for c in columns})


def bucket_type(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    n = F.length(col)
    expr = None
    for max_len, name in TYPE_BY_MAX_LENGTH:
        expr = (F.when(n <= max_len, F.lit(name)) if expr is None else expr.when(n <= max_len, F.lit(name)))
    return expr.otherwise(col)


def bucket_source_type(df: DataFrame, column: str = "source_type") -> DataFrame:
    return df.withColumn(column, bucket_type(column))


def clean_year(df: DataFrame, column: str = "pyear") -> DataFrame:
    return df.withColumn(column, numbers.clean_year(column))


def clean_records(df: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Resolve the lookups, fix years, undo swaps, normalise names and bucket
    types.  Row-wise after the broadcast lookups: no shuffle.  Names from a lookup
    are normalised there, once each instead of once per record."""
    resolved = {ID_TO_NAME[c] for c in lookups if c in df.columns}
    normal = {c: lookup.withColumn("name", text.normalize_letters("name")) for c, lookup in lookups.items()}
    return (
        df.transform(resolve_lookups, normal)
        .transform(clean_year)
        .transform(repair_author_title)
        .transform(normalize_text, [c for c in NORMALIZED_COLUMNS if c not in resolved])
        .transform(bucket_source_type)
    )

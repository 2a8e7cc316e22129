"""Text normalisation, title cleaning and tokenisation as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PIPE = "|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_letters(c: Column | str) -> Column:
    """Every run of characters other than ASCII letters becomes one space
    (digits, pipes, punctuation and accented letters included); then the text
    is lowercased and trimmed.  Null stays null."""
    return F.trim(F.lower(F.regexp_replace(_col(c), r"[^a-zA-Z]+", " ")))


def clean_title(c: Column | str) -> Column:
    """Title cleaning for text matching, in this order:

    1. lowercase;
    2. delete each span from ``(`` or ``[`` to the nearest following ``)`` or
       ``]`` on the same line (only ``\\n`` ends a line, hence ``(?d)``);
    3. replace each ``'s`` by a space, even inside a word;
    4. replace each ``-`` by a space;
    5. delete everything but ASCII letters, digits and spaces;
    6. collapse runs of spaces and trim.
    """
    t = F.lower(_col(c))
    t = F.regexp_replace(t, r"(?d)[(\[].*?[)\]]", "")
    t = F.replace(t, F.lit("'s"), F.lit(" "))
    t = F.replace(t, F.lit("-"), F.lit(" "))
    t = F.regexp_replace(t, r"[^\p{Alnum} ]+", "")
    t = F.regexp_replace(t, "  +", " ")  # single spaces need no replacement
    return F.trim(t)


def whitespace_tokens(c: Column | str) -> Column:
    """Maximal runs of non-white-space characters, in order; null for null."""
    return F.regexp_extract_all(_col(c), F.lit(r"[^ \t\n\r\f\u000B]+"), 0)


def space_tokens(c: Column | str) -> Column:
    """Split on single spaces; the empty text gives an empty list, null gives null."""
    col = _col(c)
    return F.when(col == "", F.array().cast("array<string>")).otherwise(F.split(col, " "))


def split_on_space(c: Column | str) -> Column:
    """Split on every single space, keeping empty pieces (``''`` gives ``['']``)."""
    return F.split(_col(c), " ")


def has_pipe(c: Column | str) -> Column:
    return F.contains(_col(c), F.lit(PIPE))

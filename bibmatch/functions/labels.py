"""Label encoding for pair tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_label(c: Column | str = "label") -> Column:
    """1 for exactly ``True``, 0 for any other text, null for null.

    Case and white space matter, so ``true`` and `` True`` encode as 0.
    """
    col = F.col(c) if isinstance(c, str) else c
    return (col == F.lit("True")).cast("int")


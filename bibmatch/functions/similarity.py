"""Token-set similarity of two texts, scored 0 to 100.

Scoring steps for a pair of texts:

1. Prepare each text: delete code points 128 to 255, replace every character
   that is not a Unicode letter, digit or underscore by a space, lowercase,
   trim.  If either side is null or empty afterwards, the score is 0.
2. Split both into token sets.  ``S`` is the sorted shared tokens joined by
   spaces, ``X`` is ``S`` followed by the sorted left-only tokens and ``Y`` is
   ``S`` followed by the sorted right-only tokens (trimmed).
3. ``r(a, b) = round_half_even(100 * (2 L / (len a + len b)))`` where ``L`` is
   the length of the longest common character subsequence, and ``r`` is 0 when
   either side is empty.
4. The score is ``max(r(S, X), r(S, Y), r(X, Y))``.

``S`` is a prefix of ``X`` and ``Y``, so only ``r(X, Y)`` needs a real
subsequence computation.  That uses the bit-parallel algorithm of Allison and
Dix (1986) as refined by Hyyro (2004): one pass over ``b`` with word-parallel
big-integer operations, so long titles are scored in full at a cost of about
``len(a) * len(b) / 64`` word operations.

The per-row work is a small helper; Spark partitions the pairs and feeds them
to :func:`token_set_score` in Arrow batches.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

# Code points 128 to 255 are deleted before scoring.
_LATIN1_UPPER_HALF = {cp: None for cp in range(128, 256)}
_NON_WORD = re.compile(r"\W", re.UNICODE)


def prepare(text: str | None) -> str:
    if text is None:
        return ""
    text = text.translate(_LATIN1_UPPER_HALF)
    return _NON_WORD.sub(" ", text).lower().strip()


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of characters of a and b."""
    if not a or not b:
        return 0
    if len(a) < len(b):
        a, b = b, a
    masks: dict[str, int] = {}
    bit = 1
    for ch in a:
        masks[ch] = masks.get(ch, 0) | bit
        bit <<= 1
    full = bit - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - v.bit_count()


def ratio(a: str, b: str, common: int | None = None) -> int:
    if not a or not b:
        return 0
    if common is None:
        common = lcs_length(a, b)
    return round(100 * ((2 * common) / (len(a) + len(b))))


def token_set_ratio(left: str | None, right: str | None) -> int:
    p1, p2 = prepare(left), prepare(right)
    if not p1 or not p2:
        return 0
    t1, t2 = set(p1.split()), set(p2.split())
    if t1 <= t2 or t2 <= t1:
        # The shared tokens equal one side's tokens, so r(S, X) or r(S, Y) is 100.
        return 100
    shared = " ".join(sorted(t1 & t2))
    x = (shared + " " + " ".join(sorted(t1 - t2))).strip()
    y = (shared + " " + " ".join(sorted(t2 - t1))).strip()
    return max(
        ratio(shared, x, len(shared)),
        ratio(shared, y, len(shared)),
        ratio(x, y),
    )


# Ship this module's code with the UDF itself, so executors score pairs
# without needing the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(IntegerType())
def _token_set_score(left: pd.Series, right: pd.Series) -> pd.Series:
    seen: dict[tuple, int] = {}
    out = []
    for pair in zip(left.tolist(), right.tolist()):
        score = seen.get(pair)
        if score is None:
            score = seen[pair] = token_set_ratio(*pair)
        out.append(score)
    return pd.Series(out, dtype="int32")


def token_set_score(left: Column | str, right: Column | str) -> Column:
    """Token-set similarity (0 to 100) of two text columns; never null."""
    lc = F.col(left) if isinstance(left, str) else left
    rc = F.col(right) if isinstance(right, str) else right
    return _token_set_score(lc, rc)

"""Pair features over wide pair rows (record columns suffixed _x and _y).

Two feature sets share one layout of 16 slots:

* fuzzy features: agreement flags, year gap and token-set similarity scores of
  author, title and key (one Arrow-batched Python stage for the scores);
* overlap features: the same with token-overlap ratios instead of scores,
  entirely JVM-side.

After :func:`encode_missing`, flags read +1 agree, -1 disagree, 0 unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.labels import encode_label as label_expr
from ..functions.similarity import token_set_score
from ..functions.text import split_on_space
from .pairs import pair_key_columns

# Fields compared for exact agreement.
AGREEMENT_COLUMNS = [
    "peditor",
    "paddress",
    "ppublisher",
    "pseries",
    "pid",
    "partition",
    "book_title_full",
    "book_title",
    "journal_full",
    "journal",
    "source_type",
    "original_id",
]

# The 16 feature slots, in vector order; the title fills two slots and the
# partition flag has none.
SLOT_COLUMNS = [
    "key_engineered",
    "ptitle_engineered",
    "pauthor_engineered",
    "peditor_engineered",
    "ptitle_engineered",
    "paddress_engineered",
    "ppublisher_engineered",
    "pseries_engineered",
    "pid_engineered",
    "book_title_full_engineered",
    "book_title_engineered",
    "journal_full_engineered",
    "journal_engineered",
    "source_type_engineered",
    "original_id_engineered",
    "pyear_engineered",
]

# Output column order of a feature table.
FEATURE_COLUMNS = [
    "key_engineered",
    "ptitle_engineered",
    "pauthor_engineered",
    *[f"{c}_engineered" for c in AGREEMENT_COLUMNS],
    "pyear_engineered",
]

# Distinct feature names, used when leaving one feature out.
FEATURE_NAMES = [
    "key",
    "ptitle",
    "pauthor",
    "peditor",
    "paddress",
    "ppublisher",
    "pseries",
    "pid",
    "book_title_full",
    "book_title",
    "journal_full",
    "journal",
    "source_type",
    "original_id",
    "pyear",
]


def agreement_flag(c: str) -> Column:
    """1 equal, 0 different, null when either side is null (exact text)."""
    return (F.col(f"{c}_x") == F.col(f"{c}_y")).cast("int")


def agreement_flags(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    columns = columns or AGREEMENT_COLUMNS
    df = df.withColumns({f"{c}_engineered": agreement_flag(c) for c in columns})
    return df.drop(*[f"{c}_{s}" for c in columns for s in ("x", "y")])


def year_gap(df: DataFrame) -> DataFrame:
    df = df.withColumn("pyear_engineered", F.abs(F.col("pyear_x") - F.col("pyear_y")).cast("bigint"))
    return df.drop("pyear_x", "pyear_y")


def author_similarity(df: DataFrame) -> DataFrame:
    return df.withColumn("pauthor_engineered", token_set_score("pauthor_x", "pauthor_y")).drop(
        "pauthor_x", "pauthor_y"
    )


def title_similarity(df: DataFrame) -> DataFrame:
    return df.withColumn("ptitle_engineered", token_set_score("ptitle_x", "ptitle_y")).drop(
        "ptitle_x", "ptitle_y"
    )


def key_similarity(df: DataFrame) -> DataFrame:
    return df.withColumn("key_engineered", token_set_score("key1", "key2"))


def _overlap_parts(x: str, y: str) -> tuple[Column, Column]:
    tx, ty = split_on_space(x), split_on_space(y)
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    shared = F.when(both, F.size(F.array_intersect(tx, ty)))
    total = F.when(both, F.size(ty))
    return shared, total


def overlap_text(x: str, y: str) -> Column:
    """``k/n``: distinct shared tokens over right-side tokens with repeats,
    splitting on every single space; null when either side is null."""
    k, n = _overlap_parts(x, y)
    return F.concat(k.cast("string"), F.lit("/"), n.cast("string"))


def overlap_ratio(x: str, y: str) -> Column:
    k, n = _overlap_parts(x, y)
    return F.try_divide(k.cast("double"), n.cast("double"))


OVERLAP_SIDES = {
    "pauthor": ("pauthor_x", "pauthor_y"),
    "key": ("key1", "key2"),
    "ptitle": ("ptitle_x", "ptitle_y"),
}


def token_overlap_text(df: DataFrame) -> DataFrame:
    return df.withColumns({f"{n}_overlap": overlap_text(x, y) for n, (x, y) in OVERLAP_SIDES.items()})


def token_overlap_ratio(df: DataFrame) -> DataFrame:
    df = df.withColumns({f"{n}_engineered": overlap_ratio(x, y) for n, (x, y) in OVERLAP_SIDES.items()})
    return df.drop("pauthor_x", "pauthor_y", "ptitle_x", "ptitle_y")


def encode_label(df: DataFrame) -> DataFrame:
    """``label`` as 1 / 0 / null when the table has a label column."""
    if "label" in df.columns:
        df = df.withColumn("label", label_expr("label"))
    return df


def encode_missing(df: DataFrame) -> DataFrame:
    """In slotted feature columns 0 becomes -1; then null becomes 0 in every
    feature column.  The label is left alone."""
    slotted = [c for c in dict.fromkeys(SLOT_COLUMNS) if c != "pyear_engineered" and c in df.columns]
    feats = [c for c in FEATURE_COLUMNS if c in df.columns]
    recoded = {}
    for c in feats:
        v = F.col(c)
        if c in slotted:
            v = F.when(v == 0, F.lit(-1).cast(df.schema[c].dataType)).otherwise(v)
        recoded[c] = F.coalesce(v, F.lit(0).cast(df.schema[c].dataType))
    return df.withColumns(recoded)


def assemble_features(df: DataFrame, slots: list[str] | None = None) -> DataFrame:
    """Pack the slot columns into ``features`` (array<double>), dropping rows
    with a null slot."""
    slots = slots or SLOT_COLUMNS
    keep = F.lit(True)
    for c in dict.fromkeys(slots):
        keep = keep & F.col(c).isNotNull()
    return df.filter(keep).withColumn("features", F.array(*[F.col(c).cast("double") for c in slots]))


def add_fuzzy_features(wide: DataFrame, label_col: str = "label") -> DataFrame:
    """Add every fuzzy feature column, the encoded label (as ``label_col``)
    and ``features`` to the wide rows, keeping all their columns."""
    flags = {f"{c}_engineered": agreement_flag(c) for c in AGREEMENT_COLUMNS}
    df = wide.withColumns(
        {
            **flags,
            "pyear_engineered": F.abs(F.col("pyear_x") - F.col("pyear_y")).cast("bigint"),
            "pauthor_engineered": token_set_score("pauthor_x", "pauthor_y"),
            "ptitle_engineered": token_set_score("ptitle_x", "ptitle_y"),
            "key_engineered": token_set_score("key1", "key2"),
        }
    )
    if "label" in wide.columns:
        df = df.withColumn(label_col, label_expr("label"))
    return df.transform(encode_missing).transform(assemble_features)


def add_overlap_features(wide: DataFrame, label_col: str = "label") -> DataFrame:
    """As :func:`add_fuzzy_features` with token-overlap ratios as scores."""
    flags = {f"{c}_engineered": agreement_flag(c) for c in AGREEMENT_COLUMNS}
    ratios = {f"{n}_engineered": overlap_ratio(x, y) for n, (x, y) in OVERLAP_SIDES.items()}
    df = wide.withColumns(
        {**flags, "pyear_engineered": F.abs(F.col("pyear_x") - F.col("pyear_y")).cast("bigint"), **ratios}
    )
    if "label" in wide.columns:
        df = df.withColumn(label_col, label_expr("label"))
    return df.transform(encode_missing).transform(assemble_features)


def feature_output(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Pair keys, the label (null for unlabelled pair lists), the feature
    columns and the vector, so every pair list gives the same schema."""
    keys = pair_key_columns(df)
    label = F.col("label") if "label" in df.columns else F.lit(None).cast("int").alias("label")
    return df.select(*keys, label, *FEATURE_COLUMNS, "features", *(extra or []))


def fuzzy_features(wide: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Flags, year gap, similarity scores, label, recoding and the vector."""
    return feature_output(add_fuzzy_features(wide), extra)


def overlap_features(wide: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Flags, year gap, token-overlap ratios, label, recoding and the vector."""
    return feature_output(add_overlap_features(wide), extra)

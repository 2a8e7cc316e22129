"""Exact duplicates of documents: groups by a 128-bit digest of the text, with
the bytes compared inside each group.

Two texts are equal when they are the same bytes after lower-casing A-Z.  Each
task first reduces its own copies to one row per digest, so a text that a third
of all documents share costs a row per task in the shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibmatch.sources.storage import materialize, new_run_dir
from bibmatch.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normal_text(text: Column) -> Column:
    """The text with A-Z in lower case; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def digest128(text: Column) -> Column:
    return F.unhex(F.md5(text))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                digest: Callable[[Column], Column] = digest128, keep: Callable[[Column], Column] = F.max) -> DataFrame:
    """Stored table of the groups of equal texts: ``digest``, ``body`` (null
    unless different texts share the digest), ``keep_id``, ``group_size``."""
    body = normal_text(F.col(text_col))
    rows = docs.select(digest(body).alias("digest"), body.alias("body"), F.col(id_col).alias("id"))
    # All bytes of a group are equal exactly if its least and greatest text are.
    groups = rows.groupBy("digest").agg(
        keep("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"), (F.min("body") != F.max("body")).alias("mixed")
    )
    groups = materialize(groups, new_run_dir(docs.sparkSession, "copy-groups"))
    single = groups.filter(~F.col("mixed")).select("digest", F.lit(None).cast("string").alias("body"), "keep_id", "group_size")
    mixed = groups.filter("mixed").select("digest")
    if mixed.isEmpty():
        return single
    # A digest collision: only these few digests are grouped by the text itself.
    parted = rows.join(mixed, "digest", "left_semi").groupBy("digest", "body").agg(
        keep("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    return single.unionByName(parted)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                digest: Callable[[Column], Column] = digest128, keep: Callable[[Column], Column] = F.max) -> DataFrame:
    """One row per input row: ``row`` (all columns of ``docs`` as a struct),
    ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the largest id stays (``keep=F.min``: the
    smallest).  Null texts equal empty ones.  Rows that repeat an id are the
    same document and are all kept or all dropped; a null id is kept only if
    its whole group has none.  An empty table gives an empty result."""
    groups = copy_groups(docs, id_col, text_col, digest, keep)
    body = normal_text(F.col(text_col))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id"), digest(body).alias("digest"), body.alias("text"))
    same = (rows["digest"] == groups["digest"]) & (groups["body"].isNull() | (rows["text"] == groups["body"]))
    return rows.join(groups, same).select("row", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies, columns unchanged."""
    return mark_copies(docs, id_col, text_col).filter("kept").select("row.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays, how many equal texts there are
    and a digest of the normalised text."""
    docs = read_table(spark, data_dir, "documents")
    hashed = docs.withColumn("text_sha256", F.sha2(normal_text(F.col("text")), 256))
    return mark_copies(hashed).select("row.doc_id", "keep_id", "group_size", "kept", "row.text_sha256")

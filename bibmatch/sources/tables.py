"""Named parquet tables in a data folder.

A data folder holds one ``<name>.parquet`` per table: the raw record table
``pubs``, the pair lists ``train_pairs`` and ``hidden_pairs``, the five id
lookups, and the ``lexicon`` / ``lemma_exceptions`` noun lists.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Lookup table name -> (record id column, resolved name column).
LOOKUPS = {
    "booktitle_full_names": ("pbooktitlefull_id", "book_title_full"),
    "booktitle_names": ("pbooktitle_id", "book_title"),
    "journal_full_names": ("pjournalfull_id", "journal_full"),
    "journal_names": ("pjournal_id", "journal"),
    "type_names": ("ptype_id", "source_type"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal an input with fewer splits than the cluster has cores (e.g. a file
    written as a single row group) to all cores, so that none stays idle in the
    row-wise work that follows.  Dealt by ``keys``, the rows need no second
    shuffle for a step that groups by them."""
    try:
        wanted, found = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    except Exception:
        # Sessions without an RDD layer (Spark Connect) leave splitting to the server.
        return df
    return df.repartition(wanted, *keys) if found < wanted else df


def read_records(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "pubs"), *keys)


def read_train_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "train_pairs"))


def read_hidden_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "hidden_pairs"))


def read_lookups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five lookups keyed by the record id column they resolve."""
    return {
        id_col: read_table(spark, data_dir, table) for table, (id_col, _) in LOOKUPS.items()
    }

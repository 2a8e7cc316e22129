"""Exported files as the tables that all other jobs read, and the whole way from
exported files to submission files.

An export folder holds ``records/`` (CSV record shards), ``pairs/`` (one CSV list
per pair set: ``train.csv`` with labels, every other without) and ``lookups/``
(one JSON file per lookup table).  Each CSV or JSON may be a folder of part files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as ft
from ..operators import matching, metrics
from ..operators.ordering import restore_input_order
from ..operators.pairs import attach_records
from ..sources import files, sinks, storage
from ..sources.tables import LOOKUPS, read_hidden_pairs, read_table, read_train_pairs
from .pairs import check_positional
from .publications import newest_cleaned
from .sqltext import RECORD_COLUMNS

TRAIN = "train.csv"


def _text(df: DataFrame, names: list[str]) -> list:
    """``names`` with empty text, or a column that no export has, as null."""
    return [(F.nullif(F.col(n), F.lit("")) if n in df.columns else F.lit(None).cast("string")).alias(n) for n in names]


def import_tables(spark: SparkSession, export_dir: str, data_dir: str) -> None:
    """Write the exported files below ``export_dir`` as tables into ``data_dir``,
    a new data folder for all other jobs.  ``shard`` is the name of a record's
    export and ``loaded_at`` its file time."""
    write = lambda df, name: df.write.mode("errorifexists").parquet(os.path.join(data_dir, f"{name}.parquet"))
    records = files.scan_exports(spark, os.path.join(export_dir, "records"), "original_id", with_source=True)
    own = [c for c in RECORD_COLUMNS if c not in ("shard", "loaded_at")]
    write(records.select(*_text(records, own), F.col("export").alias("shard"), F.col("exported_at").alias("loaded_at")), "pubs")
    pairs = files.scan_exports(spark, os.path.join(export_dir, "pairs"), "input_id", with_source=True)
    keys = ["input_id", "key1", "key2"]
    write(pairs.filter(F.col("export") == TRAIN).select(*_text(pairs, [*keys, "label"])), "train_pairs")
    pair_set = F.regexp_replace("export", r"\.csv$", "").alias("pair_set")
    hidden = pairs.filter(F.col("export") != TRAIN)
    write(hidden.select(*_text(pairs, keys[:1]), pair_set, *_text(pairs, keys[1:])), "hidden_pairs")
    for name in LOOKUPS:
        write(files.scan_lookup(spark, os.path.join(export_dir, "lookups", f"{name}.json")), name)


def import_exported_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Import the exported files in ``data_dir`` and return the record table.
    ``out_dir`` then serves every other job as its data folder."""
    out_dir = out_dir or storage.new_run_dir(spark, "imported-tables")
    import_tables(spark, data_dir, out_dir)
    return read_table(spark, out_dir, "pubs")


def submission_from_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """From the exported files in ``data_dir`` to submission files.

    Writes below ``out_dir``: the imported tables, the cleaned wide pairs of each
    pair set, the holdout accuracy of a matcher trained on the training split,
    the matcher trained on all labelled pairs, its scores of the hidden pair sets
    and their positional answers.  Returns one answer per hidden pair."""
    out_dir = out_dir or storage.new_run_dir(spark, "submission-from-exports")
    at = lambda name: os.path.join(out_dir, name)
    import_tables(spark, data_dir, at("tables"))
    hidden = read_hidden_pairs(spark, at("tables"))
    check_positional(hidden)
    records = storage.materialize(newest_cleaned(spark, at("tables")), at("clean_records"))
    train = read_train_pairs(spark, at("tables")).withColumn("pair_set", F.lit("train"))
    both = train.unionByName(hidden.withColumn("label", F.lit(None).cast("string")))
    both = both.withColumn("is_train", matching.is_training("input_id"))
    attach_records(both, records).write.partitionBy("pair_set").parquet(at("wide_pairs"))
    wide = spark.read.parquet(at("wide_pairs"))
    rows = storage.materialize(ft.fuzzy_features(wide, extra=["is_train"]), at("features"))
    labelled = rows.filter((F.col("pair_set") == "train") & F.col("label").isNotNull()).select("label", "features", "is_train")
    first = matching.train_matcher(labelled.filter("is_train").select("label", "features"))
    held_out = matching.score_pairs(first, labelled.filter("not is_train").select("label", "features"))
    held_out.agg(F.count(F.lit(1)).alias("holdout_rows"), metrics.accuracy().alias("accuracy")).write.json(at("holdout_accuracy"))
    model = matching.train_matcher(labelled.select("label", "features"))
    model.write().save(at("model"))
    scored = matching.score_pairs(model, rows.filter(F.col("pair_set") != "train")).drop("raw_score", "is_train")
    scored = storage.materialize(scored, at("scored"))
    sinks.write_csv(sinks.plain_numbers(scored), at("predictions"), partition_by=["pair_set"])
    line = F.when(F.col("probability") > 0.5, "True").otherwise("False").alias("line")
    lines = restore_input_order(scored, within=["pair_set"]).select("pair_set", "input_id", "position", "probability", line)
    lines = storage.materialize(lines, at("lines"))
    sinks.sink_submissions(lines, at("submissions"))
    return lines

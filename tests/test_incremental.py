"""Shard merges, incremental features and streaming jobs over small
multi-shard record sets built here (keys and titles are made up)."""

import datetime as dt
import os

from pyspark.sql import functions as F
from bibmatch.operators.cleaning import clean_records
from bibmatch.operators.pairs import attach_records
from bibmatch.plans.sqltext import CLEAN_COLUMNS, RECORD_COLUMNS
from bibmatch.streaming.pairs import stream_score_pairs
from bibmatch.streaming.records import stream_clean_records

SCHEMA = ", ".join(f"{c} timestamp" if c == "loaded_at" else f"{c} string" for c in RECORD_COLUMNS)


def _row(pkey, shard, day, title, oid="1", author="Ann Lee|Bo Wu", ptype="1"):
    values = dict.fromkeys(RECORD_COLUMNS)
    values.update(
        original_id=oid, pkey=pkey, pauthor=author, ptitle=title, pyear="2019.0", ptype_id=ptype,
        shard=shard, loaded_at=dt.datetime(2026, 1, day),
    )
    return tuple(values[c] for c in RECORD_COLUMNS)


def _records(spark):
    rows = [
        _row("a", "records-0000.csv", 5, "Joins one"),
        _row("b", "records-0000.csv", 5, "Views one", oid="2"),
        _row("b", "records-0000.csv", 5, "Views one", oid="2"),
        _row("a", "records-0001.csv", 9, "Joins corrected"),
        _row("c", "records-0001.csv", 9, "Sketches", oid="3"),
        # A late re-export: older than the stored version, so ignored.
        _row("b", "records-0002.csv", 1, "Views stale", oid="2"),
        # Same time as the stored version in a greater shard: replaces it.
        _row("c", "records-0002.csv", 9, "Sketches again", oid="3"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _lookups(spark):
    types = spark.createDataFrame([(1, "article")], "id bigint, name string")
    empty = spark.createDataFrame([], "id bigint, name string")
    return {"pbooktitlefull_id": empty, "pbooktitle_id": empty, "pjournalfull_id": empty, "pjournal_id": empty, "ptype_id": types}


def _pairs(spark):
    rows = [("0", "a", "b", "True"), ("1", "a", "c", "False"), ("2", "c", "zz", "False"), ("3", "b", "c", None)]
    return spark.createDataFrame(rows, "input_id string, key1 string, key2 string, label string")


def _sorted(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


def test_stream_clean_records_restart(spark, scratch):
    recs, lk = _records(spark), _lookups(spark)
    landing = os.path.join(scratch, "landing")
    target, ckpt = os.path.join(scratch, "clean"), os.path.join(scratch, "ckpt")
    shards = sorted(r[0] for r in recs.select("shard").distinct().collect())
    recs.filter(F.col("shard") == shards[0]).write.parquet(os.path.join(landing, "0"))
    first = stream_clean_records(spark, os.path.join(landing, "*", "*.parquet"), recs.schema, lk, target, ckpt)
    assert first.count() == 3
    for i, s in enumerate(shards[1:], start=1):
        recs.filter(F.col("shard") == s).write.parquet(os.path.join(landing, str(i)))
    out = stream_clean_records(spark, os.path.join(landing, "*", "*.parquet"), recs.schema, lk, target, ckpt)
    expected = clean_records(recs, lk).select(*CLEAN_COLUMNS)
    assert _sorted(out, CLEAN_COLUMNS) == _sorted(expected, CLEAN_COLUMNS)


def test_stream_score_pairs_restart(spark, scratch):
    recs = _records(spark)
    pairs = spark.createDataFrame(
        [("0", "validation", "a", "a"), ("1", "validation", "a", "b"), ("0", "test", "c", "c"), ("1", "test", "zz", "c")],
        "input_id string, pair_set string, key1 string, key2 string",
    )
    landing = os.path.join(scratch, "landing")
    target, ckpt = os.path.join(scratch, "answers"), os.path.join(scratch, "ckpt")
    pairs.filter(F.col("pair_set") == "test").write.parquet(os.path.join(landing, "0"))
    stream_score_pairs(spark, os.path.join(landing, "*", "*.parquet"), pairs.schema, recs, target, ckpt)
    pairs.filter(F.col("pair_set") == "validation").write.parquet(os.path.join(landing, "1"))
    out = stream_score_pairs(spark, os.path.join(landing, "*", "*.parquet"), pairs.schema, recs, target, ckpt)
    got = sorted((r.pair_set, r.input_id, r.line) for r in out.collect())
    assert got == [("test", 0, "True"), ("test", 1, "False"), ("validation", 0, "True"), ("validation", 1, "False")]


def test_continuous_clean_stream(spark, scratch):
    from bibmatch.streaming.records import start_clean_records_stream

    recs, lk = _records(spark), _lookups(spark)
    landing = os.path.join(scratch, "landing")
    shards = sorted(r[0] for r in recs.select("shard").distinct().collect())
    recs.filter(F.col("shard") == shards[0]).write.parquet(os.path.join(landing, "0"))
    target = os.path.join(scratch, "clean")
    query = start_clean_records_stream(
        spark, os.path.join(landing, "*", "*.parquet"), recs.schema, lk, target, os.path.join(scratch, "ckpt"),
        interval="1 second",
    )
    try:
        query.processAllAvailable()
        assert spark.read.parquet(target).count() == 3
        recs.filter(F.col("shard") == shards[1]).write.parquet(os.path.join(landing, "1"))
        query.processAllAvailable()
        assert spark.read.parquet(target).count() == 5
    finally:
        query.stop()

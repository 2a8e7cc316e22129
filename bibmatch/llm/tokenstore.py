"""Token ids of a corpus in compact files, ordered by document id.

A token store is a folder with two Parquet tables.  ``frequencies`` holds the
one frequency table that all blocks share.  ``blocks`` holds the coded ids
(``rans``): independent blocks of whole documents, each with its documents,
checkpoints and checksums, so any number of tasks can decode them."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibmatch.llm import rans
from bibmatch.llm.packing import part_starts, stored_ids, token_stream
from bibmatch.sources.storage import materialize, new_run_dir
from bibmatch.sources.tables import read_table

BLOCK_IDS = 1 << 20
BLOCKS = pa.schema([
    ("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_sizes", pa.list_(pa.int64())),
    ("lanes", pa.int32()), ("words", pa.binary()), ("states", pa.binary()),
    ("places", pa.list_(pa.int64())), ("checksums", pa.list_(pa.int64())),
])
BLOCKS_DDL = (
    "part int, before long, n_ids long, doc_ids array<long>, doc_sizes array<long>, lanes int, "
    "words binary, states binary, places array<long>, checksums array<long>"
)


def id_counts(stream: DataFrame) -> DataFrame:
    """How often each id occurs in a stored token stream; every task sends one
    row per distinct id."""

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for n_ids, ids in zip(batch.column("n_ids").to_pylist(), batch.column("ids").to_pylist()):
                found = np.bincount(stored_ids(ids, n_ids))
                if len(found) > len(total):
                    found, total = total, found
                total[:len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    counts = stream.select("n_ids", "ids").mapInArrow(count, "id long, n long")
    return counts.groupBy("id").agg(F.sum("n").alias("n"))


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all documents and write them as a new token store at ``path``, in
    ascending order of ``id_col``.  Null texts are empty and hold only
    ``end_id``; an empty table gives a store without blocks."""
    spark = docs.sparkSession
    ordered = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    stream = materialize(token_stream(ordered, tokenizer, end_id), new_run_dir(spark, "token-stream"))
    # One row per id of the vocabulary: bounded by the tokenizer, not the corpus.
    rows = id_counts(stream).collect()
    counts = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    counts[[r["id"] for r in rows]] = [r["n"] for r in rows]
    frequencies = rans.scaled_frequencies(counts)
    table = [(int(i), int(frequencies[i])) for i in np.flatnonzero(frequencies)]
    spark.createDataFrame(table, "id long, frequency long").coalesce(1).write.parquet(os.path.join(path, "frequencies"))
    shared = spark.sparkContext.broadcast(frequencies)

    def encode(batches):
        codes = rans.table(shared.value)
        part, first, docs, held = None, 0, [], 0

        def block():
            coded = rans.encode(np.concatenate([d[1] for d in docs]), codes)
            return pa.RecordBatch.from_pylist([{
                "part": part, "before": first, "n_ids": coded.n, "doc_ids": [d[0] for d in docs],
                "doc_sizes": [len(d[1]) for d in docs], "lanes": coded.lanes, "words": coded.words,
                "states": coded.states, "places": coded.places, "checksums": coded.checksums,
            }], BLOCKS)

        for batch in batches:
            for doc_id, n_ids, ids, at_part, before in zip(*(c.to_pylist() for c in batch.columns)):
                if docs and (held >= BLOCK_IDS or at_part != part or before != first + held):
                    yield block()
                    docs, held = [], 0
                if not docs:
                    part, first = at_part, before
                docs.append((doc_id, stored_ids(ids, n_ids)))
                held += len(docs[-1][1])
        if docs:
            yield block()

    # Files are read back by size, so the order of the ids is made anew.
    stream = stream.select("doc_id", "n_ids", "ids", "part", "before").repartitionByRange("part", "before").sortWithinPartitions("part", "before")
    stream.mapInArrow(encode, BLOCKS_DDL).write.parquet(os.path.join(path, "blocks"))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token store: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens``, ``ids`` (32-bit little-endian) and ``ids_crc32``.  Raises
    where a block's checksum does not match its ids."""
    # Bounded by the vocabulary, as above.
    rows = spark.read.parquet(os.path.join(path, "frequencies")).collect()
    frequencies = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    frequencies[[r["id"] for r in rows]] = [r["frequency"] for r in rows]
    shared = spark.sparkContext.broadcast(frequencies)
    blocks = spark.read.parquet(os.path.join(path, "blocks"))

    def decode(batches):
        codes = rans.table(shared.value)
        for batch in batches:
            for b in batch.to_pylist():
                ids = rans.decode(rans.Block(b["n_ids"], b["lanes"], b["words"], b["states"], b["places"], b["checksums"]), codes)
                ends = np.cumsum(b["doc_sizes"])
                starts = ends - b["doc_sizes"]
                docs = [ids[a:z].astype("<u4").tobytes() for a, z in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(b["doc_ids"], pa.int64()), pa.array(starts + b["start"]), pa.array(b["doc_sizes"], pa.int64()),
                     pa.array(docs, pa.binary()), pa.array(list(map(zlib.crc32, docs)), pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids", "ids_crc32"],
                )

    # One row for each task that wrote the blocks, so it is broadcast.
    placed = blocks.join(F.broadcast(part_starts(blocks)), "part").withColumn("start", F.col("part_start") + F.col("before"))
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary, ids_crc32 long")


def stored_documents(spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Write the ids of all documents as a token store, read the files back and
    list where each document lies, with a checksum of its ids."""
    path = new_run_dir(spark, "token-store")
    write_store(read_table(spark, data_dir, "documents"), path, tokenizer, end_id=1)
    return read_store(spark, path).drop("ids")

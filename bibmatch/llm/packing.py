"""Concatenate-and-cut packing of documents into training sequences.

The token streams of all documents are laid end to end and cut every
``length`` ids, so only the very last sequence is short.  Two passes find the
global offsets without ordering anything globally: each task numbers the ids it
writes, the totals of the tasks are summed up, and both sums together place
every id.  Windows that lie inside one task are complete at once; those that
cross tasks leave boundary records, which are joined by their sequence id."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bibmatch.llm.wordcache import shared_cache, text_slices, tokenizer_spec
from bibmatch.sources.storage import materialize, new_run_dir
from bibmatch.sources.tables import read_table

STREAM = "doc_id long, n_ids long, ids binary, part int, before long"
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, offset long"


def token_stream(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every document and append ``end_id``: one row per document with
    its ids (little-endian, 16 bits for vocabularies that fit, else 32), the
    number of the task that made it (``part``) and the ids before it there
    (``before``).  A null text is empty.  Write the result before use: only a
    stored attempt has fixed part numbers."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_spec(tokenizer))

    def encode(batches):
        cache, part, before = shared_cache(spec.value), TaskContext.get().partitionId(), 0
        width = id_type(cache.tokenizer.get_vocab_size())
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for first, texts in text_slices(batch, "text"):
                ids, counts = cache.encode(texts)
                ids, ends = ids.astype(width), np.cumsum(counts)
                rows = [np.append(ids[a:b], width(end_id)).tobytes() for a, b in zip(ends - counts, ends)]
                sizes = counts + 1
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.slice(first, len(texts)), pa.array(sizes), pa.array(rows, pa.binary()),
                     pa.array(np.full(len(texts), part, np.int32)), pa.array(starts)],
                    ["doc_id", "n_ids", "ids", "part", "before"],
                )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(encode, STREAM)


def id_type(vocabulary: int):
    return np.uint16 if vocabulary <= 1 << 16 else np.uint32


def stored_ids(ids: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of a row of a token stream."""
    return np.frombuffer(ids, f"<u{len(ids) // n}")


def part_starts(parts: DataFrame, size: str = "n_ids") -> DataFrame:
    """The ids before each ``part`` of a stored stream, from one total per part."""
    totals = parts.groupBy("part").agg(F.sum(size).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("part_start"))


def cut_windows(stream: DataFrame, length: int = 1024, with_ids: bool = True) -> DataFrame:
    """Cut a stored token stream into windows of ``length`` ids.  One row per
    window and run of adjacent documents: ``sequence_id``, ``n_ids``, ``ids``
    (32-bit little-endian; null unless ``with_ids``) and its ``pieces``.  Rows
    with fewer than ``length`` ids are boundary records."""
    # One row for each task that wrote the stream, so it is broadcast.
    placed = stream.join(F.broadcast(part_starts(stream)), "part").select(
        "doc_id", (F.col("part_start") + F.col("before")).alias("at"), "n_ids", "ids"
    )

    def cut(batches):
        sequence, pieces, parts, filled, rows = None, [], [], 0, []

        def close():
            if pieces:
                rows.append({"sequence_id": sequence, "n_ids": filled, "ids": b"".join(parts) if with_ids else None, "pieces": pieces})

        schema = pa.schema([
            ("sequence_id", pa.int64()), ("n_ids", pa.int64()), ("ids", pa.binary()),
            ("pieces", pa.list_(pa.struct([(c.split()[0], pa.int64()) for c in PIECE.split(", ")]))),
        ])
        for batch in batches:
            for doc_id, at, n_ids, ids in zip(*(c.to_pylist() for c in batch.columns)):
                ids = stored_ids(ids, n_ids).astype("<u4")
                start = 0
                while start < len(ids):
                    number, offset = divmod(at + start, length)
                    if number != sequence or pieces[-1]["offset"] + pieces[-1]["length"] != offset:
                        close()
                        sequence, pieces, parts, filled = number, [], [], 0
                    piece = ids[start:start + length - offset].tobytes()
                    pieces.append({"doc_id": doc_id, "start": start, "length": len(piece) // 4, "ids_crc32": zlib.crc32(piece),
                                   "doc_tokens": len(ids), "offset": offset})
                    parts.append(piece)
                    filled += len(piece) // 4
                    start += len(piece) // 4
                if len(rows) >= 2000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows.clear()
        close()
        yield pa.RecordBatch.from_pylist(rows, schema)

    return placed.mapInArrow(cut, f"sequence_id long, n_ids long, ids binary, pieces array<struct<{PIECE.replace(' ', ':').replace(',:', ',')}>>")


def join_boundaries(windows: DataFrame, length: int = 1024) -> DataFrame:
    """One row per sequence: complete windows as they are, boundary records
    joined in the order of their offsets.  Read from stored windows."""
    whole = windows.filter(F.col("n_ids") == length)
    runs = F.array_sort(F.collect_list(F.struct(F.col("pieces")[0]["offset"].alias("offset"), "ids", "pieces")))
    joined = (
        windows.filter(F.col("n_ids") < length)
        .groupBy("sequence_id")
        .agg(F.sum("n_ids").alias("n_ids"), runs.alias("runs"))
        .select(
            "sequence_id", "n_ids",
            F.aggregate("runs", F.lit(b""), lambda all_, run: F.concat(all_, run["ids"])).alias("ids"),
            F.flatten(F.transform("runs", lambda run: run["pieces"])).alias("pieces"),
        )
    )
    return whole.unionByName(joined)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Packed sequences of ``length`` ids: ``sequence_id``, ``n_ids``, ``ids``
    (32-bit little-endian) and ``pieces`` (which part of which document lies at
    which offset).  Every id of every document lies in exactly one piece; an
    empty or null text still contributes its end id; an empty table gives no
    sequences; repeated rows are packed as often as they occur."""
    spark = docs.sparkSession
    stream = materialize(token_stream(docs, tokenizer, end_id, id_col, text_col), new_run_dir(spark, "token-stream"))
    windows = materialize(cut_windows(stream, length), new_run_dir(spark, "windows"))
    return join_boundaries(windows, length)


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Pack all documents and list the pieces: where each part of each document
    went, with a checksum of its ids."""
    docs = read_table(spark, data_dir, "documents")
    stream = materialize(token_stream(docs, tokenizer, end_id=0), new_run_dir(spark, "token-stream"))
    pieces = cut_windows(stream, with_ids=False).select("sequence_id", F.explode("pieces").alias("p"))
    return pieces.select("p.doc_id", "p.start", "p.length", "p.ids_crc32", "p.doc_tokens", "sequence_id", "p.offset")

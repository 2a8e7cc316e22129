"""Best-fit packing: whole documents in as few training sequences as possible.

Documents and the gaps of open sequences are kept in ranges of equal size, from
long to short.  In one sweep all documents of a length go to their successor,
the smallest gap that holds them; where more documents than gaps meet, their
rank decides who goes first.  The gaps are updated and the next sweep follows.
Equal documents are alike to the sweeps, so these need only the number of
documents of each length, at most one number for every token of a sequence,
whatever the size of the corpus.  Spark counts and ranks the documents and then
places each by its length and rank."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bibmatch.llm.packing import id_type
from bibmatch.llm.wordcache import shared_cache, text_slices, tokenizer_spec
from bibmatch.sources.storage import materialize, new_run_dir
from bibmatch.sources.tables import read_table

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("ids", pa.binary()), ("part", pa.int32()), ("rank", pa.int64()),
])
PIECES_DDL = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, part int, rank long"


def sweeps(counts: np.ndarray, length: int) -> np.ndarray:
    """Place ``counts[s]`` documents of every length ``s`` into sequences of
    ``length``.  Each row of the result places a range of equal documents:
    their length, the rank of the first, the first sequence, how many documents
    each sequence takes and the offset of its first."""
    placed, opened = [], 0
    gaps: list[int] = []  # sizes, ascending
    ranges: dict[int, list[tuple[int, int]]] = {}  # size -> (first sequence, number)

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in ranges:
                insort(gaps, gap)
            ranges.setdefault(gap, []).append((first, number))

    for size in range(length, 0, -1):
        rank, left = 0, int(counts[size]) if size < len(counts) else 0
        while left:
            at = bisect_left(gaps, size)
            if at == len(gaps):
                number = -(-left // (length // size))
                leave(length, opened, number)
                opened += number
                continue
            gap = gaps[at]
            first, number = ranges[gap].pop()
            if not ranges[gap]:
                del ranges[gap], gaps[at]
            each = gap // size
            used = min(number, -(-left // each))
            taken = min(left, used * each)
            placed.append((size, rank, first, each, length - gap))
            last = taken - (used - 1) * each  # the last sequence may take fewer
            leave(gap, first + used, number - used)
            leave(gap - each * size, first, used - 1)
            leave(gap - last * size, first + used - 1, 1)
            rank, left = rank + taken, left - taken
    return np.array(placed, np.int64).reshape(-1, 5)


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int, with_ids: bool, id_col: str, text_col: str) -> DataFrame:
    """Encode every document, append ``end_id`` and cut those longer than
    ``length``: one row per piece, numbered among the pieces of its length that
    the same task made (``part``, ``rank``).  Write the result before use: only
    a stored attempt has fixed numbers."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_spec(tokenizer))

    def encode(batches):
        cache, part, seen = shared_cache(spec.value), TaskContext.get().partitionId(), np.zeros(length + 1, np.int64).tolist()
        width = id_type(cache.tokenizer.get_vocab_size())
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, texts in text_slices(batch, "text"):
                ids, counts = cache.encode(texts)
                ends = np.cumsum(counts)
                rows = []
                for doc_id, a, b in zip(doc_ids[first:], (ends - counts).tolist(), ends.tolist()):
                    whole = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(whole), length):
                        piece = whole[start:start + length]
                        n = len(piece)
                        rows.append((doc_id, start // length, start, n, zlib.crc32(piece.tobytes()), piece.astype(width).tobytes() if with_ids else None, part, seen[n]))
                        seen[n] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(encode, PIECES_DDL)


def place_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096, with_ids: bool = True,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``ids`` (little-endian, 16 bits where the
    vocabulary fits, else 32; null unless ``with_ids``), ``sequence_id`` and
    ``offset``.  Only documents longer than ``length`` have several pieces.

    A null or empty text is its end id alone; repeated rows are packed as often
    as they occur; an empty table gives no rows."""
    spark = docs.sparkSession
    pieces = materialize(cut_documents(docs, tokenizer, end_id, length, with_ids, id_col, text_col), new_run_dir(spark, "pieces"))
    ranges = materialize(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), new_run_dir(spark, "length-counts"))
    counts = np.zeros(length + 1, np.int64)
    for row in ranges.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``length`` rows
        counts[row["length"]] = row["n"]
    plan = spark.sparkContext.broadcast(sweeps(counts, length))
    # The rank among all pieces of a length: those of earlier tasks come first.
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # Grows with the tasks that read the documents: never broadcast.
    ranked = pieces.join(before.hint("merge"), ["length", "part"]).withColumn("rank", F.col("before") + F.col("rank"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]

    def place(batches):
        rows = plan.value
        order = np.lexsort((rows[:, 1], rows[:, 0]))
        size, rank, first, each, base = rows[order].T
        keys = size << 48 | rank
        for batch in batches:
            n, r = np.asarray(batch.column("length")), np.asarray(batch.column("rank"))
            at = np.searchsorted(keys, n << 48 | r, "right") - 1
            sequence, place_ = np.divmod(r - rank[at], each[at]) if len(at) else (at, at)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(first[at] + sequence), pa.array(base[at] + place_ * n)],
                [*columns, "sequence_id", "offset"],
            )

    return ranked.select(*columns, "rank").mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, sequence_id long, offset long"
    )


def pack_best_fit(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The packed sequences: ``sequence_id``, ``n_ids``, ``ids`` (as in
    ``place_documents``) and ``pieces``, which part of which document lies at
    which offset.  A sequence holds at most ``length`` ids."""
    placed = place_documents(docs, tokenizer, end_id, length, True, id_col, text_col)
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "start", "length", "ids")))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("n_ids"), parts.alias("parts")).select(
        "sequence_id", "n_ids",
        F.aggregate("parts", F.lit(b""), lambda all_, p: F.concat(all_, p["ids"])).alias("ids"),
        F.transform("parts", lambda p: p.dropFields("ids")).alias("pieces"),
    )


def best_fit_pieces(spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Pack all documents whole, as far as they fit, and list where each piece
    went, with a checksum of its ids."""
    return place_documents(read_table(spark, data_dir, "documents"), tokenizer, end_id=1, with_ids=False).drop("ids")

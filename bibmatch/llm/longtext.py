"""Byte-pair encoding and decoding of whole texts.

Text is encoded word by word; a long stretch without white space, whose merges
may depend on all of it, is cut into pieces that are encoded in one parallel
batch and then joined pairwise like the leaves of a tree.  Around each join a
growing window is encoded anew until its ids agree with both sides."""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibmatch.llm.wordcache import byte_letters, shared_cache, text_slices, tokenizer_spec
from bibmatch.sources.tables import read_table

LEAF_CHARS = 128
AGREEING = 2  # ids that must match at each end of a window


@lru_cache(maxsize=4)
def _token_bytes(tokenizer_key: str) -> list[bytes]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_key)
    byte_of = {letter: b for b, letter in enumerate(byte_letters())}
    special = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    vocabulary = {i: t for t, i in tokenizer.get_vocab().items()}
    return [special[i] if i in special else bytes(map(byte_of.__getitem__, vocabulary.get(i, ""))) for i in range(max(vocabulary) + 1)]


class TreeEncoder:
    """Encodes long stretches of text; ``__call__`` gives the same ids as
    ``tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer, spec: str, leaf_chars: int = LEAF_CHARS):
        self.tokenizer, self.leaf_chars, self.pieces = tokenizer, leaf_chars, _token_bytes(spec)
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        # Special strings are recognised before anything else is split.
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split if self.special else lambda t: [t]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _starts_inside_letter(self, token: int) -> bool:
        return self.pieces[token][0] & 0xC0 == 0x80

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        width = 8
        while True:
            a, b = min(width, len(left)), min(width, len(right))
            while a < len(left) and self._starts_inside_letter(left[-a]):
                a += 1
            while b < len(right) and self._starts_inside_letter(right[b]):
                b += 1
            window = b"".join(self.pieces[i] for i in left[len(left) - a:] + right[:b]).decode("utf-8")
            ids = self._ids([window])[0]
            if (a == len(left) or ids[:AGREEING] == left[len(left) - a:][:AGREEING]) and (
                b == len(right) or ids[-AGREEING:] == right[:b][-AGREEING:]
            ):
                return left[:len(left) - a] + ids + right[b:]
            width *= 2

    def __call__(self, text: str) -> list[int]:
        out = []
        for part in self.split(text):
            if part in self.special:
                out.append(self.special[part])
                continue
            parts = self._ids([part[i:i + self.leaf_chars] for i in range(0, len(part), self.leaf_chars)])
            while len(parts) > 1:
                parts = [self._join(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
            out.extend(parts[0] if parts else [])
        return out


@lru_cache(maxsize=2)
def codec(spec: str):
    """(cache, bytes of each id) shared by the tasks of a worker process."""
    cache = shared_cache(spec)
    cache.encode_long = TreeEncoder(cache.tokenizer, spec)
    return cache, _token_bytes(spec)


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every document; null texts give no ids."""
    return _with_ids(docs, tokenizer, id_col, text_col, "ids array<int>", lambda ids, _: (ids.tolist(),), [("ids", pa.list_(pa.int32()))])


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``text`` for rows of ``doc_id`` and ``ids``; special ids
    appear as their strings, bytes that are no UTF-8 as U+FFFD."""
    spec = encoded.sparkSession.sparkContext.broadcast(tokenizer_spec(tokenizer))

    def decode(batches):
        pieces = codec(spec.value)[1]
        for batch in batches:
            texts = [b"".join(map(pieces.__getitem__, ids or [])).decode("utf-8", "replace") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def _with_ids(docs, tokenizer, id_col, text_col, ddl, row_of, fields) -> DataFrame:
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_spec(tokenizer))

    def run(batches):
        cache, pieces = codec(spec.value)
        for batch in batches:
            for first, texts in text_slices(batch, "text"):
                ids, counts = cache.encode(texts)
                rows = [row_of(x, pieces) for x in np.split(ids, np.cumsum(counts)[:-1])]
                columns = [pa.array(values, kind) for values, (_, kind) in zip(zip(*rows), fields)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), *columns], ["doc_id", *(n for n, _ in fields)])

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return columns.mapInArrow(run, f"doc_id long, {ddl}")


def _digests(ids: np.ndarray, pieces: list[bytes]) -> tuple[int, str, str]:
    ids = ids.tolist()
    text = b"".join(map(pieces.__getitem__, ids)).decode("utf-8", "replace")
    return (
        len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode("utf-8")).hexdigest(),
    )


def round_trip_digests(spark: SparkSession, data_dir: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Encode every document and decode it again: the number of ids and digests
    of the ids and of the decoded text, to compare tokenizer versions."""
    return _with_ids(
        read_table(spark, data_dir, "documents"), tokenizer, "doc_id", "text",
        "n_tokens long, ids_sha256 string, decoded_sha256 string", _digests,
        [("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())],
    )

"""Token counts by a finite-state transducer instead of a tokenizer.

For a byte-pair vocabulary the tokenization of a longer prefix of a word depends
only on the ends of the prefix that could still grow into a token, and on the
tokens before those ends.  These are the transducer's states.  Each transition,
one byte, is annotated with the number of tokens it adds or takes back, and
each state with what the end of the word adds.  States are compiled when a text
first reaches them and are shared by all words that lead there.

A text runs through the transducer in equal chunks at once.  A chunk maps any
state before it to one after it, and every word start resets the state, so all
chunks run first from their first word start; then each chunk's head follows
from the state that the chunk before it ends in."""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibmatch.llm.wordcache import WHITE, byte_letters, text_slices, tokenizer_spec
from bibmatch.sources.tables import read_table

START, NOWHERE = 0, 1
LONGEST_WORD = 64  # bytes; longer words are counted by the library
CHUNK = 1024
MAX_STATES = 200_000  # compiled anew beyond; 1 KB each
APOSTROPHE, SPACE, LETTER, NUMBER, OTHER = 39, 0, 1, 2, 3


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        category = unicodedata.category(chr(code))[0]
        if category in "LN":
            kinds[code] = LETTER if category == "L" else NUMBER
    kinds[[ord(c) for c in WHITE]] = SPACE
    return kinds


class Transducer:
    """Compiled on demand from a byte-level BPE vocabulary with word ends."""

    def __init__(self, spec: str):
        import json

        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        parts = json.loads(spec)
        suffix = parts["model"]["end_of_word_suffix"]
        parts["model"]["end_of_word_suffix"] = None
        self.inner = Tokenizer.from_str(json.dumps(parts)).model  # merges before the word's end is known
        bodies = {t.removesuffix(suffix) for t in parts["model"]["vocab"]}
        self.prefixes = {b[:n] for b in bodies for n in range(1, len(b) + 1)}
        self.letters = byte_letters()
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or "(?!)")
        self._clear()

    def _clear(self) -> None:
        self.known = {}
        self.texts, self.lengths, self.ends_of = [], [], []
        # State and tokens added, packed; 0 where not yet compiled.  Untouched
        # rows take no memory.
        self.next = np.zeros((1 << 18, 256), np.int32)
        self.at_end = np.zeros(1 << 18, np.int16)
        self._state("", (("", "", 0),), 0)
        self._state(None, None, 0)
        self.next[NOWHERE] = self._pack(NOWHERE, 0)

    @staticmethod
    def _pack(state: int, added: int) -> int:
        return state << 8 | added + 128

    def _state(self, text: str | None, ends: tuple | None, length: int) -> int:
        """``ends``: the ends of ``text`` that can still grow, each with the last
        token before it and the tokens up to there less those of ``text``."""
        if ends not in self.known:
            self.known[ends] = state = len(self.texts)
            self.texts.append(text)
            self.lengths.append(length)
            self.ends_of.append(ends)
            if state == len(self.next):
                self.next = np.concatenate([self.next, np.zeros_like(self.next)])
                self.at_end = np.concatenate([self.at_end, np.zeros_like(self.at_end)])
            self.at_end[state] = len(self.tokenizer.model.tokenize(text)) - length if text else 0
        return self.known[ends]

    def _compile(self, state: int, byte: int) -> None:
        letter = self.letters[byte]
        text = self.texts[state] + letter
        tokens = self.inner.tokenize(text)
        added = len(tokens) - self.lengths[state]
        ends = [(end + letter, token, n - added) for end, token, n in self.ends_of[state] if end + letter in self.prefixes]
        target = self._state(text, (*ends, ("", tokens[-1].value, 0)), len(tokens))
        self.next[state, byte] = self._pack(target, added)

    def _step(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        packed = self.next[state, byte]
        missing = np.flatnonzero(packed == 0)
        if len(missing):
            for pair in np.unique(state[missing].astype(np.int64) << 8 | byte[missing]):
                self._compile(int(pair) >> 8, int(pair) & 255)
            packed = self.next[state, byte]
        return packed

    def _run(self, data: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Tokens added at each byte; ``begins`` marks the first bytes of words,
        none longer than ``LONGEST_WORD``."""
        lanes = -(-len(data) // CHUNK)
        size = lanes * CHUNK
        shape = lambda x, fill: np.concatenate([x, np.full(size - len(x), fill, x.dtype)]).reshape(lanes, CHUNK).T.copy()
        data, first = shape(data, 0), shape(begins, True)
        last = shape(np.append(begins[1:], True), True)
        added = np.zeros((CHUNK, lanes), np.int16)
        state = np.full(lanes, NOWHERE, np.int32)
        for k in range(CHUNK):
            packed = self._step(np.where(first[k], START, state), data[k])
            state = packed >> 8
            added[k] = (packed & 255) - 128 + np.where(last[k], self.at_end[state], 0)
        # A lane's head belongs to the word that the lane before it ends in.
        state, open_ = np.append(NOWHERE, state[:-1]).astype(np.int32), np.arange(lanes)
        for k in range(CHUNK):
            open_ = open_[~first[k, open_]]
            if not len(open_):
                break
            packed = self._step(state[open_], data[k, open_])
            state[open_] = packed >> 8
            added[k, open_] = (packed & 255) - 128 + np.where(last[k, open_], self.at_end[state[open_]], 0)
        return added.T.reshape(-1)

    def _normal(self, text: str) -> str:
        """The normalised text; white space may differ, as it is dropped."""
        if text.isascii() or ("Σ" not in text and unicodedata.is_normalized("NFC", text)):
            return text.lower()
        return self.tokenizer.normalizer.normalize_str(text)

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        if len(self.texts) > MAX_STATES:
            self._clear()
        specials = np.array([len(self.special.findall(t)) if "<|" in t else 0 for t in texts], np.int64)
        normal = [self._normal(self.special.sub(" ", t) if n else t) for t, n in zip(texts, specials)]
        joined = "\n".join(normal) + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        kinds = character_kinds()[codes]
        begins = np.append(True, kinds[1:] != kinds[:-1]) | (kinds == NUMBER)
        self._contractions(codes, kinds, begins)
        data = np.frombuffer(joined.encode("utf-8", "replace"), np.uint8)
        width = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        place = np.cumsum(width) - width  # first byte of each character
        marks = np.zeros(len(data), bool)
        marks[place[begins]] = True
        solid = np.repeat(kinds != SPACE, width)
        text_of = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in normal])
        # Very long words go to the library and leave the transducer's input.
        at = np.flatnonzero(marks)
        sizes = np.diff(np.append(at, len(data)))
        totals = specials
        for k in np.flatnonzero((sizes > LONGEST_WORD) & solid[at]):
            word = data[at[k]:at[k] + sizes[k]]
            totals[text_of[np.searchsorted(place, at[k])]] += len(self.tokenizer.model.tokenize("".join(map(self.letters.__getitem__, word))))
            solid[at[k]:at[k] + sizes[k]] = False
        if solid.any():
            added = np.cumsum(np.append(0, self._run(data[solid], marks[solid])), dtype=np.int64)
            ends = np.cumsum(solid)[place[np.cumsum([len(t) + 1 for t in normal]) - 1]]
            totals = totals + np.diff(np.append(0, added[ends]))
        return totals

    @staticmethod
    def _contractions(codes: np.ndarray, kinds: np.ndarray, begins: np.ndarray) -> None:
        """'s 't 'm 'd 're 've 'll at the start of a run of signs are words."""
        at = np.flatnonzero((codes == APOSTROPHE) & begins)
        padded = np.append(codes, [0, 0, 0])
        one, two = padded[at + 1], padded[at + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long_ = np.zeros(len(at), bool)
        for a, b in ("re", "ve", "ll"):
            long_ |= (one == ord(a)) & (two == ord(b))
        for found, size in ((short, 2), (long_, 3)):
            begins[at[found] + 1] = False
            begins[at[found] + size] = True


@lru_cache(maxsize=1)
def _transducer(spec: str) -> Transducer:
    return Transducer(spec)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document, as the
    tokenizer counts them without added special tokens.  Null texts count as
    empty (0, 0); repeated rows are counted each; an empty table gives no rows."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_spec(tokenizer))

    def run(batches):
        transducer = _transducer(spec.value)
        for batch in batches:
            for first, texts in text_slices(batch, "text"):
                sizes = [len(t.encode("utf-8")) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(sizes, pa.int64()), pa.array(transducer.count(texts))],
                    ["doc_id", "n_bytes", "n_tokens"],
                )

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return columns.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json", limit: int = 2048) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a
    context window of ``limit`` tokens."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)

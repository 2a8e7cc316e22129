"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its words and the first letters of its words, which
also catch unseen endings.  A linear model adds the terms up; the factorization
machine also learns how pairs of terms act together, for example an insult next
to the mention of a group."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibmatch.llm.wordcache import text_slices, worker_cache
from bibmatch.sources.tables import read_table

HASHED_TERMS = 1 << 18
STEMS = (4, 5)
SAMPLE_ROWS = 10_000  # labelled documents that a model is fitted on, at most
MODEL_TERMS = 1024
FACTORS = 4
CLEAR_GAP = 1.5  # standard deviations by which a term's counts must differ
MAX_WORDS = 600_000  # cached per worker
find_words = re.compile(r"[^\W\d_]+").findall


def term_numbers(word: str) -> list[int]:
    stems = [f"{word[:n]}*" for n in STEMS if len(word) >= n]
    return [zlib.crc32(t.encode("utf-8", "replace")) % HASHED_TERMS for t in (word, *stems)]


def distinct_words(text: str) -> set[str]:
    return set(find_words(text.lower()))


def labelled_terms(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int) -> DataFrame:
    """The hashed terms of up to ``rows`` labelled documents, chosen by a hash of
    their ids: ``label`` and ``terms``."""
    sample = (
        labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    )
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches):
        for batch in batches:
            for first, found in text_slices(batch, "text"):
                terms = [[t for w in distinct_words(text) for t in term_numbers(w)] for text in found]
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(first, len(found)), pa.array(terms, pa.list_(pa.int32()))], ["label", "terms"])

    # The sample has at most ``rows`` rows of two numbers, so it is broadcast.
    return texts.join(F.broadcast(sample), "doc_id").select("label", "text").mapInArrow(run, "label int, terms array<int>")


class Machine:
    """A fitted factorization machine: ``weights[t]`` holds the linear weight,
    the factors and their squared length for each term ``t`` it uses."""

    def __init__(self, bias: float, weights: dict[int, np.ndarray]):
        self.bias, self.weights = bias, weights

    def score(self, sums: np.ndarray) -> np.ndarray:
        """Probabilities from the summed weights of each text's terms."""
        pairs = 0.5 * ((sums[:, 1:-1] ** 2).sum(axis=1) - sums[:, -1])
        return 1 / (1 + np.exp(-np.clip(self.bias + sums[:, 0] + pairs, -30, 30)))


def fit(labels: np.ndarray, terms: list[np.ndarray], n_terms: int = MODEL_TERMS, factors: int = FACTORS,
        steps: int = 150, rate: float = 0.05, decay: float = 1e-3, seed: int = 7) -> Machine:
    """Fit on the ``n_terms`` terms whose document counts differ most between
    the classes, by full-batch Adam on the log loss.  Without rows of both
    classes the machine gives the share of toxic rows everywhere."""
    toxic = labels == 1
    share = float(toxic.mean()) if len(labels) else 0.0
    bias = float(np.log(max(share, 1e-3) / max(1 - share, 1e-3)))
    if not toxic.any() or toxic.all():
        return Machine(bias, {})
    present = np.zeros((2, HASHED_TERMS))
    for label, found in zip(labels, terms):
        present[label, np.unique(found)] += 1
    total = present.sum(axis=0)
    # Difference from the expected toxic count in standard deviations.
    gap = np.abs(present[1] - total * share) / np.sqrt(total * share * (1 - share) + 1)
    kept = np.argsort(-gap, kind="stable")[:n_terms]
    kept = np.sort(kept[gap[kept] >= CLEAR_GAP])
    x = np.zeros((len(labels), len(kept)), np.float32)
    for row, found in enumerate(terms):
        places = np.searchsorted(kept, found)
        places[places == len(kept)] = 0
        hit = kept[places] == found if len(kept) else np.zeros(len(found), bool)
        np.add.at(x[row], places[hit], 1)
    # Linear weights start at the term's log odds; factors small and random.
    rng = np.random.default_rng(seed)
    w = np.zeros((len(kept), factors + 1), np.float32)
    w[:, 1:] = rng.normal(0, 0.01, (len(kept), factors))
    slope, spread, b = np.zeros_like(w), np.zeros_like(w), bias
    y = toxic.astype(np.float32)
    for step in range(1, steps + 1):
        v = w[:, 1:]
        mixed = x @ v
        margin = b + x @ w[:, 0] + 0.5 * ((mixed ** 2).sum(axis=1) - x @ (v ** 2).sum(axis=1))
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) / len(y)
        pull = x.T @ np.column_stack([error, error[:, None] * mixed])
        pull[:, 1:] -= v * pull[:, :1]
        pull += decay * w / np.sqrt(len(y))
        slope, spread = 0.9 * slope + 0.1 * pull, 0.999 * spread + 0.001 * pull ** 2
        w -= rate * (slope / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        b -= rate * 10 * float(error.sum())
    squares = (w[:, 1:] ** 2).sum(axis=1)
    return Machine(b, {int(t): np.append(row, s) for t, row, s in zip(kept, w.astype(np.float64), squares)})


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", rows: int = SAMPLE_ROWS) -> Machine:
    """Fit a machine on a bounded sample of labelled documents.  Rows without a
    label or id are left out."""
    found = labelled_terms(docs, labels, id_col, text_col, label_col, rows).toArrow()
    terms = [np.asarray(t.values) if t.is_valid else np.empty(0, np.int32) for t in found.column("terms")]
    return fit(np.asarray(found.column("label")), terms)


class _WordWeights(dict):
    """Word -> number of its row of summed weights; 0 for words without any."""

    def __init__(self, machine: Machine):
        self.machine = machine
        self.rows = [np.zeros(FACTORS + 2)]

    def __missing__(self, word: str) -> int:
        known = [self.machine.weights[t] for t in term_numbers(word) if t in self.machine.weights]
        self[word] = number = len(self.rows) if known else 0
        if known:
            self.rows.append(np.sum(known, axis=0))
        return number


def score_documents(docs: DataFrame, machine: Machine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs`` as a struct) and ``score``, the
    probability that the text is toxic.  Null and empty texts have no terms and
    get the machine's base rate; an empty table gives no rows."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        words, sums = _word_weights(shared), np.zeros((len(texts), FACTORS + 2))
        for k, text in enumerate(texts):
            if text:
                hits = [n for n in map(words.__getitem__, distinct_words(text)) if n]
                if hits:
                    sums[k] = np.sum([words.rows[n] for n in hits], axis=0)
        return pd.Series(words.machine.score(sums))

    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), score(F.col(text_col)).alias("score"))


def _word_weights(shared) -> _WordWeights:
    """One cache per worker process and machine, started anew when full."""
    make = lambda: _WordWeights(shared.value)
    words = worker_cache(("weights", shared.value), make)
    return words if len(words) <= MAX_WORDS else worker_cache(("weights", shared.value), make, anew=True)


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, kept out of training."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score below ``threshold``, columns unchanged."""
    return score_documents(docs, train(docs, labels)).filter(F.col("score") < threshold).select("row.*")


def toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document with a machine trained on three quarters of the
    labels, so that the held-out quarter shows how good the scores are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(F.col("doc_id")))
    return score_documents(docs, train(docs, labels)).select(
        "row.doc_id", is_held_out(F.col("row.doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )

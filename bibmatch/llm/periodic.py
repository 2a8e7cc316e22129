"""Periodic runs of words: stretches that repeat the same words over and over,
found by grammar compression.

The words of a text are numbered and compressed by Re-Pair: the most frequent
pair of neighbours becomes a new symbol until no pair occurs twice.  Every run
crosses the inner boundary of the smallest part of the derivation tree that
holds it.  So the runs across the boundary of a symbol are computed once and
translated to all places where the symbol is derived; of those with one period
the maximal ones remain.

Every three words of a run occur at least three times, so only stretches of
such words are compressed."""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibmatch.llm.wordcache import numbered, text_slices

SHORTEST, REPEATS = 6, 4  # a run has at least so many words and so many periods
BUCKETS = 1 << 22  # for counting triples; a shared one only adds candidates


def re_pair(words: list[int]) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """The rules ``(start, left, right)`` and the final sequence.  A symbol of
    the sequence is ``(start, rule)`` with the place of its first word; a rule's
    ``start`` is one place where it is derived, and negative rules ``-1`` stand
    for single words.  ``left`` and ``right`` are rules in the same way."""
    n = len(words)
    alphabet = {w: -1 - k for k, w in enumerate(dict.fromkeys(words))}
    at = [alphabet[w] for w in words]
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    places: dict[tuple[int, int], list[int]] = {}
    for i, pair in enumerate(zip(at, at[1:])):
        places.setdefault(pair, []).append(i)
    order = {pair: k for k, pair in enumerate(places)}
    heap = [(-len(found), order[pair], pair) for pair, found in places.items() if len(found) > 1]
    heapify(heap)
    rules: list[tuple[int, int, int]] = []
    gone = None
    while heap:
        count, age, pair = heappop(heap)
        a, b = pair
        live, end = [], -1
        for i in places[pair]:
            if i != end and at[i] == a and after[i] < n and at[after[i]] == b:
                live.append(i)
                end = after[i]
        places[pair] = live
        if len(live) < 2:
            continue
        if len(live) < -count:  # some were taken by other pairs since
            heappush(heap, (-len(live), age, pair))
            continue
        symbol = len(rules)
        rules.append((live[0], a, b))
        made: dict[tuple[int, int], list[int]] = {}
        for i in live:
            j = after[i]
            k = after[j]
            at[i], at[j], after[i] = symbol, gone, k
            if k < n:
                before[k] = i
                made.setdefault((symbol, at[k]), []).append(i)
            if before[i] >= 0:
                made.setdefault((at[before[i]], symbol), []).append(before[i])
        for new, found in made.items():
            places[new] = sorted(set(found))
            if len(found) > 1:
                order[new] = len(order)
                heappush(heap, (-len(found), order[new], new))
    sequence, i = [], 0
    while i < n:
        sequence.append((i, at[i]))
        i = after[i]
    return rules, sequence


def _equal(x: np.ndarray, y: np.ndarray) -> int:
    """How many first elements two arrays of one length have in common."""
    done, step = 0, 32
    while done < len(x):
        differ = x[done:done + step] != y[done:done + step]
        k = int(differ.argmax())
        if differ[k]:
            return done + k
        done, step = done + step, step * 2
    return len(x)


def crossing_runs(words: np.ndarray, inner: int) -> list[tuple[int, int, int]]:
    """``(period, start, end)`` of the runs in ``words`` that hold the words on
    both sides of the boundary before place ``inner``."""
    n, found = len(words), []
    anchors = set()
    # One side holds two periods of a run, so its words next to the boundary
    # recur one period further away from it.
    for side, base in ((words[:inner][::-1], -1), (words[inner:], 1)):
        most = min(n // REPEATS, len(side) - 1)
        if most >= 1:
            same = side[1:most + 1] == side[0]
            if most >= 2:
                same[1:] &= np.append(side[3:most + 2] == side[1], True)[:most - 1]
            for q in np.flatnonzero(same).tolist():
                anchors.add((q + 1, inner if base > 0 else inner - 2 - q))
    for period, anchor in sorted(anchors):
        if any(period % q == 0 and s <= anchor and anchor + period < e for q, s, e in found):
            continue  # part of a run with a smaller period, or the same run
        right = _equal(words[anchor:n - period], words[anchor + period:])
        left = _equal(words[:anchor][::-1], words[period:anchor + period][::-1])
        start, end = anchor - left, anchor + right + period
        if start < inner < end and end - start >= max(SHORTEST, REPEATS * period):
            if not any(period % q == 0 and s <= start and end <= e for q, s, e in found):
                found.append((period, start, end))
    return found


def word_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs, ascending."""
    rules, sequence = re_pair(words.tolist())
    sizes, own, holds = [], [], []
    size = lambda symbol: sizes[symbol] if symbol >= 0 else 1
    for start, left, right in rules:
        sizes.append(size(left) + size(right))
        part = words[start:start + sizes[-1]]
        own.append(crossing_runs(part, size(left)) if len(part) >= SHORTEST else [])
        holds.append(bool(own[-1]) or any(s >= 0 and holds[s] for s in (left, right)))
    found = set()
    # The final sequence is halved again and again; its symbols are the leaves.
    starts = [start for start, _ in sequence] + [len(words)]
    spans = [(0, len(sequence))]
    while spans:
        low, high = spans.pop()
        if high - low > 1 and starts[high] - starts[low] >= SHORTEST:
            middle = (low + high) // 2
            first = starts[low]
            found |= {(q, s + first, e + first) for q, s, e in crossing_runs(words[first:starts[high]], starts[middle] - first)}
            spans += [(low, middle), (middle, high)]
    open_ = [(start, symbol) for start, symbol in sequence if symbol >= 0 and holds[symbol]]
    while open_:
        start, symbol = open_.pop()
        found |= {(q, s + start, e + start) for q, s, e in own[symbol]}
        _, left, right = rules[symbol]
        open_ += [(at, s) for at, s in ((start, left), (start + size(left), right)) if s >= 0 and holds[s]]
    maximal, period, reached = [], 0, 0
    for q, s, e in sorted(found, key=lambda r: (r[0], r[1], -r[2])):
        if q != period or e > reached:
            maximal.append((s, e - s, q))
            period, reached = q, e
    return sorted(maximal)


def candidates(words: np.ndarray, row: np.ndarray) -> list[tuple[int, int]]:
    """Stretches that hold all runs of numbered ``words``; ``row`` tells which
    text each word belongs to."""
    if len(words) < SHORTEST:
        return []
    mixed = row[2:].astype(np.uint64)
    for k in range(3):
        mixed = (mixed ^ words[k:len(words) - 2 + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    bucket = (mixed % np.uint64(BUCKETS)).astype(np.int64)
    often = (np.bincount(bucket, minlength=1)[bucket] >= REPEATS - 1) & (row[2:] == row[:-2])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], often.view(np.int8), [0]])))
    return [(a, b + 2) for a, b in edges.reshape(-1, 2).tolist() if b + 2 - a >= SHORTEST]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` (``start`` and ``length`` in words and ``period``,
    ascending) and ``collapsed``: the words joined by blanks, each run cut down
    to its first period.

    A run is a stretch of words that repeats its shortest period at least four
    times, has six words or more, and cannot be extended.  Words are separated
    by blanks, tabs and line breaks.  Null and empty texts have no runs and an
    empty ``collapsed``; repeated rows give one row each; an empty table none."""

    def run(batches):
        for batch in batches:
            for first, texts in text_slices(batch, "text"):
                pieces = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
                words, distinct, counts = numbered(pieces)
                ends = np.cumsum(counts)
                row = np.repeat(np.arange(len(texts)), counts)
                runs: list[list[dict]] = [[] for _ in texts]
                kept = np.ones(len(words), bool)
                for a, b in candidates(words, row):
                    text = row[a]
                    for start, length, period in word_runs(words[a:b]):
                        kept[a + start + period:a + start + length] = False
                        runs[text].append({"start": a + start - int(ends[text] - counts[text]), "length": length, "period": period})
                left = np.append(0, np.cumsum(np.bincount(row[kept], minlength=len(texts))))
                strings = pa.array(distinct, pa.large_string()).take(pa.array(words[kept]))
                joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), strings), pa.scalar(" ", pa.large_string())).cast(pa.string())
                kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), pa.array(runs, kind), joined], ["doc_id", "runs", "collapsed"])

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return columns.mapInArrow(run, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run and digests of all runs
    and of the collapsed text, to compare runs of the job."""
    found = periodic_runs(docs)
    ranked = F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("first"), (-r["period"]).alias("short"), r["start"], r["period"]))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.array_max(ranked).alias("top"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    exponent = F.floor(F.col("top.length") * 1000 / F.col("top.period")).alias("exponent_milli")
    return rows.select("doc_id", "n_runs", "top.start", "top.length", "top.period", exponent, "runs_sha256", "collapsed_sha256")

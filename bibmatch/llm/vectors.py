"""Near duplicates among embeddings by counting collisions of projections.

Close vectors lie close on every line through the origin, distant ones only on
some.  Vectors are sorted along many random lines; a pair collides on a line
where one lies in the window centred on the other.  Pairs that collide often
enough are verified by their cosine.  The count is calibrated so that a pair
exactly at the threshold is missed with a probability below ``MISS``.

Only vectors of one region are sorted together.  A region holds the vectors
that lie farthest out on the same of some other random lines, as close ones
mostly do.  Each vector takes several turns with new lines, as many as a pair at
the threshold needs to share a region but for ``MISS``.  So the vectors that one
is compared with do not grow with the table."""

from __future__ import annotations

from math import ceil, comb, erf, log, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibmatch.operators.components import components
from bibmatch.sources.storage import materialize, new_run_dir
from bibmatch.sources.tables import read_table

LINES = 32
WINDOW = 1.0  # half-width in standard deviations of a pair at the threshold
MISS = 1e-6
OUTER = 64  # lines that a digit of a region is chosen from, each with two ends
GROUP = 1024  # vectors that are compared at a time


def calibrated_count(lines: int = LINES, window: float = WINDOW, miss: float = MISS) -> int:
    """The collisions that a pair at the threshold reaches but for ``miss``."""
    p, below = erf(window / sqrt(2)), 0.0
    for count in range(lines + 1):
        below += comb(lines, count) * p ** count * (1 - p) ** (lines - count)
        if below > miss:
            return count
    return lines


def _outermost(positions: np.ndarray) -> np.ndarray:
    """The line, and its end, on which each vector lies farthest out."""
    line = np.abs(positions).argmax(-1)
    return 2 * line + (np.take_along_axis(positions, line[..., None], -1)[..., 0] > 0)


def calibrated_turns(depth: int, cosine: float, miss: float = MISS) -> int:
    """The turns after which a pair at the threshold has shared a region of
    ``depth`` digits but for ``miss``.  Its positions on a random line correlate
    by its cosine, whatever the number of components."""
    if not depth or cosine >= 1:
        return 1
    rng = np.random.default_rng(5)
    one, other = rng.normal(size=(2, 50_000, OUTER))
    shared = (_outermost(one) == _outermost(cosine * one + sqrt(1 - cosine ** 2) * other)).mean()
    return max(1, ceil(log(miss) / log(1 - min(shared, 1 - 1e-9) ** depth)))


def _numbers(column) -> np.ndarray:
    """Equally long lists as the rows of an array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(v: np.ndarray) -> np.ndarray:
    v = v.astype(np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def with_regions(vectors: DataFrame, depth: int, turns: int) -> DataFrame:
    """``vectors`` with ``regions``, the number of their region in each turn."""

    def run(batches):
        lines = {}
        for batch in batches:
            regions = np.zeros((batch.num_rows, turns), np.int64)
            column = batch["v"]
            sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes) if depth else ():
                if size not in lines:
                    lines[size] = np.random.default_rng(7).normal(size=(depth, turns, size, OUTER))
                rows = np.flatnonzero(sizes == size)
                v = _unit(_numbers(column.take(pa.array(rows))))
                for digit in lines[size]:
                    for turn, outer in enumerate(digit):
                        regions[rows, turn] = regions[rows, turn] * 2 * OUTER + _outermost(v @ outer)
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * turns)
            found = pa.ListArray.from_arrays(offsets, pa.array(regions.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "regions"])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in vectors.dtypes)
    return vectors.mapInArrow(run, f"{kinds}, regions array<long>")


def close_pairs(vectors: np.ndarray, group: np.ndarray, cosine: float, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the pairs of unit vectors of one ``group`` (numbers from 0)
    with at least ``cosine``."""
    n = len(vectors)
    counts = np.zeros(n * n, np.uint8)
    lines = np.random.default_rng(seed).normal(size=(vectors.shape[1], LINES))
    half = WINDOW * sqrt(2 - 2 * cosine) + 1e-9
    for positions in (vectors @ lines).T:
        # Groups lie side by side on the line, too far apart for any window.
        positions = positions + group * (2 * np.abs(positions).max() + 2 * half)
        order = np.argsort(positions, kind="stable")
        ranked = positions[order]
        after = np.searchsorted(ranked, ranked + half, "right") - np.arange(1, n + 1)
        one = np.repeat(np.arange(n), after)
        other = one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(after) - after, after)
        one, other = order[one], order[other]
        counts[np.minimum(one, other) * n + np.maximum(one, other)] += 1
    x, y = np.divmod(np.flatnonzero(counts >= calibrated_count()), n)
    kept = [np.einsum("ij,ij->i", vectors[x[a:a + 65536]], vectors[y[a:a + 65536]]) >= cosine for a in range(0, len(x), 65536)]
    kept = np.concatenate([np.zeros(0, bool), *kept])
    return x[kept], y[kept]


def _links(rows: pa.Table, group: np.ndarray, cosine: float) -> pa.RecordBatch:
    """``a`` and ``links``, the number of its partners in these groups, with
    ``b``, the smallest vector that these links connect it to."""
    batch = rows.combine_chunks().to_batches()[0]
    ids, copies, turn, low, high, block = (batch[c].to_numpy(zero_copy_only=False) for c in ("id", "copies", "turn", "low", "high", "block"))
    x, y = close_pairs(_unit(_numbers(batch["v"])), group, cosine)
    regions = _numbers(batch["regions"])
    # Two blocks meet for the pairs between them, and a pair counts in the
    # first turn in which it shares a region.
    new = (low[x] == high[x]) | (block[x] != block[y])
    x, y = x[new], y[new]
    new = (regions[x] == regions[y]).argmax(1) == turn[x]
    x, y = x[new], y[new]
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, x, copies[y])
    np.add.at(links, y, copies[x])
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, x, before[y])
        np.minimum.at(root, y, before[x])
        if (root == before).all():
            break
    at = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(root[at]), pa.array(links[at])], ["a", "b", "links"])


def _compare(cosine: float):
    """Compares sorted rows that agree in ``meeting``; small groups together."""

    def run(batches):
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
            waiting = yield from close(waiting, False)
        if waiting is not None:
            yield from close(waiting, True)

    def close(rows, last):
        rows = rows.combine_chunks()
        ends = pc.run_end_encode(rows.column("meeting").chunk(0)).run_ends.to_numpy()
        sizes = pc.list_value_length(rows.column("v")).to_numpy()
        ends = ends if last else ends[:-1]  # the last group may go on
        start = first = 0
        for k, end in enumerate(ends):
            # Vectors in one comparison have the same number of components.
            following = ends[k + 1] if k + 1 < len(ends) else None
            if following is None or following - start > GROUP or sizes[end] != sizes[start]:
                if end - start > k + 1 - first:  # some group has two vectors
                    lengths = np.diff(ends[first:k + 1], prepend=start)
                    yield _links(rows.slice(start, end - start), np.repeat(np.arange(len(lengths)), lengths), cosine)
                start, first = end, k + 1
        return rows.slice(start)

    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Per row: ``vec_id``, ``n_links`` (other vectors of the same label with at
    least ``cosine``), ``component_id`` (the smallest id reachable over links)
    and ``kept``, whether it is that one.

    Vectors that are null or zero, hold a null or non-finite number or have no
    label link with nothing.  Equal vectors are compared once for all."""
    spark = vectors.sparkSession
    kind = "array<float>" if dict(vectors.dtypes)[vector_col] == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast(kind).alias("v"), F.col(label_col).alias("label"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.col("label").isNotNull() & ~F.exists("v", bad) & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("key", F.when(F.coalesce(usable, F.lit(False)), F.unhex(F.sha2(F.to_json(F.struct("label", "v")), 256))))
    distinct = materialize(
        rows.filter("key is not null").groupBy("key").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("v").alias("v"), F.first("label").alias("label")),
        new_run_dir(spark, "distinct-vectors"),
    )
    family = F.to_json(F.struct(F.size("v"), "label"))
    largest = distinct.groupBy(family).count().agg(F.max("count")).first()[0] or 1
    depth = max(0, ceil(log(largest / GROUP) / log(2 * OUTER)))
    placed = with_regions(distinct.select("id", "copies", "v", family.alias("family")), depth, calibrated_turns(depth, cosine))
    regions = F.posexplode("regions").alias("turn", "region")
    place = ["family", "turn", "region"]
    # A region with more vectors than a group is dealt into blocks that meet in
    # pairs; there is at most one such region to every ``GROUP`` rows.
    large = placed.select("family", regions).groupBy(*place).agg(F.ceil(F.count(F.lit(1)) * 2 / GROUP).cast("int").alias("blocks")).filter("blocks > 2")
    met = placed.select("*", regions).join(F.broadcast(large), place, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    met = met.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    met = met.select(F.concat_ws("/", "turn", "region", "low", "high", "family").alias("meeting"), "id", "copies", "v", "regions", "turn", "low", "high", "block")
    met = met.repartition("meeting").sortWithinPartitions("meeting")
    found = materialize(met.mapInArrow(_compare(cosine), "a long, b long, links long"), new_run_dir(spark, "vector-links"))
    roots = components(found.select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    classes = distinct.select("key", "id", "copies").join(roots, F.col("id") == F.col("node"), "left").join(counts, F.col("id") == F.col("a"), "left")
    classes = materialize(classes.select("key", "copies", "links", F.coalesce("root", "id").alias("root")), new_run_dir(spark, "vector-classes"))
    out = rows.select("vec_id", "key").join(classes, "key", "left")
    component = F.coalesce("root", "vec_id")
    return out.select("vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and classes of near duplicates among all embeddings."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))

"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import materialize, new_run_dir

HUBS = 1000  # a node with more than one in so many edges is a hub
MIN_HUB = 100
SALTS = 64  # groups that the edges of a hub are dealt into
CHUNK = 1 << 18  # edges that a task joins at a time


def _with_least(rows: DataFrame, hubs: list) -> DataFrame:
    """``rows`` with ``m``, the least ``b`` of their ``a``.  The edges of a hub are
    dealt into several groups, each with its own copy of the hub's least."""
    least = rows.groupBy("a").agg(F.min("b").alias("m"))
    if not hubs:
        return rows.join(least, "a")
    is_hub, none = F.col("a").isin(hubs), F.lit(0).cast("long")
    salts = F.when(is_hub, F.sequence(none, F.lit(SALTS - 1).cast("long"))).otherwise(F.array(none))
    rows = rows.withColumn("salt", F.when(is_hub, F.pmod(F.xxhash64("b"), F.lit(SALTS))).otherwise(none))
    return rows.join(least.withColumn("salt", F.explode(salts)), ["a", "salt"]).drop("salt")


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node of these edges to the smallest node that they connect
    it to, without those from a node to itself."""
    nodes, number = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = number[:len(a)], number[len(a):]
    root = np.arange(len(nodes))
    while (root[x] != root[y]).any():
        one, other = root[x], root[y]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root != root[root]).any():
            root = root[root]
    child = np.flatnonzero(root != np.arange(len(root)))
    return nodes[child], nodes[root[child]]


def _joined_in_tasks(edges: DataFrame) -> DataFrame:
    """Fewer and shorter links that connect the same nodes: every task replaces
    its edges, a bounded number at a time, by links to their smallest nodes."""

    def run(batches):
        held, rows = [], 0

        def close():
            table = pa.Table.from_batches(held)
            found = _spanning(*(table.column(c).to_numpy() for c in "ab"))
            return pa.RecordBatch.from_arrays([pa.array(f, table.schema.field(0).type) for f in found], ["a", "b"])

        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= CHUNK:
                yield close()
                held, rows = [], 0
        if rows:
            yield close()

    return edges.mapInArrow(run, edges.schema)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every
    node with an edge in ``a``, ``b`` (in any order, repeats allowed).

    Tasks first join what their own edges connect.  Then two steps alternate
    until every node links to its root alone: each node links its larger
    neighbours, then its smaller ones, to the smallest node around it.  The
    number of rounds grows with the logarithm of a component's size."""
    spark = edges.sparkSession

    def stored(found: DataFrame) -> DataFrame:
        return materialize(_joined_in_tasks(found.filter("a > b").distinct()), new_run_dir(spark, "edges"))

    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        # Links lead to smaller nodes, so most edges of a hub end in it.  At most
        # ``HUBS`` nodes can have so large a share of all links.
        most = max(MIN_HUB, links.count() // HUBS)
        ends = F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))
        nodes = links.select(F.inline(ends)).groupBy("node").agg(F.sum("up").alias("up"), F.sum(1 - F.col("up")).alias("down"))
        unfinished = (F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))
        state = nodes.agg(F.max(unfinished).alias("unfinished"), F.collect_list(F.when(F.col("down") > most, F.col("node"))).alias("hubs")).first()
        if not state["unfinished"]:
            break
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_least(around, state["hubs"]).filter("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(smaller.unionByName(lowest.select("a", F.col("m").alias("b"))))
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

"""Clustering of embeddings around centroids, exact in whole numbers.

Lloyd's algorithm with the equal-average equal-variance search: centroids are
sorted by the mean of their components.  The search for a vector's nearest one
starts at the vector's own mean and goes outward on both sides.  It ends where
the difference of the means alone exceeds the best distance, and passes over
centroids whose deviation differs too much.  What is left is compared exactly."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bibmatch.sources.storage import materialize, new_run_dir
from bibmatch.sources.tables import read_table

LARGEST = 1 << 27  # components up to here have squared distances that fit 64 bits, for up to 64 components


def scaled_vectors(vectors: DataFrame, dimensions: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``x``, the components times ``scale`` rounded down, of all
    vectors with ``dimensions`` components, none null or non-finite."""
    v = F.col(vector_col).cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.coalesce((F.size(v) == dimensions) & ~F.exists(v, bad), F.lit(False))
    return vectors.filter(usable).select(F.col(id_col).alias("vec_id"), F.transform(v, lambda x: F.floor(x * scale)).alias("x"))


class NearestCentroid:
    """Searches the nearest of ``centroids`` (whole numbers, one per row)."""

    def __init__(self, centroids: np.ndarray):
        self.order = np.argsort(centroids.sum(axis=1), kind="stable")
        self.centroids = centroids[self.order]
        self.sums = self.centroids.sum(axis=1)
        self.deviations = self._deviation(self.centroids, self.sums)

    @staticmethod
    def _deviation(x: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return np.sqrt(((x - sums[:, None] / x.shape[1]) ** 2).sum(axis=1))

    def __call__(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, the smaller of equals,
        and the squared distance to it."""
        n, last = len(x), len(self.sums)
        sums = x.sum(axis=1)
        deviations = self._deviation(x, sums)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        best, found = np.full(n, np.iinfo(np.int64).max), np.full(n, last)
        open_ = np.arange(n)
        for _ in range(last):
            # The closer by mean of the next centroids on either side.
            up, down = above[open_], below[open_]
            far_up = np.where(up < last, np.abs(self.sums[np.minimum(up, last - 1)] - sums[open_]), np.inf)
            far_down = np.where(down >= 0, np.abs(self.sums[np.maximum(down, 0)] - sums[open_]), np.inf)
            rising = far_up < far_down
            at = np.where(rising, up, down)
            above[open_] += rising
            below[open_] -= ~rising
            # A little slack, as the bounds are rounded and equals must meet.
            limit = best[open_] * (1 + 1e-9) + 1e-3
            by_mean = np.minimum(far_up, far_down) ** 2 / x.shape[1]
            near = by_mean <= limit
            open_, at, by_mean, limit = open_[near], at[near], by_mean[near], limit[near]
            if not len(open_):
                break
            near = by_mean + (deviations[open_] - self.deviations[at]) ** 2 <= limit
            rows, at = open_[near], at[near]
            distance = ((x[rows] - self.centroids[at]) ** 2).sum(axis=1)
            number = self.order[at]
            closer = (distance < best[rows]) | ((distance == best[rows]) & (number < found[rows]))
            best[rows[closer]], found[rows[closer]] = distance[closer], number[closer]
        return found, best


def _assign(shared):
    """A function from an Arrow batch to (vectors, clusters, distances)."""
    search = NearestCentroid(shared.value)

    def run(batch):
        x = np.asarray(batch.column("x").flatten()).reshape(batch.num_rows, -1)
        if np.abs(x).max() > LARGEST:
            raise ValueError(f"a scaled component exceeds {LARGEST}: squared distances would not fit 64 bits")
        return x, *search(x)

    return run


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """One round: assign all vectors and average those of each centroid.  Each
    task sends one sum per centroid and component."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)
    k, dimensions = centroids.shape

    def sums(batches):
        assign, total = _assign(shared), np.zeros((k, dimensions + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                x, cluster, _ = assign(batch)
                np.add.at(total[:, -1], cluster, 1)
                for c in np.unique(cluster):
                    total[c, :-1] += x[cluster == c].sum(axis=0)
        cluster, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(total[cluster, place])], ["cluster", "place", "total"])

    rows = vectors.select("x").mapInArrow(sums, "cluster long, place long, total long")
    totals = np.zeros((k, dimensions + 1), object)
    for row in rows.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        totals[row["cluster"], row["place"]] = int(row["total"])
    moved = centroids.copy()
    for c in np.flatnonzero(totals[:, -1]):
        moved[c] = [total // totals[c, -1] for total in totals[c, :-1]]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = 64, scale: int = 1024,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of every usable vector,
    and the final centroids.

    The first centroids are the ``k`` vectors with the smallest digests of seed
    and id.  Vectors with another number of components or with null or
    non-finite ones are left out; repeated rows count each; with fewer than
    ``k`` usable vectors there are fewer clusters, without any no rows."""
    spark = vectors.sparkSession
    rows = materialize(scaled_vectors(vectors, dimensions, scale, id_col, vector_col), new_run_dir(spark, "scaled-vectors"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(digest, "x").limit(k).select("x").collect()
    centroids = np.array([r["x"] for r in first], np.int64).reshape(-1, dimensions)
    if not len(centroids):
        return rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = _moved(rows, centroids)
    shared = spark.sparkContext.broadcast(centroids)

    def nearest(batches):
        assign = _assign(shared)
        for batch in batches:
            if batch.num_rows:
                _, cluster, distance = assign(batch)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = dict(rows.dtypes)["vec_id"]
    return rows.mapInArrow(nearest, f"vec_id {kind}, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding with the inertia of its cluster and of
    all, and a digest of its centroid, to compare runs."""
    found, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    found = materialize(found, new_run_dir(spark, "vector-clusters"))
    digests = [(c, hashlib.sha256(",".join(map(str, x.tolist())).encode()).hexdigest()) for c, x in enumerate(centroids)]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # one row per cluster
    of_cluster = inertia.join(named, "cluster").withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))
    return found.join(F.broadcast(of_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

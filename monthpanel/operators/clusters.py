"""Clusters of similar embeddings by distributed k-means.

Every pass assigns the vectors to their nearest centre in Arrow batches and adds
them up per cluster inside each task, so only k partial sums a task are
shuffled, whatever the number of vectors.  Distances are computed row by row in
a fixed order of summation: equal vectors always get equal distances and so the
same cluster, in whatever batch they lie.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLE = 2000
ROWS_AT_ONCE = 128


def vectors_of(column: pa.Array) -> np.ndarray:
    """A list column without nulls as an (n, d) array of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def centre_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Euclidean distance of every vector to every centre."""
    out = np.empty((len(x), len(centres)))
    for i in range(0, len(x), ROWS_AT_ONCE):
        apart = x[i:i + ROWS_AT_ONCE, None, :] - centres[None, :, :]
        out[i:i + ROWS_AT_ONCE] = np.sqrt((apart * apart).sum(axis=2))
    return out


def first_centres(vectors: DataFrame, vec_col: str, k: int, seed: int) -> np.ndarray:
    """Up to ``k`` centres spread over about ``SAMPLE`` distinct vectors, fitted to these.

    The sample is drawn by a hash of the vector, so it holds each distinct
    vector with the same chance, however often it occurs, and all of them where
    there are no more than ``SAMPLE``.
    """
    h = F.xxhash64(vec_col)
    distinct = vectors.agg(F.approx_count_distinct(h)).first()[0]
    share = F.pmod(h, F.lit(max(1, distinct // SAMPLE))) == 0
    rows = vectors.where(share).select(vec_col).dropDuplicates([vec_col]).orderBy(F.xxhash64(vec_col)).toArrow()
    if not rows.num_rows:
        return np.empty((0, 0))
    x = vectors_of(rows.column(0).combine_chunks())
    rng = np.random.default_rng(seed)
    centres = x[rng.integers(len(x))][None, :]
    while len(centres) < k:
        far = centre_distances(x, centres).min(axis=1) ** 2
        if not far.any():
            break
        centres = np.concatenate([centres, x[rng.choice(len(x), p=far / far.sum())][None, :]])
    for _ in range(20):
        nearest = centre_distances(x, centres).argmin(axis=1)
        centres = np.stack([x[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
    return centres


def assign_pass(vectors: DataFrame, vec_col: str, before: np.ndarray, centres: np.ndarray) -> list:
    """Per used centre: vectors, how many had another one ``before``, their sum, and the vector farthest away."""
    sent = vectors.sparkSession.sparkContext.broadcast((before, centres))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        old, new = sent.value
        count, moved, sums = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64), np.zeros(new.shape)
        reach, far = np.full(len(new), -1.0), np.zeros(new.shape)
        for batch in batches:
            x = vectors_of(batch.column(0))
            distances = centre_distances(x, new)
            nearest = distances.argmin(axis=1)
            other = centre_distances(x, old).argmin(axis=1) != nearest
            for c in np.unique(nearest):
                mine = np.flatnonzero(nearest == c)
                count[c] += len(mine)
                moved[c] += np.count_nonzero(other[mine])
                sums[c] += x[mine].sum(axis=0)
                last = mine[distances[mine, c].argmax()]
                if distances[last, c] > reach[c]:
                    reach[c], far[c] = distances[last, c], x[last]
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(count[used]), pa.array(moved[used]), pa.array(list(sums[used]), pa.list_(pa.float64())),
             pa.array(reach[used]), pa.array(list(far[used]), pa.list_(pa.float64()))],
            names=["cluster", "n", "moved", "total", "reach", "far"])

    parts = vectors.select(vec_col).mapInArrow(
        run, "cluster long, n long, moved long, total array<double>, reach double, far array<double>")
    rows = (parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.sum("moved").alias("moved"),
                                         vector_to_array(Summarizer.sum(array_to_vector("total"))).alias("total"),
                                         F.max("reach").alias("reach"), F.max_by("far", "reach").alias("far")).collect())
    sent.unpersist()
    return rows


def fit_clusters(vectors: DataFrame, vec_col: str, k: int, seed: int = 53,
                 unsettled: float = 0.001) -> tuple[np.ndarray, np.ndarray]:
    """The centres that decide the clusters, and the mean vector of each cluster.

    Passes go on until at most a share of ``unsettled`` of the vectors is nearer
    to another cluster's mean than to its own.  A centre that no vector is
    nearest to moves to the vector farthest from its own centre; so all ``k``
    clusters are used unless there are fewer distinct vectors.
    """
    before = centres = first_centres(vectors, vec_col, k, seed)
    settled = False
    while len(centres):
        rows = assign_pass(vectors, vec_col, before, centres)
        if settled and sum(r["moved"] for r in rows) <= unsettled * sum(r["n"] for r in rows):
            break
        means = centres.copy()
        for r in rows:
            means[r["cluster"]] = np.array(r["total"]) / r["n"]
        empty = sorted(set(range(len(centres))) - {r["cluster"] for r in rows})
        farthest = max(rows, key=lambda r: (r["reach"], r["cluster"]))
        settled = not empty
        if empty and farthest["reach"] > 0:
            means[empty[0]] = farthest["far"]
        elif empty:
            means = np.delete(means, empty, axis=0)
        before, centres = (centres if settled else means), means
    return before, centres


def cluster_vectors(df: DataFrame, vec_col: str = "embedding", k: int = 13) -> DataFrame:
    """Group the rows with a vector into ``k`` clusters, fewer only if there are fewer distinct vectors.

    Adds ``cluster`` (0 to k - 1, without gaps) and ``distances``, those to the
    mean vector of every cluster in order of their numbers.  Rows without a
    vector are left out, repeated rows count each time, and an empty table gives
    an empty result.
    """
    rows = df.where(F.col(vec_col).isNotNull())
    deciding, means = fit_clusters(rows, vec_col, k)
    sent = df.sparkSession.sparkContext.broadcast((deciding, means))
    at = df.columns.index(vec_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deciding, means = sent.value
        for batch in batches:
            if batch.num_rows:
                x = vectors_of(batch.column(at))
                nearest = pa.array(centre_distances(x, deciding).argmin(axis=1), pa.int32())
                distances = pa.array(list(centre_distances(x, means)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, nearest, distances],
                                                 names=[*batch.schema.names, "cluster", "distances"])

    schema = T.StructType([*df.schema.fields, T.StructField("cluster", T.IntegerType()),
                           T.StructField("distances", T.ArrayType(T.DoubleType()))])
    return rows.mapInArrow(run, schema)


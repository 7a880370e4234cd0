"""K-means clusters of embeddings against NumPy."""

import numpy as np
import pytest

from monthpanel.operators.clusters import cluster_vectors
from monthpanel.plans.vector_jobs import dialog_clusters, labelled_dialog_clusters


def check(vectors, clusters, k, distances=None):
    """Each clause of what a grouping promises; returns the centres."""
    x = np.array(vectors, np.float64)
    clusters = np.array(clusters)
    assert sorted(set(clusters.tolist())) == list(range(min(k, len(np.unique(x, axis=0)))))
    centres = np.stack([x[clusters == c].mean(axis=0) for c in range(clusters.max() + 1)])
    d = np.linalg.norm(x[:, None] - centres[None], axis=2)
    own = d[np.arange(len(x)), clusters]
    assert np.mean(own <= d.min(axis=1) * (1 + 1e-6)) >= 0.99
    if distances is not None:
        assert np.allclose(distances, own, atol=1e-9)
    by_vector = {}
    for v, c in zip(map(tuple, x.tolist()), clusters.tolist()):
        assert by_vector.setdefault(v, c) == c
    return d


def test_dialog_clusters(spark, sf001):
    source = spark.read.parquet(f"{sf001}/dialogs.parquet").where("embedding is not null")
    rows = dialog_clusters(spark, sf001).collect()
    assert len(rows) == source.count()
    check([r.embedding for r in rows], [r.cluster for r in rows], 13, [r.distance for r in rows])


def test_labelled_dialogs_keep_the_clusters_of_all(spark, sf001):
    everything = dialog_clusters(spark, sf001).collect()
    d = check([r.embedding for r in everything], [r.cluster for r in everything], 13)
    known = {}  # two dialogs of a client can have the same time
    for r, row in zip(everything, d):
        known.setdefault((r.client_id, r.event_time, r.cluster), []).append(row)
    labelled = labelled_dialog_clusters(spark, sf001).collect()
    assert 0 < len(labelled) < len(everything)
    for r in labelled:
        assert any(np.allclose(r.dialog_distances, row, atol=1e-9) for row in known[r.client_id, r.event_time, r.dialog_cluster])


@pytest.mark.parametrize("distinct, k", [(1, 4), (3, 4), (4, 4), (40, 4)])
def test_few_distinct_vectors_and_a_hot_one(spark, distinct, k):
    rng = np.random.default_rng(distinct)
    base = rng.normal(size=(distinct, 6)).astype(np.float32).tolist()
    rows = [(i, base[0] if i % 3 == 0 else base[i % distinct]) for i in range(240)] + [(900, None)]
    df = spark.createDataFrame(rows, "id int, embedding array<float>").repartition(5)
    found = cluster_vectors(df, k=k).collect()
    assert len(found) == 240
    check([r.embedding for r in found], [r.cluster for r in found], k)


def test_empty_table(spark):
    assert cluster_vectors(spark.createDataFrame([], "id int, embedding array<float>")).count() == 0

"""Encoder determinism, prototype construction and similarity against NumPy."""

import numpy as np
import pytest

from monthpanel.operators import text
from monthpanel.plans import text_jobs


def test_hashing_encoder_is_deterministic_and_normalised():
    enc = text.HashingEncoder(64)
    # The utterance below is made up for the test.
    a = enc.encode(["The card was declined", "", None])
    b = text.HashingEncoder(64).encode(["The card was declined", "", None])
    assert np.array_equal(a, b)
    assert np.linalg.norm(a[0]) == pytest.approx(1.0) and not a[1].any()


def test_topic_prototypes(spark, sf001):
    protos = {r["prototype"]: np.array(r["vector"]) for r in text_jobs.topic_prototypes(spark, sf001).collect()}
    topics = {p.split("_", 1)[1] for p in protos if p.startswith("pos_")}
    assert len(protos) == 4 * len(topics) + 2 == 54
    t = sorted(topics)[0]
    assert protos[f"posneg_mean_{t}"] == pytest.approx((protos[f"pos_{t}"] + protos[f"neg_{t}"]) / 2)
    pos = np.mean([protos[f"pos_{x}"] for x in topics], axis=0)
    assert protos["positive"] == pytest.approx(pos)


def test_prototype_similarity_matches_numpy(spark, sf001):
    protos = {r["prototype"]: np.array(r["vector"]) for r in text_jobs.topic_prototypes(spark, sf001).collect()}
    sims = text_jobs.prototype_similarity(spark, sf001).where("prototype = 'pos_cash'").collect()
    dialogs = spark.read.parquet(f"{sf001}/dialogs.parquet").where("embedding is not null").collect()
    assert len(sims) == len(dialogs)
    p = protos["pos_cash"]
    expected = sorted(float(np.dot(d["embedding"], p) / (np.linalg.norm(d["embedding"]) * np.linalg.norm(p)))
                      for d in dialogs)
    assert sorted(r["cos_sim"] for r in sims) == pytest.approx(expected, abs=1e-9)


def test_topic_features_width(spark, sf0001):
    out = text_jobs.topic_features(spark, sf0001)
    assert len(out.columns) == 2 + 54 * 5 * 2
    assert out.select("client_id", "report_next_end").distinct().count() == out.count()


def test_extreme_matches_against_numpy(spark, sf001):
    out = text_jobs.extreme_matches(spark, sf001).collect()
    examples = spark.read.parquet(f"{sf001}/topic_examples.parquet").collect()
    enc = text.HashingEncoder()
    names = [f"{r['polarity']}_{r['topic']}" for r in examples]
    probes = enc.encode([r["text"] for r in examples])
    probes = probes / np.linalg.norm(probes, axis=1, keepdims=True)
    dialogs = spark.read.parquet(f"{sf001}/dialogs.parquet").where("embedding is not null").collect()
    assert len(out) == len(dialogs)
    best_overall = max(r["best_score"] for r in out)
    by_key = {}
    for d in dialogs:
        v = np.array(d["embedding"], dtype=np.float64)
        s = probes @ (v / np.linalg.norm(v))
        by_key.setdefault((d["client_id"], d["event_time"]), []).append((s.min(), s.max(), names[int(s.argmin())]))
    for r in out:
        cands = by_key[(r["client_id"], r["event_time"])]
        assert any(abs(r["worst_score"] - lo) < 1e-9 and abs(r["best_score"] - hi) < 1e-9 and r["worst_probe"] == nm
                   for lo, hi, nm in cands)
        assert r["is_best_pair"] == (r["best_score"] == best_overall)

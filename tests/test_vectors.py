"""Hand cases and brute-force NumPy checks of trajectory, PCA and point-in-time centroids."""

import datetime as dt
import os
from itertools import combinations

import numpy as np
import pytest

from compare import duck
from monthpanel.operators import vectors as vec
from monthpanel.plans import vector_jobs
from monthpanel.sources.schemas import DIALOGS


def _dialogs(spark, rows):
    return spark.createDataFrame(rows, DIALOGS)


def test_trajectory_example(spark):
    t = dt.datetime(2022, 5, 3)
    rows = [("a", t + dt.timedelta(hours=i), [float(x) for x in v]) for i, v in enumerate([[0, 0], [3, 4], [6, 8]])]
    rows.append(("a", t, [0.0, 0.0]))  # exact repeat of the first row: counted once
    rows.append(("b", t, [1.0, 2.0]))
    out = {(r["client_id"], r["time_window"]): r for r in
           vec.trajectory_features(_dialogs(spark, rows)).where("report_next_end = date'2022-06-30'").collect()}
    a = out[("a", "month")]
    assert a["n_vectors"] == 3 and a["mean_embedding"] == [3.0, 4.0] and a["sum_embedding"] == 21
    assert a["embedding_variance"] == pytest.approx(25 / 3)
    assert (a["min_distance"], a["max_distance"], a["mean_step"], a["path_length"]) == (5, 10, 5, 10)
    b = out[("b", "expanding")]
    assert b["embedding_variance"] == 0 and b["embedding_entropy"] == 0
    assert (b["min_distance"], b["max_distance"], b["mean_step"], b["path_length"]) == (0, 0, None, 0)


def _brute_trajectory(vs):
    x = np.array(vs, dtype=np.float64)
    var = x.var(axis=0)
    ent = -sum(v * np.log(v) for v in var if v > 0)
    d = [np.linalg.norm(x[i] - x[j]) for i, j in combinations(range(len(x)), 2)]
    steps = [np.linalg.norm(x[i + 1] - x[i]) for i in range(len(x) - 1)]
    return (len(x), x.sum(), var.mean(), ent, min(d) if d else 0.0, max(d) if d else 0.0,
            np.mean(steps) if steps else None, sum(steps))


def _client_vectors(con, where):
    rows = con.sql(f"""select distinct client_id, event_time, embedding from dialogs
                       where embedding is not null and {where}""").fetchall()
    by = {}
    for c, t, e in sorted(rows, key=lambda r: (r[0], r[1], list(r[2]))):
        by.setdefault(c, []).append(e)
    return by


def test_trajectory_matches_brute_force(spark, data_root):
    tables = os.path.join(data_root, "odd")
    got = vector_jobs.trajectory_features(spark, tables).where("report_next_end = date'2022-10-31'").collect()
    con = duck(tables)
    windows = {"month": "event_time >= '2022-09-01' and event_time < '2022-10-01'",
               "expanding": "event_time >= '2022-01-01' and event_time < '2022-10-01'"}
    expected = {w: _client_vectors(con, cond) for w, cond in windows.items()}
    assert len(got) == sum(len(v) for v in expected.values())
    for r in got:
        want = _brute_trajectory(expected[r["time_window"]][r["client_id"]])
        have = (r["n_vectors"], r["sum_embedding"], r["embedding_variance"], r["embedding_entropy"],
                r["min_distance"], r["max_distance"], r["mean_step"], r["path_length"])
        for h, w in zip(have, want):
            assert (h is None and w is None) or h == pytest.approx(w, rel=1e-6, abs=1e-6)


def test_pairwise_tiles_match_with_small_blocks(spark, data_root):
    tables = os.path.join(data_root, "odd")
    dialogs = vector_jobs._dialogs(spark, tables)
    a = {(r[0], r[1], r[2]): (r[3], r[4]) for r in vec.trajectory_features(dialogs, block=2)
         .select("client_id", "report_next_end", "time_window", "min_distance", "max_distance").collect()}
    b = {(r[0], r[1], r[2]): (r[3], r[4]) for r in vec.trajectory_features(dialogs, block=128)
         .select("client_id", "report_next_end", "time_window", "min_distance", "max_distance").collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-9, abs=1e-9)


def test_pca_example_and_law(spark):
    t = dt.datetime(2022, 5, 3)
    rows = [("a", t + dt.timedelta(hours=i), [float(x) for x in v]) for i, v in enumerate([[0, 0], [3, 4], [6, 8]])]
    r = vec.group_pca(_dialogs(spark, rows)).first()
    assert r["n_vectors"] == 3
    assert r["scores"] == pytest.approx([-5.0, 0.0], abs=1e-9)


def _svd_scores(x, first):
    """The first row's coordinates on the axes of a plain SVD, each axis with its largest entry positive."""
    mean = x.mean(axis=0)
    _, s, vt = np.linalg.svd(x - mean, full_matrices=False)
    scores = [0.0 if size <= 1e-12 * s.max() else (axis if axis[np.argmax(np.abs(axis))] > 0 else -axis) @ (first - mean)
              for size, axis in zip(s, vt)]
    return scores[:min(x.shape)]


@pytest.mark.parametrize("n, d", [(1, 4), (3, 6), (6, 6), (7, 6), (200, 6)])
def test_factors_of_parts_merge_to_the_whole(n, d):
    x = np.random.default_rng(n).normal(size=(n, d)) + 50
    parts = [vec._factor(part) for part in np.array_split(x, 3) if len(part)]
    merged = parts[0]
    for part in parts[1:]:
        merged = np.linalg.qr(np.concatenate([merged, part]), mode="r")
    assert vec.pca_scores(merged, n, x[0]) == pytest.approx(_svd_scores(x, x[0]), abs=1e-9)


def test_pca_law_on_real_dialogs(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    out = vector_jobs.group_pca(spark, tables).collect()
    con = duck(tables)
    for r in out:
        m = r["report_next_end"]
        start = dt.date(m.year, m.month, 1) - dt.timedelta(days=1)
        lo = dt.date(start.year, start.month, 1)
        vs = _client_vectors(con, f"client_id = '{r['client_id']}' and event_time >= '{lo}' and event_time < '{start + dt.timedelta(days=1)}'")
        x = np.array(vs[r["client_id"]], dtype=np.float64)
        assert r["n_vectors"] == len(x) and len(r["scores"]) == min(len(x), x.shape[1])
        assert sum(s * s for s in r["scores"]) == pytest.approx(float(((x[0] - x.mean(0)) ** 2).sum()), rel=1e-6, abs=1e-9)


def test_point_in_time_uses_only_earlier_months(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = vector_jobs.dialog_centroid_features_point_in_time(spark, tables).collect()
    rows = vector_jobs._dialog_label_rows(spark, tables).select(
        "report_next_end", "embedding", "target_1").collect()
    for r in got[:25]:
        prev = [np.array(x["embedding"], dtype=np.float64) for x in rows
                if x["report_next_end"] < r["report_next_end"] and x["target_1"] == 0]
        me = [np.array(x["embedding"], dtype=np.float64) for x in rows if x["report_next_end"] == r["report_next_end"]]
        if not prev:
            assert r["cos_sim_target_1_bad"] is None
            continue
        c = np.mean(prev, axis=0)
        cands = [float(v @ c / (np.linalg.norm(v) * np.linalg.norm(c))) for v in me]
        assert min(abs(r["cos_sim_target_1_bad"] - x) for x in cands) < 1e-9


def test_pca_matches_numpy_on_large_and_small_groups(spark):
    rng = np.random.default_rng(7)
    t = dt.datetime(2022, 3, 1)
    big = rng.normal(size=(60, 3)) * [3.0, 1.0, 0.2]
    rows = [("big", t + dt.timedelta(minutes=i), [float(v) for v in x]) for i, x in enumerate(big)]
    rows += [("small", t, [1.0, 2.0, 3.0]), ("small", t + dt.timedelta(hours=1), [2.0, 2.0, 5.0])]
    got = {r["client_id"]: r for r in vec.group_pca(_dialogs(spark, rows).repartition(7)).collect()}
    assert got["big"]["n_vectors"] == 60
    want = _svd_scores(big, big[0])
    assert got["big"]["scores"] == pytest.approx(list(want), abs=1e-8)
    small = np.array([[1.0, 2.0, 3.0], [2.0, 2.0, 5.0]])
    assert got["small"]["scores"] == pytest.approx(list(_svd_scores(small, small[0])), abs=1e-9)


def test_dialog_centroid_block_scores_unlabelled_months_without_look_ahead(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    dialogs = vector_jobs._dialogs(spark, tables)
    from monthpanel.plans.common import clean_all_labels
    block = vec.dialog_centroid_block(dialogs, clean_all_labels(spark, tables)).collect()
    labelled = vector_jobs._dialog_label_rows(spark, tables).select("report_next_end", "embedding", "is_target").collect()
    all_d = vec.with_report_month(dialogs).where("embedding is not null") \
        .select("client_id", "report_next_end", "embedding").collect()
    n_keys = len({(r["client_id"], r["report_next_end"]) for r in all_d})
    assert len(block) == n_keys
    for r in block[:20]:
        prev = [np.array(x["embedding"], dtype=np.float64) for x in labelled
                if x["report_next_end"] < r["report_next_end"] and x["is_target"] == 0]
        mine = [np.array(x["embedding"], dtype=np.float64) for x in all_d
                if x["client_id"] == r["client_id"] and x["report_next_end"] == r["report_next_end"]]
        if not prev:
            assert r["dlg_centroid_cos_sim_is_target_bad"] is None
            continue
        c = np.mean(prev, axis=0)
        want = np.mean([v @ c / (np.linalg.norm(v) * np.linalg.norm(c)) for v in mine])
        assert r["dlg_centroid_cos_sim_is_target_bad"] == pytest.approx(want, abs=1e-9)

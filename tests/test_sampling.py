"""Exact sizes, determinism under repartitioning, and disjoint splits of the sampling jobs."""

import os

from pyspark.sql import functions as F

from compare import duck
from monthpanel.operators import sampling
from monthpanel.plans import sampling_jobs


def _keys(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_sample_exact_is_exact_and_stable(spark):
    rows = [(f"c{i % 37}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "client_id string, k int")
    a = sampling.sample_exact(df, 120, 7, ["client_id", "k"])
    b = sampling.sample_exact(df.repartition(13).orderBy(F.rand(3)), 120, 7, ["client_id", "k"])
    assert a.count() == 120
    assert _keys(a, ["client_id", "k"]) == _keys(b, ["client_id", "k"])
    assert sampling.sample_exact(df, 10_000, 7, ["client_id", "k"]).count() == 500


def test_hash_rank_is_a_permutation_per_group(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(300)], "g int, k int")
    ranks = sampling.hash_rank(df, ["k"], 1, by=["g"], digits=1)
    got = ranks.groupBy("g").agg(F.sort_array(F.collect_list("_rank")).alias("r")).collect()
    for r in got:
        assert r["r"] == list(range(100))


def test_balanced_sample_counts(spark, sf001):
    out = sampling_jobs.balanced_sample(spark, sf001)
    pos = out.where("target_1 = 1").count()
    neg = out.where("target_1 = 0").count()
    keys = sampling_jobs._train_keys(spark, sf001)
    assert pos == keys.where("target_1 = 1").count()
    assert neg == min(2 * pos, keys.where("target_1 = 0").count())
    assert out.select("client_id", "mon").distinct().count() == out.count()


def test_hand_case_three_positives_twenty_negatives(spark):
    rows = [(f"c{i}", i, 1 if i < 3 else 0) for i in range(23)]
    df = spark.createDataFrame(rows, "client_id string, mon int, target_1 int")
    a = sampling.balanced_sample(df, "target_1")
    b = sampling.balanced_sample(df.repartition(5), "target_1")
    assert a.where("target_1 = 1").count() == 3 and a.where("target_1 = 0").count() == 6
    assert _keys(a, ["client_id", "mon"]) == _keys(b, ["client_id", "mon"])


def test_undersample_majority(spark, sf001):
    out = sampling_jobs.undersample_majority(spark, sf001)
    keys = sampling_jobs._train_keys(spark, sf001)
    n1, n0 = keys.where("is_target = 1").count(), keys.where("is_target = 0").count()
    minority = 1 if n1 <= n0 else 0
    n_min = min(n1, n0)
    assert out.where(f"is_target = {minority}").count() == n_min
    assert out.where(f"is_target = {1 - minority}").count() == min(int(n_min / 0.5), max(n1, n0))


def test_stratified_split(spark, sf001):
    out = sampling_jobs.stratified_client_split(spark, sf001)
    per_client = out.groupBy("client_id").agg(F.countDistinct("split").alias("n")).where("n > 1")
    assert per_client.count() == 0
    strata = (sampling_jobs._train_keys(spark, sf001).groupBy("client_id")
              .agg(F.max("target_1").alias("s")))
    joined = out.select("client_id", "split").distinct().join(strata, "client_id")
    for s in (0, 1):
        part = joined.where(f"s = {s}")
        size = part.count()
        val, test = part.where("split = 'val'").count(), part.where("split = 'test'").count()
        import math
        assert abs((val + test) - math.ceil(0.1 * size)) <= 1
        assert abs(val - test) <= 1


def test_build_training_sample(spark, sf001):
    out = sampling_jobs.build_training_sample(spark, sf001)
    assert out.select("client_id", "report_next_end").distinct().count() == out.count()
    n_pos = out.where("type = 'any_1_class'").count()
    n_neg = out.where("type = 'random_0_class'").count()
    assert n_neg == 2 * n_pos or n_neg < 2 * n_pos
    hold = sampling_jobs.holdout_keys(spark, sf001)
    hold_clients = hold.select("client_id").distinct()
    cls = out.where("type in ('any_1_class', 'random_0_class')")
    assert cls.join(hold_clients, "client_id").count() == 0
    assert out.where("type in ('val', 'test')").count() == hold.count()
    con = duck(sf001)
    n_test_clients = con.sql("select count(distinct client_id) from test_targets").fetchall()[0][0]
    assert out.where("type = 'submit'").count() == n_test_clients


def test_hard_negative_sample_types_are_disjoint(spark, data_root):
    out = sampling_jobs.hard_negative_sample(spark, os.path.join(data_root, "odd"))
    assert out.select("client_id", "report_next_end").distinct().count() == out.count()
    assert out.where("type = 'random_0_class'").count() <= 30000

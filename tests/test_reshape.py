"""Small helpers: namespacing, packing, ordered de-duplication, median imputation, pivots."""

import pytest

from monthpanel.operators.labels import dedupe_keys
from monthpanel.operators.stats import impute_median


def test_dedupe_keys_keeps_first_by_order(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 1, 3), ("b", 2, 7)], "k string, m int, t int")
    out = sorted(tuple(r) for r in dedupe_keys(df, ["k", "m"], ["t"]).collect())
    assert out == [("a", 1, 3), ("b", 2, 7)]


def test_impute_median_per_group(spark):
    rows = [("x", 1.0), ("x", 3.0), ("x", None), ("y", 10.0), ("y", float("nan")), ("z", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = sorted((r["g"], r["v"]) for r in impute_median(df, ["v"], ["g"]).collect())
    assert got[:3] == [("x", 1.0), ("x", 2.0), ("x", 3.0)]
    assert got[3:5] == [("y", 10.0), ("y", 10.0)] and got[5] == ("z", None)
    overall = sorted(r["v"] for r in impute_median(df, ["v"]).collect())
    assert overall == pytest.approx([1.0, 3.0, 3.0, 3.0, 3.0, 10.0])

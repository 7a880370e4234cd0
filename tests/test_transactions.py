"""Hand-checked cases for normalisation, type profiling, compaction and exact medians."""

import datetime as dt
import random
import statistics

import pytest
from monthpanel.operators.stats import exact_median
from monthpanel.sources.schemas import BANK_TRX


def _trx_rows(spark, rows):
    full = [(c, a, t, 1, 1, cur) + (None,) * 8 for c, a, t, cur in rows]
    return spark.createDataFrame(full, BANK_TRX)


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 20001])
def test_exact_median_matches_python(spark, n):
    rng = random.Random(n)
    values = [float(rng.randint(0, 50)) if i % 3 else rng.random() for i in range(n)]
    rows = [(i % 2, v) for i, v in enumerate(values)] + [(0, None), (1, float("nan"))]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r["median"] for r in exact_median(df, "v", ["g"]).collect()}
    for g in (0, 1):
        part = [v for i, v in enumerate(values) if i % 2 == g]
        if part:
            assert got[g] == pytest.approx(statistics.median(part))
    whole = exact_median(df, "v", []).first()["median"]
    assert whole == pytest.approx(statistics.median(values))

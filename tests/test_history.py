"""Hand-computed cases of the purchase-history features and label flags."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthpanel.operators import history, labels as lab

SCHEMA = "client_id string, mon date, target_1 int, target_2 int, target_3 int, target_4 int"


def _labels(spark, rows):
    return lab.clean_labels(spark.createDataFrame(rows, SCHEMA))


def d(y, m):
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def test_flags_example(spark):
    row = lab.with_flags(_labels(spark, [("a", d(2022, 1), 1, 1, 1, 0)])).first()
    assert (row["is_target"], row["is_target_cnt"], row["is_target_and_123"], row["is_target_and_124"]) == (1, 3, 0, 1)


def test_prior_purchases_stay_within_client(spark):
    rows = [("a", d(2022, m), t, 0, 0, 0) for m, t in ((1, 1), (2, 0), (3, 1))] + \
           [("b", d(2022, m), t, 0, 0, 0) for m, t in ((1, 0), (2, 1))]
    out = history.prior_purchases(_labels(spark, rows)).orderBy("client_id", "mon").collect()
    assert [r["cnt_prebuy_target_1"] for r in out] == [0, 1, 1, 0, 0]


def test_recency_rates_and_trailing_sums(spark):
    rows = [("a", d(2022, 1), 1, 0, 0, 0), ("a", d(2022, 2), 0, 0, 0, 0), ("a", d(2022, 3), 1, 0, 0, 0)]
    out = history.client_history(_labels(spark, rows)).where(F.col("report_next_end") == d(2022, 4)).first()
    assert (out["days_first_buy_target_1"], out["days_last_buy_target_1"]) == (89, 30)
    assert out["mean_target_1_by_per_mon"] == pytest.approx(2 / (89 / 30))
    assert [out[f"sum_target_1_by_{k}_mon"] for k in (1, 2, 3)] == [1, 1, 2]


def test_inactivity_gaps_example(spark):
    rows = [("a", d(2022, m), t, 0, 0, 0) for m, t in ((1, 0), (2, 1), (3, 0), (4, 0))]
    out = history.client_history(_labels(spark, rows)).where(F.col("report_next_end") == d(2022, 5)).first()
    assert (out["inactivity_max_days"], out["inactivity_min_days"]) == (59, 0)
    assert out["inactivity_mean_days"] == pytest.approx(89 / 3)
    assert out["inactivity_median_days"] == 30


def test_population_lag_after_last_label_month(spark):
    rows = [("a", d(2022, 12), 1, 0, 0, 0), ("b", d(2022, 11), 1, 1, 0, 0)]
    labels = _labels(spark, rows)
    lags = history.population_lags(spark, history.population_month_totals(labels))
    jan = lags.where(F.col("report_next_end") == d(2023, 1)).first()
    assert jan["agg_premon_sum_target_1"] == 1 and jan["agg_prepremon_sum_target_2"] == 1


def test_no_look_ahead(spark):
    """Changing labels from R's month on leaves R's features unchanged."""
    base = [("a", d(2022, m), int(m % 3 == 0), 0, int(m % 4 == 0), 0) for m in range(1, 13)]
    changed = [r if r[1] < d(2022, 6) else (r[0], r[1], 1, 1, 1, 1) for r in base]
    pick = F.col("report_next_end") == d(2022, 6)
    a = history.client_history(_labels(spark, base)).where(pick).first().asDict()
    b = history.client_history(_labels(spark, changed)).where(pick).first().asDict()
    assert a == b


def test_spine_starts_at_first_label_month(spark):
    rows = [("late", d(2022, 5), 0, 0, 0, 0), ("early", d(2022, 1), 0, 0, 0, 0)]
    spine = history.client_month_spine(_labels(spark, rows))
    counts = {r["client_id"]: r["count"] for r in spine.groupBy("client_id").count().collect()}
    assert counts == {"early": 12, "late": 8}

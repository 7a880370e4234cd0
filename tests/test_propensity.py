"""Propensity scores: the keys they cover, how they are calibrated, and that they never look ahead."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from compare import duck
from monthpanel.operators import propensity
from monthpanel.plans.propensity_jobs import product_propensity_scores

PRODUCTS = [f"target_{k}" for k in range(1, 5)]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def scored(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, product_propensity_scores(spark, folder).toPandas()


def test_every_key_once(scored):
    folder, scores = scored
    expected = duck(folder).sql("""
        SELECT DISTINCT client_id, mon AS day, 'train' AS type FROM train_targets WHERE client_id NOT IN (SELECT client_id FROM holdout_pairs)
        UNION SELECT client_id, try_cast(trim(report_next_end) AS DATE), split FROM holdout_pairs WHERE try_cast(trim(report_next_end) AS DATE) IS NOT NULL
        UNION SELECT client_id, last_day(max(mon) + INTERVAL 1 DAY), 'submit' FROM test_targets GROUP BY client_id""").fetchall()
    assert sorted(zip(scores.client_id, scores.report_next_end, scores.type)) == sorted(expected)


def test_scores_are_calibrated_and_better_than_the_share(scored):
    folder, scores = scored
    labels = duck(folder).sql("SELECT client_id, mon AS day, " + ", ".join(f"max({c}) AS {c}" for c in PRODUCTS)
                              + " FROM train_targets GROUP BY ALL").df()
    labels["day"] = labels["day"].dt.date
    train = scores[scores.type == "train"].merge(labels, left_on=["client_id", "report_next_end"], right_on=["client_id", "day"])
    assert len(train) == (scores.type == "train").sum()
    for c in PRODUCTS:
        p, y = train[f"score_{c}"].to_numpy(), train[c].to_numpy()
        assert scores[f"score_{c}"].between(0, 1).all()
        if 0 < y.mean() < 1:
            assert abs(p.mean() / y.mean() - 1) < 0.1
            p = np.clip(p, 1e-15, 1 - 1e-15)
            share = y.mean()
            assert -np.mean(np.where(y, np.log(p), np.log(1 - p))) < -(share * np.log(share) + (1 - share) * np.log(1 - share))


def test_features_end_before_the_month(spark):
    keys = spark.createDataFrame([("a", dt.date(2022, 6, 30)), ("b", dt.date(2022, 6, 30))], "client_id string, report_next_end date")
    months = [2022 * 12 + m for m in range(12)]
    activity = spark.createDataFrame([("a", m, float(10 ** i)) for i, m in enumerate(months)], "client_id string, em int, visits double")
    rows, names = propensity.activity_features(keys, activity)
    found = {r.client_id: [round(np.expm1(r[n])) for n in names] for r in rows.collect()}
    assert names == ["visits_last", "visits_quarter", "visits_year"]
    assert found == {"a": [10_000, 11_100, 11_111], "b": [0, 0, 0]}


def test_ranking_quality_needs_both_outcomes(spark):
    rows = [("val", i % 2, 0, 1, 0, i % 2 * 0.5, 0.1, 0.2, 0.3) for i in range(10)] + [("val", None, None, None, None, 0.9, 0.9, 0.9, 0.9)]
    df = spark.createDataFrame(rows, "type string, " + ", ".join(f"{c} int" for c in PRODUCTS) + ", " + ", ".join(f"score_{c} double" for c in PRODUCTS))
    found = {(r.type, r.product): (r.rows, r.buyers, r.auc) for r in propensity.ranking_quality(df).collect()}
    assert found["val", "target_1"] == (10, 5, 1.0)
    assert found["val", "target_2"] == (10, 0, None) and found["val", "target_3"] == (10, 10, None)
    assert found["test", "target_1"] == (0, 0, None)


def test_scores_in_a_session_that_has_observed_rows(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    rows = [("train", float(i % 4), int(i % 4 > 1 or i == 0), i % 2, 0, 1) for i in range(40)]
    df = spark.createDataFrame(rows, "type string, x double, " + ", ".join(f"{c} int" for c in PRODUCTS))
    found = propensity.fit_and_score(df, ["x"]).collect()
    assert sum(r.score_target_1 for r in found) == pytest.approx(21, abs=0.01)
    assert {(r.score_target_3, r.score_target_4) for r in found} == {(0.0, 1.0)}

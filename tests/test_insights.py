"""Small hand cases of the jobs that explain purchases and activity.  All rows are made up for the tests."""

import datetime as dt

import pytest

from monthpanel.operators import demand
from monthpanel.sources.schemas import BANK_TRX, DIALOGS, LABELS

T = dt.datetime


def trx(spark, rows):
    """Rows of (client, amount, time, type, currency)."""
    return spark.createDataFrame([(c, a, t, e, 1, cur, *[None] * 8) for c, a, t, e, cur in rows], BANK_TRX)


def test_cross_sell_needs_a_label_in_the_later_month(spark):
    panel = spark.createDataFrame(
        [("a", dt.date(2022, 1, 31), 1, 0, 0, 0), ("a", dt.date(2022, 2, 28), 0, 1, 0, 0),
         ("b", dt.date(2022, 1, 31), 1, 0, 0, 0), ("b", dt.date(2022, 4, 30), 0, 0, 0, 0),
         ("c", dt.date(2022, 1, 31), 0, 0, 0, 0), ("c", dt.date(2022, 2, 28), 0, 0, 0, 0)], LABELS)
    rows = {(r.bought, r.next_bought, r.months_later): r for r in demand.cross_sell_rates(panel).collect()}
    one = rows["target_1", "target_2", 1]
    assert (one.cases, one.followed, one.rate, one.base_rate, one.lift) == (1, 1, 1.0, 0.5, 2.0)
    assert rows["target_1", "target_3", 1].lift is None
    assert {k[2] for k in rows} == {1, 3}


def test_equal_topics_and_empty_vectors_take_the_first_name(spark):
    examples = spark.createDataFrame([("loan", "positive", "x"), ("card", "positive", "y"), ("app", "positive", "z"),
                                      ("none", "positive", "?")], "topic string, polarity string, text string")
    vectors = spark.createDataFrame([("x", [1.0, 0.0]), ("y", [1.0, 0.0]), ("z", [0.0, 1.0])],
                                    "text string, embedding array<float>")
    dialogs = spark.createDataFrame([("a", T(2022, 1, 1), [2.0, 0.1]), ("b", T(2022, 1, 1), [0.0, 0.0]),
                                     ("c", T(2022, 1, 1), None)], DIALOGS)
    found = demand.closest_topic(dialogs, demand.topic_vectors(examples, vectors)).collect()
    assert {r.client_id: r.topic for r in found} == {"a": "card", "b": "app"}

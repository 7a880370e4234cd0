"""The assembled feature table: its rows, its values against other engines, and how the blocks are joined."""

import datetime as dt

import duckdb
import numpy as np
import pytest

from compare import duck
from monthpanel.plans import assembly_jobs, history_jobs, vector_jobs


def lookup_encoder(path):
    """A factory of encoders that know the vectors of a table's texts, as a stand-in for the model that made them."""
    class LookupEncoder:
        def __init__(self):
            self.known = dict(duckdb.sql(f"SELECT text, embedding FROM read_parquet('{path}')").fetchall())

        def encode(self, texts):
            return np.array([self.known[t] for t in texts], np.float64)

    return lambda: LookupEncoder()


@pytest.fixture(scope="module")
def table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    out = assembly_jobs.feature_table_assembly(spark, folder, lookup_encoder(f"{folder}/text_vectors.parquet"))
    return folder, {(r.client_id, r.report_next_end, r.type): r.asDict() for r in out.collect()}, out.count()


def first_day_before(day):
    return (day.replace(day=1) - dt.timedelta(days=1)).replace(day=1)


def test_one_row_per_sampled_key(table):
    folder, rows, count = table
    assert len(rows) == count > 0
    assert {"submit", "any_1_class", "random_0_class"} <= {t for *_, t in rows}
    submit = duck(folder).sql("SELECT count(DISTINCT client_id) FROM test_targets").fetchall()[0][0]
    assert sum(t == "submit" for *_, t in rows) == submit


def test_transactions_of_the_month_before(table):
    folder, rows, _ = table
    sums = dict(((c, m), (n, s)) for c, m, n, s in duck(folder).sql("""
        SELECT client_id, date_trunc('month', event_time)::DATE, count(*), sum(amount * CASE currency WHEN 11 THEN 1 WHEN 1 THEN 70 WHEN 14 THEN 70
          ELSE 20 END * cumulative_inflation)
        FROM bank_trx JOIN price_index ON year(event_time) = year AND month(event_time) = month
        WHERE amount IS NOT NULL AND NOT isnan(amount) GROUP BY ALL""").fetchall())
    seen = 0
    for (client, day, _), row in rows.items():
        n, total = sums.get((client, first_day_before(day)), (None, None))
        assert row["trx_cnt_amount"] == n
        if n:
            seen += 1
            assert row["trx_sum_amount"] == pytest.approx(total, rel=1e-9, abs=1e-6)
            assert sum(row[f"trx_type_{t}_cnt_amount"] or 0 for t in assembly_jobs.EVENT_TYPES) == n
    assert seen > 20


def test_topics_use_the_callers_encoder(table):
    folder, rows, _ = table
    known = dict(duckdb.sql(f"SELECT text, embedding FROM read_parquet('{folder}/text_vectors.parquet')").fetchall())
    example = duck(folder).sql("SELECT topic, text FROM topic_examples WHERE polarity = 'positive' ORDER BY topic LIMIT 1").fetchall()[0]
    probe = np.array(known[example[1]], np.float64)
    dialogs = {}
    for client, time, vector in duck(folder).sql("SELECT client_id, event_time, embedding FROM dialogs WHERE embedding IS NOT NULL").fetchall():
        v = np.array(vector, np.float64)
        dialogs.setdefault((client, time.date().replace(day=1)), []).append(v @ probe / np.linalg.norm(v) / np.linalg.norm(probe))
    seen = 0
    for (client, day, _), row in rows.items():
        scores = dialogs.get((client, first_day_before(day)))
        for stat, value in (("sum", np.sum), ("mean", np.mean), ("min", np.min), ("max", np.max),
                            ("std", lambda s: np.std(s, ddof=1) if len(s) > 1 else 0.0)):
            found = row[f"dlg_{stat}_pos_{example[0]}"]
            assert found is None if scores is None else found == pytest.approx(value(scores), abs=1e-6)
        seen += scores is not None
    assert seen > 5


def test_blocks_equal_the_queries_they_come_from(spark, table):
    folder, rows, _ = table
    history = {(r.client_id, r.report_next_end): r.asDict() for r in history_jobs.label_history_features(spark, folder).collect()}
    centroids = {(r.client_id, r.report_next_end): r.asDict() for r in vector_jobs.dialog_centroid_features_by_key(spark, folder).collect()}
    for (client, day, _), row in rows.items():
        for block in (history, centroids):
            for name, value in block.get((client, day), {}).items():
                assert row[name] == (pytest.approx(value, abs=1e-9) if isinstance(value, float) else value)


def test_stored_blocks_join_without_a_shuffle(spark):
    day = dt.date(2022, 5, 31)
    keys = spark.createDataFrame([(str(i), day, "val") for i in range(50)], "client_id string, report_next_end date, type string")
    blocks = {name: spark.createDataFrame([(str(i), day, i) for i in range(0, 50, step)], f"client_id string, report_next_end date, {name} int")
              for name, step in (("a", 1), ("b", 2), ("c", 7))}
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = assembly_jobs.join_blocks(spark, keys, blocks)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == 3 and "Exchange" not in plan
        assert {r.client_id: (r.a, r.b, r.c) for r in joined.collect()} == {
            str(i): (i, i if i % 2 == 0 else None, i if i % 7 == 0 else None) for i in range(50)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)

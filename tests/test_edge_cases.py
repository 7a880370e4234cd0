"""Hand-made rows at the edges: late starters, missing price months, early visits, white space, empty vectors, ties."""

import datetime as dt
import statistics
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from monthpanel.functions.vectors import chunks
from monthpanel.operators.history import client_month_spine
from monthpanel.operators.sampling import parse_holdouts
from monthpanel.operators.stats import exact_median, impute_median
from monthpanel.plans import assembly_jobs, geo_jobs, history_jobs


def test_clients_who_start_after_the_calendar_have_no_months(spark):
    labels = spark.createDataFrame([("a", dt.date(2022, 5, 31)), ("b", dt.date(2022, 2, 28))], "client_id string, mon date")
    rows = client_month_spine(labels, "2022-03", "2022-03").collect()
    assert [(r.client_id, r.report_next_end) for r in rows] == [("b", dt.date(2022, 4, 30))]


def test_refreshed_month_equals_the_full_table(spark, sf0001):
    table = tempfile.mkdtemp(prefix="refresh-") + "/trailing"
    full = history_jobs.trailing_purchase_sums(spark, sf0001)
    for month in ("2022-02-28", "2022-06-30", "2023-01-31"):
        fresh = assembly_jobs.refresh_report_month(spark, sf0001, month, table=table)
        expected = full.where(F.col("report_next_end") == month).select(*fresh.columns)
        assert sorted(map(tuple, fresh.collect())) == sorted(map(tuple, expected.collect()))


def test_visits_before_the_year_count_nowhere(spark):
    tables = tempfile.mkdtemp(prefix="visits-")
    rows = [("c", dt.datetime(2021, 12, 15), 1, 2, 3), ("c", dt.datetime(2022, 1, 1), 1, 2, 3)]
    spark.createDataFrame(rows, "client_id string, event_time timestamp_ntz, geohash_4 int, geohash_5 int, geohash_6 int") \
        .write.parquet(f"{tables}/geo_events.parquet")
    assert {r.count_trx for r in geo_jobs.cell_traffic(spark, tables).collect()} == {1}


def test_white_space_around_holdout_dates(spark):
    raw = spark.createDataFrame([("a", "\t2022-03-31 \n", "val")], "client_id string, report_next_end string, split string")
    good, bad = parse_holdouts(raw)
    assert good.first().report_next_end == dt.date(2022, 3, 31) and bad.isEmpty()


def test_empty_vector_has_no_chunks(spark):
    df = spark.createDataFrame([([],), ([1.0, 2.0, 3.0],)], "v array<double>")
    assert [r.c for r in df.select(chunks(F.col("v"), 2).alias("c")).collect()] == [[], [[1.0, 2.0], [3.0]]]


def test_median_of_mostly_tied_values(spark):
    values = [5.0] * 5000 + [float(i) for i in range(40)] + [None, float("nan")]
    df = spark.createDataFrame([(i % 3, v) for i, v in enumerate(values)], "g int, v double")
    known = [v for v in values if v is not None and v == v]
    assert exact_median(df, "v", []).first()[0] == statistics.median(known)
    assert "CartesianProduct" not in impute_median(df, ["v"])._jdf.queryExecution().toString()
    for g, m in exact_median(df, "v", ["g"]).collect():
        assert m == statistics.median(v for i, v in enumerate(values) if i % 3 == g and v is not None and v == v)
    assert exact_median(df.limit(0), "v", []).count() == 0 and impute_median(df, ["v"]).where("v is null or isnan(v)").count() == 0


def test_saved_state_is_found_by_the_next_session():
    root = tempfile.mkdtemp(prefix="state-")
    code = ("from monthpanel.session import local_session, saved_state;"
            f"s = local_session('1', extra={{'spark.checkpoint.dir': {root!r}}});"
            "print(saved_state(s, 'streams', 'job', '/tables'))")
    paths = {subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout.split()[-1]
             for _ in range(2)}
    assert len(paths) == 1 and paths.pop().startswith(root)

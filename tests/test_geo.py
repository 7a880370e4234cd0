"""Hand cases, approximation bounds and end-to-end shape of the location jobs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import duck
from monthpanel.operators import geo
from monthpanel.plans import geo_jobs
from monthpanel.sources.schemas import GEO_EVENTS


def _events(spark, rows):
    return spark.createDataFrame(rows, GEO_EVENTS)


def test_profile_example(spark):
    t = dt.datetime(2022, 7, 10, 12)
    ev = _events(spark, [("a", t, c, c, c) for c in (5, 5, 2, 2, 9)])
    prof = geo.client_geo_profile(geo.per_client_cell(geo.to_windows(geo.monthly_counts(ev))))
    row = prof.where("time_window = 'month' and cell_level = 4").first()
    assert (row["cnt"], row["sum_ids"], row["mode_cell"], row["nunique"], row["cnt_mode"]) == (5, 23, 2, 3, 2)
    assert row["prc_visit"] == pytest.approx(0.4)
    assert row["report_next_end"] == dt.date(2022, 8, 31)


def test_legacy_bounds(spark):
    ev = _events(spark, [("a", dt.datetime(2022, 7, 31, 12), 1, 1, 1),
                         ("b", dt.datetime(2022, 7, 31, 0), 1, 1, 1),
                         ("c", dt.datetime(2022, 1, 30, 0), 1, 1, 1)])
    legacy = geo.cell_traffic(geo.legacy_windows(ev, levels=(4,)))
    july = legacy.where(F.col("report_next_end") == dt.date(2022, 8, 31))
    got = {r["time_window"]: (r["count_trx"], r["uniq_clients"]) for r in july.collect()}
    assert got == {"month": (1, 1), "half_year": (2, 2)}
    normal = geo.cell_traffic(geo.per_client_cell(geo.to_windows(geo.monthly_counts(ev, levels=(4,)))))
    got2 = {r["time_window"]: r["count_trx"]
            for r in normal.where(F.col("report_next_end") == dt.date(2022, 8, 31)).collect()}
    assert got2 == {"month": 2, "half_year": 2}


def test_cell_label_stats_example(spark):
    t = dt.datetime(2022, 3, 3)
    ev = _events(spark, [("a", t, 1, 1, 1), ("b", t, 1, 1, 1), ("c", t, 1, 1, 1)])
    labels = spark.createDataFrame([("a", dt.date(2022, 3, 31), 1, 0, 0, 0), ("b", dt.date(2022, 3, 31), 0, 0, 0, 0)],
                                   "client_id string, mon date, target_1 int, target_2 int, target_3 int, target_4 int")
    out = geo.cell_label_stats(geo.monthly_counts(ev, levels=(4,), lookback=1), labels).first()
    assert out["cur_sum_target_1"] == 1 and out["cur_median_target_1"] == 0
    assert out["cur_var_target_1"] == pytest.approx(1 / 3)
    assert out["cur_sum_target_1__by_clients"] == pytest.approx(1 / 3)


def test_approx_cell_uniq_clients_within_five_percent(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = {(r["cell_level"], r["cell_id"], r["report_next_end"]): r for r in
           geo_jobs.approx_cell_uniq_clients(spark, tables).collect()}
    exact = geo_jobs.cell_traffic(spark, tables).where("time_window = 'month'").collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[(r["cell_level"], r["cell_id"], r["report_next_end"])]
        assert g["count_trx"] == r["count_trx"]
        assert abs(g["approx_uniq_clients"] - r["uniq_clients"]) <= 0.05 * r["uniq_clients"]


def test_approx_geo_profile_rank_error(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    row = geo_jobs.approx_geo_profile(spark, tables).first()
    con = duck(tables)
    cells = sorted(v for (v,) in con.sql(
        "select count(distinct geohash_6) from geo_events group by client_id").fetchall())
    visits = sorted(v for (v,) in con.sql(
        "select count(*) from geo_events where geohash_6 is not null group by geohash_6").fetchall())
    for value, pop in ((row["approx_median_cells_per_client"], cells), (row["approx_median_visits_per_cell"], visits)):
        assert value in pop
        ranks = [i for i, v in enumerate(pop) if v == value]
        mid = (len(pop) - 1) / 2
        assert min(abs(r - mid) for r in ranks) <= 0.01 * len(pop) + 1
    n_rows, n_clients = con.sql("select count(*), count(distinct client_id) from geo_events").fetchall()[0]
    assert (row["n_rows"], row["n_clients"]) == (n_rows, n_clients)


def test_geo_features_shape(spark, sf0001):
    out = geo_jobs.geo_features(spark, sf0001)
    assert len(out.columns) == 2 + 58
    assert out.select("client_id", "report_next_end").distinct().count() == out.count()


def test_monthly_geo_tables_hold_the_rows_of_their_queries(spark, sf0001):
    out = {(r["table"], r["cell_level"]): r for r in geo_jobs.monthly_geo_tables(spark, sf0001).collect()}
    assert len(out) == 9
    shares = geo_jobs.client_cell_shares(spark, sf0001).collect()
    stats = geo_jobs.cell_label_stats(spark, sf0001).collect()
    for level in (4, 5, 6):
        files = {name: spark.read.option("header", "true").csv(out[name, level]["path"]).collect()
                 for name in ("client_shares", "cell_stats", "top_cells")}
        assert all(len(rows) == out[name, level]["rows"] > 0 for name, rows in files.items())
        mine = [r for r in shares if r["cell_level"] == level]
        assert sorted((r["client_id"], r["report_next_end"], int(r["cell_id"]), int(r["freq"]), int(r["sum_geo_trx"])) for r in files["client_shares"]) == \
            sorted((r["client_id"], str(r["report_next_end"]), r["cell_id"], r["freq"], r["sum_geo_trx"]) for r in mine)
        assert sorted((int(r["cell_id"]), r["report_next_end"], int(r["uniq_clients"])) for r in files["cell_stats"]) == \
            sorted((r["cell_id"], str(r["report_next_end"]), r["uniq_clients"]) for r in stats if r["cell_level"] == level)
        best = {}
        for r in mine:
            key = (r["client_id"], str(r["report_next_end"]))
            best[key] = min(best.get(key, (0, 0)), (-r["freq"], r["cell_id"]))
        assert {(r["client_id"], r["report_next_end"]): (-int(r["freq"]), int(r["cell_id"])) for r in files["top_cells"]} == best


def test_approx_source_sizes_within_five_percent(spark, data_root):
    from monthpanel.plans import audit_jobs
    tables = os.path.join(data_root, "odd")
    got = {r["source"]: r["approx_clients"] for r in audit_jobs.approx_source_sizes(spark, tables).collect()}
    con = duck(tables)
    exact = {
        "label": "select count(distinct client_id) from (select client_id from train_targets union all select client_id from test_targets)",
        "trx": "select count(distinct client_id) from bank_trx",
        "geo": "select count(distinct client_id) from geo_events",
        "dialog": "select count(distinct client_id) from dialogs",
        "scoring": "select count(distinct client_id) from test_targets",
    }
    for source, sql in exact.items():
        want = con.sql(sql).fetchall()[0][0]
        assert abs(got[source] - want) <= 0.05 * want


def test_visits_are_not_moved_again_for_each_window(spark, sf001):
    visits = spark.read.parquet(os.path.join(sf001, "geo_events.parquet"))
    for windowed in (geo.legacy_windows(visits), geo.per_client_cell(geo.to_windows(geo.monthly_counts(visits)))):
        plan = windowed._jdf.queryExecution().executedPlan().toString()
        spread_out = plan[:plan.index("Generate ")]
        assert "Exchange" not in spread_out and "Aggregate" not in spread_out


def test_cells_add_up_their_visitors_without_client_rows(spark):
    # Made-up visits around the legacy bounds: a month's last day, the half-year's first and last day, a long gap.
    days = ["2022-01-31 10:00:00", "2022-02-28 00:00:00", "2022-03-31 12:00:00", "2022-09-30 01:00:00", "2022-12-31 08:00:00"]
    rows = [(c, dt.datetime.fromisoformat(d), 1 + i % 2, 5, None) for c in "abc" for i, d in enumerate(days) if (c, i) != ("b", 2)]
    visits = spark.createDataFrame(rows, GEO_EVENTS)
    for counts in (geo.legacy_counts(visits), geo.monthly_counts(visits)):
        want = geo.cell_traffic(geo.per_client_cell(geo.to_windows(counts))).collect()
        assert want and sorted(geo.monthly_cell_traffic(counts).collect()) == sorted(want)

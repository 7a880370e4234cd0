"""Plan properties: no Python in SQL-expressible jobs; plan size does not grow with the months."""

import re

import pytest

from monthpanel.operators import geo, history
from monthpanel.plans import audit_jobs, geo_jobs, history_jobs, sampling_jobs, transaction_jobs, vector_jobs
from monthpanel.plans.common import clean_all_labels

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    history_jobs.trailing_purchase_sums, history_jobs.prior_purchases, sampling_jobs.balanced_sample,
    audit_jobs.coverage_report, transaction_jobs.amount_median_fill, geo_jobs.client_geo_profile,
    geo_jobs.cell_label_rates, vector_jobs.chunk_features, vector_jobs.dialog_centroid_features,
])
def test_no_python_in_sql_expressible_jobs(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_history_plan_size_independent_of_months(spark, sf0001):
    labels = clean_all_labels(spark, sf0001)
    one_year = _plan(history.client_history(labels, first_month="2022-01", last_month="2022-12"))
    three_years = _plan(history.client_history(labels, first_month="2021-01", last_month="2023-12"))
    assert len(one_year.splitlines()) == len(three_years.splitlines())
    assert re.sub(r"[0-9#]+", "", one_year).count("Exchange") == re.sub(r"[0-9#]+", "", three_years).count("Exchange")


def _moves_windows(plan):
    """Whether rows of clients' windows are sorted or moved to be joined or added up."""
    return "SortAggregate" in plan or re.search(r"Join \[client_id#\d+, fm|hashpartitioning\(client_id#\d+, fm#\d+, time_window#\d+, cell_level", plan)


def test_windows_stay_where_the_counts_of_the_client_lie(spark, sf0001):
    visits = geo_jobs._events(spark, sf0001)
    assert not _moves_windows(_plan(geo.legacy_geo_features(visits, clean_all_labels(spark, sf0001))))


def test_visitors_labels_are_joined_where_the_counts_lie(spark, sf0001):
    assert not _moves_windows(_plan(geo_jobs.cell_label_rates(spark, sf0001)))


def test_cell_shares_need_no_further_move_of_the_counts(spark, sf0001):
    plan = _plan(geo.ranked_cells(geo_jobs.client_cell_shares(spark, sf0001)))
    assert plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("levels", [(4,), (4, 5, 6)])
def test_profiles_form_without_sorting_window_rows(spark, sf0001, levels):
    assert not _moves_windows(_plan(geo.client_geo_profile(geo_jobs._windowed(spark, sf0001, levels=levels))))

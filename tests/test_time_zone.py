"""Results do not depend on the session time zone (timestamps are naive wall-clock times)."""

import pytest

from compare import assert_same, duck
from monthpanel.plans import geo_jobs, sampling_jobs, vector_jobs
from monthpanel.plans.reference_sql import reference_sql

JOBS = {
    "mean_dialog_gap": vector_jobs.mean_dialog_gap,
    "dialog_report_month_counts": vector_jobs.dialog_report_month_counts,
    "holdout_keys": sampling_jobs.holdout_keys,
    "cell_traffic_legacy": geo_jobs.cell_traffic_legacy,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_result_in_another_time_zone(spark, sf001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(JOBS[name](spark, sf001), duck(sf001), reference_sql(name))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

"""Refreshing one report month replaces only that partition and is safe to repeat."""

import tempfile

from pyspark.sql import functions as F

from monthpanel.plans import assembly_jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_touches_only_its_month_and_is_idempotent(spark, sf001):
    table = tempfile.mkdtemp(prefix="refresh-") + "/trailing"
    first = _rows(assembly_jobs.refresh_report_month(spark, sf001, "2022-06-30", table=table))
    stored = spark.read.parquet(table)
    other_before = _rows(stored.where(F.col("report_next_end") != F.lit("2022-06-30").cast("date")))
    total_before = stored.count()
    again = _rows(assembly_jobs.refresh_report_month(spark, sf001, "2022-06-30", table=table))
    stored = spark.read.parquet(table)
    assert first == again
    assert stored.count() == total_before
    assert _rows(stored.where(F.col("report_next_end") != F.lit("2022-06-30").cast("date"))) == other_before
    assert stored.groupBy("client_id", "report_next_end").count().where("count > 1").count() == 0


def test_first_build_stopped_midway_is_rebuilt(spark, sf001):
    import os
    table = tempfile.mkdtemp(prefix="refresh-") + "/trailing"
    os.makedirs(os.path.join(table, "report_next_end=2022-03-31"))  # left behind by a stopped first write
    out = assembly_jobs.refresh_report_month(spark, sf001, "2022-06-30", table=table)
    stored = spark.read.parquet(table)
    assert out.count() > 0
    assert stored.select("report_next_end").distinct().count() == 12

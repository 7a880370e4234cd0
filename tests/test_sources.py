"""Declared schemas are enforced on read; bad holdout dates are counted and dropped."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from monthpanel.operators import sampling
from monthpanel.plans import history_jobs, sampling_jobs
from monthpanel.sources.tables import MissingColumnError


def test_missing_column_fails(spark):
    tables = tempfile.mkdtemp(prefix="tables-")
    rows = pa.table({"client_id": ["a"], "mon": pa.array([19000], pa.date32()), "target_1": [1],
                     "target_2": [0], "target_3": [0]})
    pq.write_table(rows, os.path.join(tables, "train_targets.parquet"))
    pq.write_table(rows, os.path.join(tables, "test_targets.parquet"))
    with pytest.raises(MissingColumnError, match="target_4"):
        history_jobs.load_label_shards(spark, tables)


def test_bad_holdout_dates_are_counted_and_dropped(spark, caplog):
    # Made-up keys; the last three dates are deliberately malformed for the test.
    raw = spark.createDataFrame(
        [("a", "2022-03-31", "val"), ("a", " 2022-03-31 ", "val"), ("b", "2022-02-30", "test"),
         ("c", "31.03.2022", "test"), ("d", "2022-3-1", "val")],
        "client_id string, report_next_end string, split string")
    good, bad = sampling.parse_holdouts(raw)
    assert [tuple(r) for r in good.collect()] == [("a", __import__("datetime").date(2022, 3, 31), "val")]
    with caplog.at_level("WARNING"):
        assert sampling.report_dropped(bad, "holdout_pairs") == 3
    assert "dropped 3" in caplog.text


def test_holdout_keys_job_reads_declared_schema(spark, sf001):
    out = sampling_jobs.holdout_keys(spark, sf001)
    assert dict(out.dtypes) == {"client_id": "string", "report_next_end": "date", "split": "string"}

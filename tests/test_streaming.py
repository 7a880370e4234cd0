"""Streaming jobs: same result as the batch jobs, no double counting on rerun, resume after a stop."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from compare import assert_same, duck
from monthpanel.plans.reference_sql import reference_sql
from monthpanel.streaming import incremental


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_counts_nothing_twice(spark, sf001):
    first = _rows(incremental.stream_dialog_month_counts(spark, sf001))
    again = _rows(incremental.stream_dialog_month_counts(spark, sf001))
    assert first == again


def test_resume_after_stop_picks_up_only_new_files(spark, data_root):
    src = os.path.join(data_root, "sf0.01", "geo_events.parquet")
    table = pq.read_table(src)
    tables = tempfile.mkdtemp(prefix="stream-input-")
    shards = os.path.join(tables, "geo_events.parquet")
    os.makedirs(shards)
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    pq.write_table(table.slice(cuts[0], cuts[1]), os.path.join(shards, "part-0.parquet"))
    pq.write_table(table.slice(cuts[1], cuts[2] - cuts[1]), os.path.join(shards, "part-1.parquet"))
    partial = incremental.stream_cell_traffic(spark, tables).count()
    assert partial > 0
    # The third shard arrives after the first run stopped.
    pq.write_table(table.slice(cuts[2], cuts[3] - cuts[2]), os.path.join(shards, "part-2.parquet"))
    resumed = incremental.stream_cell_traffic(spark, tables)
    assert_same(resumed, duck(os.path.join(data_root, "sf0.01")), reference_sql("stream_cell_traffic"))


def test_missing_price_month_stops_the_stream(spark, data_root):
    tables = tempfile.mkdtemp(prefix="stream-input-")
    trx = pq.read_table(os.path.join(data_root, "sf0.01", "bank_trx.parquet"))
    pq.write_table(trx, os.path.join(tables, "bank_trx.parquet"))
    index = pq.read_table(os.path.join(data_root, "sf0.01", "price_index.parquet"))
    # The copied price index is deliberately cut short by its first month for the test.
    pq.write_table(index.slice(1, index.num_rows - 1), os.path.join(tables, "price_index.parquet"))
    with pytest.raises(Exception, match="price index has no month"):
        incremental.stream_normalized_transactions(spark, tables)

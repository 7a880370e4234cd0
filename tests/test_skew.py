"""One client holding a third of all visits and dialogs changes nothing about correctness."""

import os
import shutil
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from compare import assert_same, duck
from monthpanel.plans import geo_jobs, vector_jobs
from monthpanel.plans.reference_sql import reference_sql


@pytest.fixture(scope="module")
def skewed(data_root):
    src = os.path.join(data_root, "sf0.01")
    out = tempfile.mkdtemp(prefix="skewed-")
    hot_tables = ("geo_events", "dialogs")
    for name in os.listdir(src):
        if name.endswith(".parquet") and name.removesuffix(".parquet") not in hot_tables:
            shutil.copyfile(os.path.join(src, name), os.path.join(out, name))
    for table in hot_tables:
        t = pq.read_table(os.path.join(src, f"{table}.parquet"))
        # A made-up client id takes over every third row (a third of all rows) for the test.
        hot = pa.array(np.arange(t.num_rows) % 3 == 0)
        ids = pc.if_else(hot, pa.scalar("f" * 64), t["client_id"])
        t = t.set_column(t.schema.get_field_index("client_id"), "client_id", ids)
        pq.write_table(t, os.path.join(out, f"{table}.parquet"))
    return out


JOBS = {
    "client_geo_profile": geo_jobs.client_geo_profile,
    "cell_traffic": geo_jobs.cell_traffic,
    "cell_label_rates": geo_jobs.cell_label_rates,
    "client_cell_shares": geo_jobs.client_cell_shares,
    "chunk_features": vector_jobs.chunk_features,
    "dialog_report_month_counts": vector_jobs.dialog_report_month_counts,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_hot_client(spark, skewed, name):
    assert_same(JOBS[name](spark, skewed), duck(skewed), reference_sql(name))


def test_hot_client_trajectory_and_pca_run(spark, skewed):
    traj = vector_jobs.trajectory_features(spark, skewed).where(f"client_id = '{'f' * 64}'").collect()
    pca = vector_jobs.group_pca(spark, skewed).where(f"client_id = '{'f' * 64}'").collect()
    assert traj and pca
    for r in pca:
        assert len(r["scores"]) == min(r["n_vectors"], 768)

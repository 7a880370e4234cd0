"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["train_targets", "test_targets", "holdout_pairs", "bank_trx", "price_index", "geo_events",
          "dialogs", "trx_sequence_vectors", "geo_sequence_vectors", "topic_examples", "text_vectors"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _close(x, y, tol):
    if isinstance(x, float) and isinstance(y, float):
        return (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=tol, abs_tol=tol)
    if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        return len(x) == len(y) and all(_close(a, b, tol) for a, b in zip(x, y))
    return x == y


def rows_of(records, columns, digits):
    return sorted(([r[c] for c in columns] for r in records),
                  key=lambda row: repr(tuple(_norm(v, digits) for v in row)))


def assert_same(spark_df, con, sql, digits=3, tol=1e-6):
    """Same columns, same multiset of rows (floats equal to ``tol``, relative or absolute)."""
    rel = con.sql(sql)
    cols = rel.columns
    assert list(spark_df.columns) == cols, f"columns differ:\n{spark_df.columns}\n{cols}"
    expected = [dict(zip(cols, r)) for r in rel.fetchall()]
    got = [r.asDict() for r in spark_df.collect()]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    a, b = rows_of(got, cols, digits), rows_of(expected, cols, digits)
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, tol) for p, q in zip(x, y))]
    if bad:
        raise AssertionError(f"{len(bad)} rows differ, first: {repr(bad[:2])[:1500]}")

"""Coverage audit jobs: client sets of every source, their overlaps and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthpanel.operators import audit
from monthpanel.plans.common import labels_test, labels_train
from monthpanel.sources.tables import read_table


def _sources(spark: SparkSession, tables_dir: str) -> dict[str, list[DataFrame]]:
    train, test = labels_train(spark, tables_dir), labels_test(spark, tables_dir)
    return {
        "label": [train, test],
        "trx": [read_table(spark, tables_dir, "bank_trx")],
        "geo": [read_table(spark, tables_dir, "geo_events")],
        "dialog": [read_table(spark, tables_dir, "dialogs")],
        "scoring": [test],
    }


def _label_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels_train(spark, tables_dir).unionByName(labels_test(spark, tables_dir))


def client_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per client known to any source, with a presence flag per source."""
    return audit.client_universe(_sources(spark, tables_dir))


def _universe_with_buyer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.with_buyer(client_universe(spark, tables_dir), _label_rows(spark, tables_dir))


def coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client counts per combination of source presence flags and buyer status."""
    return audit.coverage_report(_universe_with_buyer(spark, tables_dir))


def source_overlap_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients shared by every ordered pair of sources and buyer cohorts (49 rows)."""
    return audit.overlap_matrix(_universe_with_buyer(spark, tables_dir))


def missing_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients absent from the labels or from at least one activity source."""
    return audit.missing_sources(client_universe(spark, tables_dir))


def coverage_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers and non-buyers of each label among label clients missing an activity source."""
    return audit.coverage_by_label(client_universe(spark, tables_dir), _label_rows(spark, tables_dir))


def split_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients found in two sets that must be disjoint (train/test, val/test, holdouts/scoring)."""
    return audit.split_overlap(labels_train(spark, tables_dir), labels_test(spark, tables_dir),
                               read_table(spark, tables_dir, "holdout_pairs"))


def approx_source_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct clients per source, exact for small sources."""
    return audit.approx_source_sizes(_sources(spark, tables_dir))

"""Transaction jobs: normalisation to current local money, profiling and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthpanel.operators import transactions as trx_ops
from monthpanel.plans.common import materialise
from monthpanel.session import fresh_output
from monthpanel.sources.tables import read_table, write_parquet


def _trx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bank_trx")


def normalize_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction with ``normal_amount``; the written table is returned.

    The write commits only when every task succeeds, so a missing price month
    leaves no output behind.
    """
    normal = trx_ops.normalize_amounts(_trx(spark, tables_dir), read_table(spark, tables_dir, "price_index"))
    return materialise(spark, normal, "normalized_transactions")


def transaction_month_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal amounts per client, report month and event type: how many, their sum, mean and spread."""
    return trx_ops.month_aggregates(
        trx_ops.normalize_amounts(_trx(spark, tables_dir), read_table(spark, tables_dir, "price_index")))


def currency_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per currency code and their share, most frequent first."""
    return trx_ops.currency_counts(_trx(spark, tables_dir))


def column_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range, nulls, wholeness and narrowest type of each numeric transaction column."""
    columns = ["amount", "event_type", "event_subtype", "currency", "src_type11", "src_type12",
               "dst_type11", "dst_type12", "src_type21", "src_type22", "src_type31", "src_type32"]
    return trx_ops.column_type_profile(_trx(spark, tables_dir), columns)


def amount_median_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing amounts filled with the exact median amount of the same calendar month."""
    return trx_ops.amount_median_fill(_trx(spark, tables_dir))


COMPACT_TABLES = ("bank_trx", "geo_events", "train_targets", "test_targets")


def compact_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the event and label tables with their narrowest types; return compact transactions."""
    base = fresh_output(spark, "compact_dataset")
    for name in COMPACT_TABLES:
        write_parquet(trx_ops.compact(read_table(spark, tables_dir, name)), f"{base}/{name}")
    return spark.read.parquet(f"{base}/bank_trx")

"""Loading helpers shared by the end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthpanel.operators.labels import clean_labels
from monthpanel.sources.tables import read_table, write_parquet
from monthpanel.session import fresh_output


def labels_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training label file with its declared schema."""
    return read_table(spark, tables_dir, "train_targets")


def labels_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring label file with its declared schema."""
    return read_table(spark, tables_dir, "test_targets")


def clean_all_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both label files merged: one row per (client_id, mon) at the largest values."""
    return clean_labels(labels_train(spark, tables_dir), labels_test(spark, tables_dir))


def materialise(spark: SparkSession, df: DataFrame, job: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new table in the shared work folder and read it back.

    Reading back cuts the lineage: later stages restart from the written files,
    so a lost executor never recomputes the upstream plan.
    """
    path = write_parquet(df, fresh_output(spark, job), partition_by=partition_by)
    return spark.read.parquet(path).select(*df.columns)

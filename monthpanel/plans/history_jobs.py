"""Jobs over the monthly label panels: cleaning, flags and purchase history.

Each job takes the folder holding the input tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthpanel.operators import history, labels as lab
from monthpanel.plans.common import clean_all_labels, labels_test, labels_train, materialise


def load_label_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both label files read with the declared schema and stacked; every row kept."""
    return lab.stack_labels(labels_train(spark, tables_dir), labels_test(spark, tables_dir))


def clean_label_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the merged label panel (one row per client and month) and return it."""
    panel = lab.clean_label_panel(labels_train(spark, tables_dir), labels_test(spark, tables_dir))
    return materialise(spark, panel, "clean_label_panel")


def duplicate_label_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label keys occurring more than once, with copy counts, label variants and origin."""
    return lab.duplicate_keys(load_label_shards(spark, tables_dir))


def label_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined product flags of every client-month."""
    flagged = lab.with_flags(clean_all_labels(spark, tables_dir))
    flag_names = list(lab.flag_columns())
    return flagged.select("client_id", "mon", "is_target", *flag_names)


def ever_bought(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labelled client, whether it ever took each product and any product."""
    return lab.ever_bought(load_label_shards(spark, tables_dir))


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positives, negatives and positives per 100 negatives per file and label."""
    return lab.label_balance(labels_train(spark, tables_dir), labels_test(spark, tables_dir))


def current_next_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client-month's labels beside the same client's labels of the next month."""
    return lab.current_next_labels(clean_all_labels(spark, tables_dir))


def client_month_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled client in every report month from its first label month on."""
    return history.client_month_spine(load_label_shards(spark, tables_dir).select("client_id", "mon"))


def prior_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every client-month, flags and counts of the 22 product flags in earlier months."""
    return history.prior_purchases(clean_all_labels(spark, tables_dir))


def _block(spark: SparkSession, tables_dir: str, block: str) -> DataFrame:
    return history.client_history(clean_all_labels(spark, tables_dir), blocks=(block,))


def purchase_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from the first and last past purchase of each product to the report month end."""
    return _block(spark, tables_dir, "recency")


def lifetime_purchase_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past purchase months per product, their total and each product's share."""
    return _block(spark, tables_dir, "lifetime")


def purchase_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per 30-day month since the start of observation, per product and overall."""
    return _block(spark, tables_dir, "rates")


def trailing_purchase_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases of each product in the last one to six calendar months."""
    return _block(spark, tables_dir, "trailing")


def inactivity_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Max, min, mean and median day gaps between past months without product 1."""
    return _block(spark, tables_dir, "inactivity")


def population_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label month, how many clients had each of the 22 product flags."""
    return history.population_month_totals(clean_all_labels(spark, tables_dir))


def population_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report month, the population flag totals of the feature month and the month before."""
    totals = history.population_month_totals(clean_all_labels(spark, tables_dir))
    return history.population_lags(spark, totals)


def label_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the 96-column history table, write it partitioned by report month, return it."""
    features = history.label_history_features(spark, clean_all_labels(spark, tables_dir))
    return materialise(spark, features, "label_history_features", partition_by=["report_next_end"])

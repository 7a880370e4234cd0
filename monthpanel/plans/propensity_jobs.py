"""Score clients by how likely they take each product in a month."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthpanel.operators import propensity
from monthpanel.operators.labels import clean_labels
from monthpanel.operators.sampling import next_report_month, parse_holdouts
from monthpanel.operators.transactions import normalize_amounts
from monthpanel.plans.common import clean_all_labels, labels_test, labels_train, materialise
from monthpanel.sources.schemas import TARGET_COLS
from monthpanel.sources.tables import read_table

log = logging.getLogger(__name__)
KEYS = ["client_id", "report_next_end"]


def scored_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client-months to fit on (train), to test on (val, test) and to score (submit)."""
    holdouts = read_table(spark, tables_dir, "holdout_pairs")
    train = (labels_train(spark, tables_dir).join(holdouts.select("client_id").distinct(), "client_id", "left_anti")
             .select("client_id", F.col("mon").alias("report_next_end"), F.lit("train").alias("type")))
    held = parse_holdouts(holdouts)[0].select(*KEYS, F.col("split").alias("type")).where(F.col("type").isin("val", "test"))
    submit = next_report_month(labels_test(spark, tables_dir)).withColumn("type", F.lit("submit"))
    return train.unionByName(held).unionByName(submit).distinct()


def product_propensity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a client takes each product in a month, for past, held-out and coming client-months.

    One model per product is fitted on the training rows, whose features end
    with the month before.  How well the scores rank the held-out rows is logged
    and written beside the score table.
    """
    transactions = normalize_amounts(read_table(spark, tables_dir, "bank_trx"), read_table(spark, tables_dir, "price_index"))
    activity = propensity.monthly_activity(clean_all_labels(spark, tables_dir), transactions,
                                           read_table(spark, tables_dir, "geo_events"), read_table(spark, tables_dir, "dialogs"))
    outcomes = clean_labels(labels_train(spark, tables_dir)).select("client_id", F.col("mon").alias("report_next_end"), *TARGET_COLS)
    rows, features = propensity.activity_features(scored_keys(spark, tables_dir), activity)
    rows = materialise(spark, rows.join(outcomes, KEYS, "left"), "propensity_features")

    scored = materialise(spark, propensity.fit_and_score(rows, features), "propensity_fitted")
    quality = materialise(spark, propensity.ranking_quality(scored), "propensity_quality")
    for row in quality.collect():
        log.info("%s, %s: AUC %s over %d rows with %d buyers", row["type"], row["product"], row["auc"], row["rows"], row["buyers"])
    return materialise(spark, scored.select(*KEYS, "type", *[f"score_{c}" for c in TARGET_COLS]), "propensity_scores",
                       partition_by=["type"])

"""Jobs that choose the (client, report month) keys to train and score on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthpanel.operators import sampling
from monthpanel.operators.labels import clean_labels
from monthpanel.plans.common import labels_test, labels_train, materialise
from monthpanel.session import fresh_output
from monthpanel.sources.schemas import HOLDOUT_PAIRS, TARGET_COLS
from monthpanel.sources.tables import read_keys_csv, read_table, write_parquet

SEED = 53


def holdout_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frozen validation/test keys: dates parsed, bad dates counted and dropped, repeats removed."""
    good, bad = sampling.parse_holdouts(read_table(spark, tables_dir, "holdout_pairs"))
    sampling.report_dropped(bad, "holdout_pairs")
    return good


def scoring_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every client to be scored, the report month after its last label month."""
    return sampling.next_report_month(labels_test(spark, tables_dir))


def _train_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_labels(labels_train(spark, tables_dir))


def sample_exact(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """Exactly n distinct training label keys, uniformly, reproducible by seed."""
    keys = labels_train(spark, tables_dir).select("client_id", "mon").distinct()
    return sampling.sample_exact(keys, n, seed, ["client_id", "mon"])


def balanced_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All product-1 positives and exactly twice as many random negatives."""
    keys = _train_keys(spark, tables_dir).select("client_id", "mon", "target_1")
    return sampling.balanced_sample(keys, "target_1", ratio=2, seed=SEED)


def undersample_majority(spark: SparkSession, tables_dir: str, ratio: float = 0.5) -> DataFrame:
    """The whole minority class of is_target plus floor(minority / ratio) majority keys."""
    keys = _train_keys(spark, tables_dir).select("client_id", "mon", "is_target")
    return sampling.undersample(keys, "is_target", ratio=ratio, seed=SEED)


def stratified_client_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """90/5/5 client split stratified on ever buying product 1; writes val and test key lists."""
    keys = _train_keys(spark, tables_dir).select("client_id", "mon", "target_1")
    split = materialise(spark, sampling.stratified_client_split(keys).select("client_id", "mon", "split"),
                        "stratified_client_split", partition_by=["split"])
    base = fresh_output(spark, "holdout_key_lists")
    for name in ("val", "test"):
        write_parquet(split.where(F.col("split") == name).select("client_id", "mon"), f"{base}/{name}")
    return split


def _holdouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdout_keys(spark, tables_dir)


def _class_rows(spark: SparkSession, tables_dir: str, holdouts: DataFrame) -> DataFrame:
    """Training keys of clients without any holdout pair, keyed by report month = mon."""
    keys = _train_keys(spark, tables_dir)
    return keys.join(holdouts.select("client_id").distinct(), "client_id", "left_anti")


def build_training_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positives, twice as many random negatives, holdouts and scoring keys, tagged by type."""
    holdouts = _holdouts(spark, tables_dir)
    rows = _class_rows(spark, tables_dir, holdouts).select("client_id", "mon", "is_target")
    balanced = sampling.balanced_sample(rows, "is_target", ratio=2, seed=SEED)
    classes = balanced.select("client_id", F.col("mon").alias("report_next_end"),
                              F.when(F.col("is_target") == 1, "any_1_class")
                              .otherwise("random_0_class").alias("type"))
    held = holdouts.select("client_id", "report_next_end", F.col("split").alias("type"))
    submit = scoring_keys(spark, tables_dir).withColumn("type", F.lit("submit"))
    sample = classes.unionByName(held).unionByName(submit)
    return materialise(spark, sample, "training_sample")


def hard_negative_sample(spark: SparkSession, tables_dir: str, n_random: int = 30000) -> DataFrame:
    """Positives, hard negatives (1-2 months before a purchase), random negatives and holdouts."""
    holdouts = _holdouts(spark, tables_dir)
    flagged = sampling.with_hard_negative_flag(_train_keys(spark, tables_dir))
    rows = flagged.join(holdouts.select("client_id").distinct(), "client_id", "left_anti")
    positives = rows.where(F.col("is_target") == 1).withColumn("type", F.lit("any_1_class"))
    hard = rows.where(F.col("_hard")).withColumn("type", F.lit("hard_0_class"))
    others = rows.where((F.col("is_target") == 0) & ~F.col("_hard"))
    random = sampling.sample_exact(others, n_random, SEED, ["client_id", "mon"]) \
        .withColumn("type", F.lit("random_0_class"))
    classes = positives.unionByName(hard).unionByName(random) \
        .select("client_id", F.col("mon").alias("report_next_end"), "type")
    held = holdouts.select("client_id", "report_next_end", F.col("split").alias("type"))
    return classes.unionByName(held)


def training_labels_without_holdouts(spark: SparkSession, tables_dir: str, key_files: str | list[str]) -> DataFrame:
    """Training labels of all clients that are in none of the frozen validation and test key files.

    A client is held out with all its months, whatever date its key has.
    """
    held = read_keys_csv(spark, key_files, HOLDOUT_PAIRS).select("client_id").distinct()
    return _train_keys(spark, tables_dir).join(held, "client_id", "left_anti").select(
        "client_id", F.col("mon").alias("report_next_end"), *TARGET_COLS, "is_target")

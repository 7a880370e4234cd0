"""Reproducible exact sampling and client splits.

Random choices are a seeded hash order: a row's place is the MD5 of the seed
and its key columns.  The order depends only on the keys, so the same seed
picks the same rows on any partitioning or file order, and every key has the
same chance.

Exact ranks never go through one partition.  Rows are bucketed by the first
hex digits of their hash; a small table of bucket counts (at most 16**digits
rows per group, a bound fixed by the parameter, not by the data) gives every
bucket its offset, and rows are ranked only inside their bucket, whose size
is the group size divided by 16**digits in expectation.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthpanel.functions.calendar import month_end, month_index

log = logging.getLogger(__name__)

HASH_SEP = "\u001f"


def hash_order(seed: int, keys: list[str]) -> Column:
    """Seeded pseudo-random order of rows by their keys (same in DuckDB)."""
    return F.md5(F.concat_ws(HASH_SEP, F.lit(str(seed)), *[F.col(k).cast("string") for k in keys]))


def hash_rank(df: DataFrame, keys: list[str], seed: int, by: list[str] | None = None,
              digits: int = 4, limit: int | None = None) -> DataFrame:
    """Add ``_rank``, the 0-based place of each row in seeded hash order within ``by``.

    Keys are expected to be distinct within ``by``; ties (equal hashes) are
    broken by the key columns, so ranks are always a permutation.  With
    ``limit``, only rows that can rank below it are returned: whole buckets
    starting at or after ``limit`` are dropped before anything is sorted.
    """
    by = by or []
    h = df.withColumn("_h", hash_order(seed, keys)).withColumn("_bucket", F.substring("_h", 1, digits))
    counts = h.groupBy(*by, "_bucket").count()
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1) \
        if by else Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    if limit is not None:
        offsets = offsets.where(F.col("_offset") < limit)
    within = Window.partitionBy(*by, "_bucket").orderBy("_h", *keys)
    ranked = (h.join(F.broadcast(offsets), [*by, "_bucket"])
              .withColumn("_rank", F.col("_offset") + F.row_number().over(within) - 1)
              .drop("_h", "_bucket", "_offset"))
    return ranked.where(F.col("_rank") < limit) if limit is not None else ranked


def sample_exact(df: DataFrame, n: int, seed: int, keys: list[str]) -> DataFrame:
    """Exactly ``min(n, rows)`` rows of ``df`` without repeats, uniformly, by seed."""
    return hash_rank(df, keys, seed, limit=n).drop("_rank")


def balanced_sample(keys: DataFrame, label: str, ratio: int = 2, seed: int = 53,
                    key_cols: list[str] | None = None) -> DataFrame:
    """Every positive row plus exactly ``ratio`` times as many negatives (or all of them)."""
    key_cols = key_cols or ["client_id", "mon"]
    positives = keys.where(F.col(label) == 1)
    n_pos = positives.count()
    negatives = sample_exact(keys.where(F.col(label) == 0), ratio * n_pos, seed, key_cols)
    return positives.unionByName(negatives)


def undersample(keys: DataFrame, label: str, ratio: float = 0.5, seed: int = 53,
                key_cols: list[str] | None = None) -> DataFrame:
    """Whole minority class plus ``floor(minority / ratio)`` majority rows (at most all)."""
    key_cols = key_cols or ["client_id", "mon"]
    counts = {r[label]: r["count"] for r in keys.groupBy(label).count().collect()}
    n1, n0 = counts.get(1, 0), counts.get(0, 0)
    minority, majority = (1, 0) if n1 <= n0 else (0, 1)
    n_min = counts.get(minority, 0)
    take = math.floor(n_min / ratio)
    chosen = sample_exact(keys.where(F.col(label) == majority), take, seed, key_cols)
    return keys.where(F.col(label) == minority).unionByName(chosen)


def stratified_client_split(labels: DataFrame, stratum_label: str = "target_1",
                            holdout_share: float = 0.1, seed: int = 53) -> DataFrame:
    """Assign every client to train / val / test, stratified on ever having ``stratum_label``.

    Within a stratum of s clients, ceil(holdout_share * s) clients are held
    out, split as evenly as possible between val (first) and test.
    """
    clients = labels.groupBy("client_id").agg(F.max(F.col(stratum_label)).alias("_stratum"))
    ranked = hash_rank(clients, ["client_id"], seed, by=["_stratum"])
    size = ranked.groupBy("_stratum").agg(F.count(F.lit(1)).alias("_s"))
    n_hold = F.ceil(F.col("_s") * F.lit(holdout_share).cast("decimal(12,6)"))
    n_val = F.ceil(n_hold / 2)
    split = (ranked.join(F.broadcast(size), "_stratum")
             .select("client_id",
                     F.when(F.col("_rank") < n_val, "val")
                     .when(F.col("_rank") < n_hold, "test").otherwise("train").alias("split")))
    return labels.join(split, "client_id")


def hard_negative_months(labels: DataFrame, label: str = "is_target", lags: tuple[int, ...] = (1, 2)) -> Column:
    """True on non-buying months followed by a purchase ``lags`` calendar months later."""
    ahead = Window.partitionBy("client_id").orderBy("_m").rangeBetween(min(lags), max(lags))
    return (F.col(label) == 0) & (F.coalesce(F.max(F.col("_later")).over(ahead), F.lit(0)) == 1)


def with_hard_negative_flag(labels: DataFrame, label: str = "is_target",
                            lags: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Label rows with ``_hard``: no purchase now, a purchase ``lags`` months later."""
    prepared = labels.withColumn("_m", month_index(F.col("mon"))) \
        .withColumn("_later", F.when(F.col("mon") == F.last_day("mon"), F.col(label)))
    return prepared.withColumn("_hard", hard_negative_months(prepared, label, lags)).drop("_m", "_later")


def next_report_month(labels: DataFrame) -> DataFrame:
    """Per client, the report month right after its latest label month."""
    return labels.groupBy("client_id").agg(F.max("mon").alias("_last")) \
        .select("client_id", month_end(month_index(F.col("_last")) + 1).alias("report_next_end"))


def parse_holdouts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct holdout keys with the date parsed, and the rows dropped for bad dates."""
    text = F.regexp_replace("report_next_end", r"^\s+|\s+$", "")
    parsed = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                    F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))
    with_date = raw.withColumn("_date", parsed)
    good = (with_date.where(F.col("_date").isNotNull())
            .select("client_id", F.col("_date").alias("report_next_end"), "split").distinct())
    bad = with_date.where(F.col("_date").isNull()).drop("_date")
    return good, bad


def report_dropped(bad: DataFrame, what: str) -> int:
    """Count the dropped rows and log a warning when there are any."""
    n = bad.count()
    if n:
        log.warning("%s: dropped %d row(s) with an unparseable date", what, n)
    return n

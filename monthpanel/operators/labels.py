"""Monthly label panels: stacking, de-duplication and combined product flags."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthpanel.functions.calendar import month_end, month_index
from monthpanel.sources.schemas import TARGET_COLS

KEYS = ["client_id", "mon"]


def stack_labels(train: DataFrame, test: DataFrame) -> DataFrame:
    """Every row of both label files, tagged with ``dataset``; repeats kept."""
    return (train.withColumn("dataset", F.lit("train"))
            .unionByName(test.withColumn("dataset", F.lit("test"))))


def clean_labels(*frames: DataFrame, targets: list[str] = TARGET_COLS) -> DataFrame:
    """One row per (client_id, mon); each target takes its largest value over copies.

    Adds ``is_target``, the largest of the targets.  Rows are hash-partitioned
    by client once; the key aggregation and every per-client window
    downstream (history, prior purchases) reuse that partitioning instead of
    shuffling the panel again.
    """
    df = frames[0]
    for other in frames[1:]:
        df = df.unionByName(other)
    return (df.repartition("client_id").groupBy(*KEYS).agg(*[F.max(c).alias(c) for c in targets])
            .withColumn("is_target", F.greatest(*[F.col(c) for c in targets])))


def dedupe_keys(df: DataFrame, keys: list[str], order_by: list) -> DataFrame:
    """Keep the first row per key under an explicit ordering (with a unique tie-breaker).

    File order is not an ordering in Spark, so callers name the columns that
    decide which copy is first.
    """
    rank = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_first", F.row_number().over(rank)).where(F.col("_first") == 1).drop("_first")


def clean_label_panel(train: DataFrame, test: DataFrame) -> DataFrame:
    """Merged panel of both files with the file(s) each key came from."""
    stacked = stack_labels(train, test)
    return (stacked.groupBy(*KEYS)
            .agg(*[F.max(c).alias(c) for c in TARGET_COLS],
                 F.collect_set("dataset").alias("_sets"))
            .select(*KEYS, *TARGET_COLS,
                    F.greatest(*[F.col(c) for c in TARGET_COLS]).alias("is_target"),
                    F.when(F.size("_sets") > 1, F.lit("both"))
                    .otherwise(F.element_at("_sets", 1)).alias("dataset")))


def _num(name: str) -> str:
    return name.split("_")[-1]


def flag_columns(targets: list[str] = TARGET_COLS, exactly_k: int = 2) -> dict[str, Column]:
    """Combined flags in their documented order.

    * ``is_target_a_b``: either of a pair; ``is_target_abc``: any of a triple;
    * ``is_target_a_and_b``: both of a pair;
    * ``is_target_and_abc``: exactly ``exactly_k`` of a triple (2 by default,
      so all three gives 0; pass 3 for a true AND);
    * ``is_target_cnt``: number of targets bought.
    """
    t = {_num(c): F.col(c) for c in targets}
    flags: dict[str, Column] = {}
    for a, b in combinations(t, 2):
        flags[f"is_target_{a}_{b}"] = F.greatest(t[a], t[b])
    for tri in combinations(t, 3):
        flags[f"is_target_{''.join(tri)}"] = F.greatest(*[t[x] for x in tri])
    for a, b in combinations(t, 2):
        flags[f"is_target_{a}_and_{b}"] = F.least(t[a], t[b])
    for tri in combinations(t, 3):
        flags[f"is_target_and_{''.join(tri)}"] = \
            ((t[tri[0]] + t[tri[1]] + t[tri[2]]) == exactly_k).cast("int")
    total = t[_num(targets[0])]
    for c in targets[1:]:
        total = total + t[_num(c)]
    flags["is_target_cnt"] = total.cast("int")
    return flags


def with_flags(labels: DataFrame, exactly_k: int = 2) -> DataFrame:
    """Append every combined flag to a de-duplicated label panel in one projection."""
    flags = flag_columns(exactly_k=exactly_k)
    return labels.select("*", *[c.alias(n) for n, c in flags.items()])


def combined_flag_names(targets: list[str] = TARGET_COLS) -> list[str]:
    """Names of ``flag_columns`` in their order, without building any column."""
    nums = [_num(c) for c in targets]
    return ([f"is_target_{a}_{b}" for a, b in combinations(nums, 2)]
            + [f"is_target_{''.join(t)}" for t in combinations(nums, 3)]
            + [f"is_target_{a}_and_{b}" for a, b in combinations(nums, 2)]
            + [f"is_target_and_{''.join(t)}" for t in combinations(nums, 3)]
            + ["is_target_cnt"])


def history_flag_names(targets: list[str] = TARGET_COLS) -> list[str]:
    """The 22 flags summed by population totals and prior-purchase features."""
    names = combined_flag_names(targets)
    ors = [n for n in names if "_and_" not in n and n != "is_target_cnt"]
    ands = [n for n in names if n.startswith("is_target_") and "_and_" in n
            and not n.startswith("is_target_and_")]
    return [*targets, "is_target", *ors, *ands, "is_target_cnt"]


def ever_bought(labels: DataFrame, targets: list[str] = TARGET_COLS) -> DataFrame:
    """Per client, whether it ever took each product and any product."""
    return (labels.groupBy("client_id").agg(*[F.max(c).alias(f"ever_{c}") for c in targets])
            .withColumn("ever_is_target", F.greatest(*[F.col(f"ever_{c}") for c in targets])))


def duplicate_keys(stacked: DataFrame, targets: list[str] = TARGET_COLS) -> DataFrame:
    """Keys occurring more than once, their copy count, distinct label variants and origin."""
    return (stacked.groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(F.struct(*targets)).alias("variants"),
                 (F.count_distinct("dataset") > 1).alias("in_both"))
            .where(F.col("copies") > 1))


def label_balance(train: DataFrame, test: DataFrame) -> DataFrame:
    """Positives, negatives and positives per 100 negatives per dataset and label."""
    labels = [*TARGET_COLS, "is_target"]
    per_set = []
    for name, frame in (("train", train), ("test", test)):
        clean = clean_labels(frame)
        per_set.append(clean.agg(*[F.count_if(F.col(c) == 1).alias(f"p_{c}") for c in labels],
                                 *[F.count_if(F.col(c) == 0).alias(f"n_{c}") for c in labels])
                       .withColumn("dataset", F.lit(name)))
    wide = per_set[0].unionByName(per_set[1])
    stack = ", ".join(f"'{c}', p_{c}, n_{c}" for c in labels)
    long = wide.selectExpr("dataset", f"stack({len(labels)}, {stack}) as (label, positives, negatives)")
    return long.select(
        "dataset", "label",
        F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
        F.when(F.col("negatives") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("positives") * 100.0 / F.col("negatives")).alias("positives_per_100_negatives"))


def current_next_labels(labels: DataFrame, targets: list[str] = TARGET_COLS) -> DataFrame:
    """Each client-month's labels beside the same client's labels of the next month.

    Both sides carry the same client partitioning, so the self-join is one
    shuffle of the panel; the key of the next month is rebuilt from the month
    index, never by adding a month to a month-end date.
    """
    cur = labels.select("client_id", "mon", *[F.col(c).alias(f"cur_mon_{c}") for c in targets])
    nxt = labels.select(F.col("client_id").alias("_c"), F.col("mon").alias("_nmon"),
                        *[F.col(c).alias(f"next_mon_{c}") for c in targets])
    joined = cur.join(nxt, (cur.client_id == nxt._c)
                      & (nxt._nmon == month_end(month_index(cur.mon) + 1)), "left")
    return joined.select("client_id", "mon", *[f"cur_mon_{c}" for c in targets],
                         *[f"next_mon_{c}" for c in targets])

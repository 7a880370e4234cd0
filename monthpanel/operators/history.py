"""Purchase-history features per (client, report month).

All client features come from ONE pass over a per-client panel: the label rows
of a client, plus one "spine" row for every report month the client needs.
Window frames over the month index then give, for each spine row, exactly the
label rows with ``mon`` on or before the feature month's last day -- the
history.  The panel is partitioned by client only once; a client has at most
one label row per month, so partitions stay small however skewed the data.

Nothing here loops over months: months are data, and the plan has the same
size for one month or a hundred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthpanel.functions.calendar import (
    FIRST_FEATURE_MONTH, LAST_FEATURE_MONTH, OBSERVATION_START, lit_date, month_end,
    month_index, month_index_of, report_month,
)
from monthpanel.operators.labels import history_flag_names, with_flags
from monthpanel.sources.schemas import TARGET_COLS

RECENCY_LABELS = [*TARGET_COLS, "is_target"]
TRAILING_MONTHS = (1, 2, 3, 4, 5, 6)


def report_calendar(spark: SparkSession, first_month: str = FIRST_FEATURE_MONTH,
                    last_month: str = LAST_FEATURE_MONTH) -> DataFrame:
    """One row per feature month: its index ``m``, first and last day, and R."""
    lo, hi = month_index_of(first_month), month_index_of(last_month)
    return spark.range(lo, hi + 1).select(
        F.col("id").cast("int").alias("m"),
        F.make_date((F.col("id") / 12).cast("int"), (F.col("id") % 12 + 1).cast("int"), F.lit(1)).alias("month_start"),
        month_end(F.col("id")).alias("month_end"),
        report_month(F.col("id")).alias("report_next_end"),
    )


def client_month_spine(labels: DataFrame, first_month: str = FIRST_FEATURE_MONTH,
                       last_month: str = LAST_FEATURE_MONTH) -> DataFrame:
    """Every labelled client in every report month from its first label month on.

    Built with ``explode(sequence(...))`` per client -- no cross join -- so the
    work is proportional to the output.
    """
    lo, hi = month_index_of(first_month), month_index_of(last_month)
    first = labels.groupBy("client_id").agg(F.min("mon").alias("_first"))
    return (first.where(month_index(F.col("_first")) <= hi)
            .select("client_id", F.explode(F.sequence(F.greatest(month_index(F.col("_first")), F.lit(lo)),
                                                      F.lit(hi))).alias("_m"))
            .select("client_id", report_month(F.col("_m")).alias("report_next_end")))


def _panel(labels: DataFrame, first_month: str, last_month: str, gap_label: str) -> DataFrame:
    """Label rows and spine rows of each client, side by side on the month index.

    ``_gap`` carries, on label rows with ``gap_label`` = 0, the days since the
    client's previous such row (0 for the first); it is null elsewhere.
    """
    zero_order = Window.partitionBy("client_id").orderBy(F.unix_date("mon")) \
        .rangeBetween(Window.unboundedPreceding, -1)
    prev_zero = F.max(F.when(F.col(gap_label) == 0, F.col("mon"))).over(zero_order)
    label_rows = labels.select(
        "client_id", month_index(F.col("mon")).alias("_m"), "mon",
        *RECENCY_LABELS,
        (F.col("mon") == F.last_day("mon")).alias("_month_end"),
        F.when(F.col(gap_label) == 0, F.coalesce(F.datediff("mon", prev_zero), F.lit(0))).alias("_gap"),
        F.lit(False).alias("_spine"),
    )
    spine = client_month_spine(labels, first_month, last_month).select(
        "client_id", (month_index(F.col("report_next_end")) - 1).alias("_m"),
        F.lit(None).cast("date").alias("mon"),
        *[F.lit(None).cast("int").alias(c) for c in RECENCY_LABELS],
        F.lit(False).alias("_month_end"), F.lit(None).cast("int").alias("_gap"),
        F.lit(True).alias("_spine"),
    )
    return label_rows.unionByName(spine)


def _history() -> Window:
    return Window.partitionBy("client_id").orderBy("_m").rangeBetween(Window.unboundedPreceding, 0)


def _trailing(k: int) -> Window:
    return Window.partitionBy("client_id").orderBy("_m").rangeBetween(-(k - 1), 0)


def _r() -> Column:
    return month_end(F.col("_m") + 1)


def recency_columns() -> list[Column]:
    """days_first_buy_L / days_last_buy_L: days from first / last past purchase to R; 0 if none."""
    cols = []
    for lab in RECENCY_LABELS:
        bought = F.when(F.col(lab) == 1, F.col("mon"))
        cols.append(F.coalesce(F.datediff(_r(), F.min(bought).over(_history())), F.lit(0))
                    .cast("int").alias(f"days_first_buy_{lab}"))
        cols.append(F.coalesce(F.datediff(_r(), F.max(bought).over(_history())), F.lit(0))
                    .cast("int").alias(f"days_last_buy_{lab}"))
    return cols


def _lifetime_sum(c: str) -> Column:
    return F.coalesce(F.sum(F.col(c).cast("bigint")).over(_history()), F.lit(0)).cast("bigint")


def _total(sums: dict[str, Column]) -> Column:
    values = list(sums.values())
    total = values[0]
    for v in values[1:]:
        total = total + v
    return total


def lifetime_columns() -> list[Column]:
    """Past purchase months per product, their total and each product's share of it."""
    sums = {c: _lifetime_sum(c) for c in TARGET_COLS}
    total = _total(sums)
    cols = [s.alias(f"sum_{c}_by_all_period") for c, s in sums.items()]
    cols.append(total.cast("bigint").alias("sum_all_target_by_all_period"))
    for c, s in sums.items():
        cols.append(F.when(total == 0, F.lit(0.0)).otherwise(s / total)
                    .alias(f"prc_{c}by_all_trgs"))
    return cols


def rate_columns(origin: str = OBSERVATION_START) -> list[Column]:
    """Purchases per 30-day month from ``origin`` to the feature month's last day."""
    months = F.datediff(month_end(F.col("_m")), lit_date(origin)) / 30.0
    sums = {c: _lifetime_sum(c) for c in TARGET_COLS}
    total = _total(sums)
    cols = [F.try_divide(total.cast("double"), months).alias("mean_all_target_by_per_mon")]
    cols += [F.try_divide(s.cast("double"), months).alias(f"mean_{c}_by_per_mon") for c, s in sums.items()]
    return cols


def trailing_columns(months: tuple[int, ...] = TRAILING_MONTHS) -> list[Column]:
    """Purchases in the last K calendar month ends up to the feature month."""
    cols = []
    for c in TARGET_COLS:
        for k in months:
            v = F.sum(F.when(F.col("_month_end"), F.col(c).cast("bigint"))).over(_trailing(k))
            cols.append(F.coalesce(v, F.lit(0)).cast("bigint").alias(f"sum_{c}_by_{k}_mon"))
    return cols


def inactivity_columns() -> list[Column]:
    """max, min, mean and median of the day gaps between past non-purchase months."""
    g = F.col("_gap")
    return [
        F.coalesce(F.max(g).over(_history()), F.lit(0)).cast("int").alias("inactivity_max_days"),
        F.coalesce(F.min(g).over(_history()), F.lit(0)).cast("int").alias("inactivity_min_days"),
        F.coalesce(F.avg(g).over(_history()), F.lit(0.0)).alias("inactivity_mean_days"),
        F.coalesce(F.percentile(g, 0.5).over(_history()), F.lit(0.0)).cast("double").alias("inactivity_median_days"),
    ]


BLOCKS = {
    "recency": recency_columns,
    "lifetime": lifetime_columns,
    "rates": rate_columns,
    "trailing": trailing_columns,
    "inactivity": inactivity_columns,
}


def client_history(labels: DataFrame, blocks: tuple[str, ...] = tuple(BLOCKS),
                   first_month: str = FIRST_FEATURE_MONTH, last_month: str = LAST_FEATURE_MONTH,
                   gap_label: str = "target_1") -> DataFrame:
    """Per (client, R) history features of the chosen blocks, from clean labels.

    ``labels`` is a de-duplicated panel (``clean_labels``) with ``is_target``.
    """
    panel = _panel(labels, first_month, last_month, gap_label)
    cols = [c for b in blocks for c in BLOCKS[b]()]
    return (panel.select("client_id", _r().alias("report_next_end"), "_spine", *cols)
            .where(F.col("_spine")).drop("_spine"))


def prior_purchases(labels: DataFrame) -> DataFrame:
    """For every label row: ever / how often each of 22 flags occurred in earlier months."""
    flagged = with_flags(labels)
    names = history_flag_names()
    earlier = Window.partitionBy("client_id").orderBy(F.unix_date("mon")) \
        .rangeBetween(Window.unboundedPreceding, -1)
    return flagged.select(
        "client_id", "mon",
        *[F.coalesce(F.max(n).over(earlier), F.lit(0)).cast("int").alias(f"prebuy_{n}") for n in names],
        *[F.coalesce(F.sum(F.col(n).cast("bigint")).over(earlier), F.lit(0)).cast("bigint")
          .alias(f"cnt_prebuy_{n}") for n in names])


def population_month_totals(labels: DataFrame) -> DataFrame:
    """Per label month, the number of clients with each of the 22 flags."""
    flagged = with_flags(labels)
    return flagged.groupBy("mon").agg(*[F.sum(F.col(n).cast("bigint")).alias(f"sum_{n}")
                                        for n in history_flag_names()])


def population_lags(spark: SparkSession, totals: DataFrame, lags: dict[str, int] | None = None,
                    first_month: str = FIRST_FEATURE_MONTH, last_month: str = LAST_FEATURE_MONTH,
                    allow_future: bool = False) -> DataFrame:
    """Population totals of calendar months before each report month.

    ``lags`` maps a column prefix to how many months before R the totals are
    taken: 1 is the feature month M, 2 the month before it.  Shifts are by
    calendar month, so a report month after the last label month still gets
    the right totals, and a month without labels gives zeros.  Lags below 1
    look into R's own month or later and need ``allow_future``.
    """
    lags = lags or {"agg_premon_": 1, "agg_prepremon_": 2}
    if not allow_future and min(lags.values()) < 1:
        raise ValueError("lags below 1 use labels of the report month or later")
    value_cols = [c for c in totals.columns if c != "mon"]
    lo, hi = month_index_of(first_month), month_index_of(last_month)
    # Each month's totals are computed once and sent to every report month that
    # reads them: R = month + lag (as month indices of R's feature month + 1).
    fan = F.array(*[F.struct(F.lit(prefix).alias("prefix"), F.lit(lag).alias("lag")) for prefix, lag in lags.items()])
    fanned = (totals.where(F.col("mon") == F.last_day("mon"))
              .select(month_index(F.col("mon")).alias("_mi"), *value_cols, F.explode(fan).alias("_f"))
              .withColumn("m", F.col("_mi") + F.col("_f.lag") - 1)
              .where(F.col("m").between(lo, hi)))
    wide = fanned.groupBy("m").agg(*[F.max(F.when(F.col("_f.prefix") == prefix, F.col(c))).alias(f"{prefix}{c}")
                                     for prefix in lags for c in value_cols])
    cal = report_calendar(spark, first_month, last_month).select("m", "report_next_end")
    filled = [f"{p}{c}" for p in lags for c in value_cols]
    # At most one row per calendar month on each side: a bounded broadcast.
    return cal.join(F.broadcast(wide), "m", "left").fillna(0, subset=filled) \
        .select("report_next_end", *[F.col(c).cast("bigint").alias(c) for c in filled])


def label_history_features(spark: SparkSession, labels: DataFrame,
                           first_month: str = FIRST_FEATURE_MONTH,
                           last_month: str = LAST_FEATURE_MONTH, clients: DataFrame | None = None) -> DataFrame:
    """The 96-column purchase-history table: 52 client features and 44 population lags.

    With ``clients`` only these get rows; the population is still everybody.

    The population side has exactly one row per report month of the calendar,
    so broadcasting it is bounded by the calendar, not by the data.
    """
    own = labels if clients is None else labels.join(clients, "client_id", "left_semi")
    client = client_history(own, first_month=first_month, last_month=last_month)
    lags = population_lags(spark, population_month_totals(labels),
                           first_month=first_month, last_month=last_month)
    features = [c for c in client.columns if c not in ("client_id", "report_next_end")]
    return client.join(F.broadcast(lags), "report_next_end", "left") \
        .select("client_id", "report_next_end", *features, *[c for c in lags.columns if c != "report_next_end"])

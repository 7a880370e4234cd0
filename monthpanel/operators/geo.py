"""Location-visit features: cell traffic, client cell profiles and cell label statistics.

Raw visits are reduced once to visit counts per client, place and month -- the
largest table shrinks by the number of repeat visits -- and every window is
built from those counts: a month window is one month's counts, the half-year
window of feature month M sums the counts of months M-5..M.  Distinct visitors
and modes cannot be merged from monthly results, but they follow exactly from
the per-(client, cell) sums of the window.

The counts are then gathered by client, once.  Cell levels, windows, profiles
and the labels of the visitors are all worked out where the client's counts
lie, so the many rows of the windows are never moved.  One client with a tenth
of the visits is counted map-side first and arrives as one row per place and
month; a cell with a quarter of them is one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthpanel.functions.calendar import (
    FIRST_FEATURE_MONTH, LAST_FEATURE_MONTH, month_end, month_index, month_index_of, report_month,
)
from monthpanel.operators.stats import exact_median
from monthpanel.sources.schemas import GEO_LEVELS, TARGET_COLS

HALF_YEAR = 6
WINDOWS = ("month", "half_year")
SPREAD = 8  # partitions of counts for each partition of visits
CELL_IDS = 1 << 32  # cell ids are 32-bit numbers


def by_level(places: DataFrame, keep: list[str], levels: tuple[int, ...] = GEO_LEVELS) -> DataFrame:
    """Each row once per level, with ``keep``, cell_level and cell_id; null cells dropped."""
    stack = ", ".join(f"{lvl}, cast(geohash_{lvl} as bigint)" for lvl in levels)
    return (places.selectExpr(*keep, f"stack({len(levels)}, {stack}) as (cell_level, cell_id)")
            .where(F.col("cell_id").isNotNull())
            .withColumn("cell_level", F.col("cell_level").cast("int")))


def cell_visits(events: DataFrame, levels: tuple[int, ...] = GEO_LEVELS) -> DataFrame:
    """One row per visit and level: (client_id, event_time, cell_level, cell_id); null cells dropped."""
    return by_level(events, ["client_id", "event_time"], levels)


def monthly_counts(events: DataFrame, levels: tuple[int, ...] = GEO_LEVELS,
                   first_month: str = FIRST_FEATURE_MONTH, last_month: str = LAST_FEATURE_MONTH,
                   lookback: int = HALF_YEAR, **more: Column) -> DataFrame:
    """Visits per (client, level, cell, event month index ``em``) for months that feed the calendar.

    The calendar's overall bounds become a literal filter on the scan, so
    Parquet row groups outside the covered months are skipped.  ``more`` names
    further counts of the visits by ``event_time``.  Visits are counted by place,
    with its cells of all levels, before they are split by level.  The counts
    of a client lie in one partition, and the number of partitions follows the
    table, since the windows of the counts take far more memory than the counts.
    """
    lo, hi = month_index_of(first_month) - (lookback - 1), month_index_of(last_month)
    start = F.make_date(F.lit(lo // 12), F.lit(lo % 12 + 1), F.lit(1))
    stop = F.make_date(F.lit((hi + 1) // 12), F.lit((hi + 1) % 12 + 1), F.lit(1))
    scoped = events.where((F.col("event_time") >= start.cast("timestamp_ntz"))
                          & (F.col("event_time") < stop.cast("timestamp_ntz")))
    places = (scoped.groupBy("client_id", *[f"geohash_{level}" for level in levels], month_index(F.col("event_time")).alias("em"))
              .agg(F.count(F.lit(1)).alias("visits"), *[agg.alias(name) for name, agg in more.items()])
              .repartition(SPREAD * events.rdd.getNumPartitions(), "client_id"))
    return (by_level(places, ["client_id", "em", "visits", *more], levels).groupBy("client_id", "cell_level", "cell_id", "em")
            .agg(*[F.sum(c).alias(c) for c in ("visits", *more)]))


def _with_bounds(counts: DataFrame) -> DataFrame:
    """``counts`` with ``ended`` and ``tail``: all visits and none, unless they say otherwise."""
    if "tail" in counts.columns:
        return counts
    return counts.withColumn("ended", F.col("visits")).withColumn("tail", F.lit(0).cast("bigint"))


def _half_year_visits(fm: Column) -> Column:
    """Visits of the half-year up to ``fm``, from the counts ``past`` of its months."""
    return F.aggregate("past", F.lit(0).cast("bigint"), lambda total, row: total + (
        F.when(row["em"] == fm, row["ended"]).when(row["em"] > fm - HALF_YEAR, row["visits"])
        .when(row["em"] == fm - HALF_YEAR, row["tail"]).otherwise(0)))


def to_windows(counts: DataFrame, first_month: str = FIRST_FEATURE_MONTH, last_month: str = LAST_FEATURE_MONTH) -> DataFrame:
    """Visits of each client to each cell per window and feature month ``fm`` of the calendar.

    month: fm = em.  half_year: the six months up to fm.  Where ``counts`` has
    ``ended`` and ``tail``, only ``ended`` visits count in the month fm itself
    and ``tail`` visits of the month before the half-year are added.

    Each monthly row speaks for the feature months up to the next row of its
    client and cell, and adds up the few rows before it.  So a row is sorted
    once, before it is spread over the windows.
    """
    lo, hi = month_index_of(first_month), month_index_of(last_month)
    rows = Window.partitionBy("client_id", "cell_level", "cell_id").orderBy("em")
    near = _with_bounds(counts).select(
        "client_id", "cell_level", "cell_id", "em", "ended", F.lead("em").over(rows).alias("next"),
        F.collect_list(F.struct("em", "visits", "ended", "tail")).over(rows.rangeBetween(-HALF_YEAR, 0)).alias("past"))
    until = F.least(F.col("em") + HALF_YEAR, F.col("next") - 1)
    found = F.concat(
        F.array(F.struct(F.lit("month").alias("time_window"), F.col("em").alias("fm"), F.col("ended").alias("visits"))),
        F.transform(F.sequence("em", until), lambda fm: F.struct(
            F.lit("half_year").alias("time_window"), fm.alias("fm"), _half_year_visits(fm).alias("visits"))))
    return (near.select("client_id", "cell_level", "cell_id", F.inline(found))
            .where(F.col("fm").between(lo, hi) & (F.col("visits") > 0)))


def per_client_cell(windowed: DataFrame) -> DataFrame:
    """Visits of each client to each cell within a window: ``n``."""
    return windowed.select("client_id", "cell_level", "cell_id", "fm", "time_window", F.col("visits").alias("n"))


def beside_client(rows: DataFrame, table: DataFrame, key: Column, columns: list[str]) -> DataFrame:
    """Add ``columns`` of ``table``, which has one row per client and ``key``, to ``rows``; 0 where it has none.

    The few rows of a client in ``table`` travel as one map to where the client's ``rows`` lie.
    """
    held = (table.groupBy("client_id")
            .agg(F.map_from_entries(F.collect_list(F.struct(key, F.struct(*columns)))).alias("_held")).hint("shuffle_hash"))
    found = F.try_element_at(F.col("_held"), key)
    return rows.join(held, "client_id", "left").select(
        *rows.columns, *[F.coalesce(found[c], F.lit(0)).alias(c) for c in columns])


def cell_traffic(windowed_client_cell: DataFrame) -> DataFrame:
    """Per (level, cell, R, window): visits and distinct visitors."""
    return (windowed_client_cell.groupBy("cell_level", "cell_id", "fm", "time_window")
            .agg(F.sum("n").cast("bigint").alias("count_trx"), F.count(F.lit(1)).alias("uniq_clients"))
            .select("cell_level", "cell_id", report_month(F.col("fm")).alias("report_next_end"),
                    "time_window", "count_trx", "uniq_clients"))


def monthly_cell_traffic(counts: DataFrame, first_month: str = FIRST_FEATURE_MONTH,
                         last_month: str = LAST_FEATURE_MONTH) -> DataFrame:
    """``cell_traffic`` of the windows of ``counts``, without a row per client and window.

    A client is a visitor of a cell's half-years from the month of a visit until
    six months later, so each of its monthly counts only says when it joins and
    when it leaves.  Cells add these changes up, and no client id leaves its task.
    """
    lo, hi = month_index_of(first_month), month_index_of(last_month)
    visitor = Window.partitionBy("client_id", "cell_level", "cell_id").orderBy("em")
    joins = F.col("em") + F.when(F.col("ended") > 0, 0).otherwise(1)
    leaves = F.col("em") + HALF_YEAR + F.when(F.col("tail") > 0, 1).otherwise(0)
    stays = _with_bounds(counts).withColumn("leaves", leaves).withColumn(
        "joins", F.greatest(joins, F.lag("leaves").over(visitor)))
    none = F.lit(0).cast("bigint")

    def entry(em: Column, change: int, counted: bool = False) -> Column:
        sums = {c: F.col(c) if counted else none for c in ("visits", "ended", "tail")}
        here = F.when(F.col("ended") > 0, 1).otherwise(0) if counted else F.lit(0)
        return F.struct(em.alias("em"), *[v.alias(c) for c, v in sums.items()], here.alias("visitors"), F.lit(change).alias("change"))

    entries = F.array(entry(F.col("em"), 0, counted=True), entry(F.col("joins"), 1), entry(F.col("leaves"), -1))
    cells = (stays.select("cell_level", "cell_id", F.inline(entries)).groupBy("cell_level", "cell_id", "em")
             .agg(*[F.sum(c).alias(c) for c in ("visits", "ended", "tail", "visitors", "change")]))
    rows = Window.partitionBy("cell_level", "cell_id").orderBy("em")
    near = cells.select("cell_level", "cell_id", "em", "ended", "visitors", F.sum("change").over(rows).alias("staying"),
                        F.lead("em").over(rows).alias("next"),
                        F.collect_list(F.struct("em", "visits", "ended", "tail")).over(rows.rangeBetween(-HALF_YEAR, 0)).alias("past"))
    until = F.least(F.col("em") + HALF_YEAR, F.col("next") - 1)

    def window(name: str, fm: Column, visits: Column, clients: str) -> Column:
        return F.struct(F.lit(name).alias("time_window"), fm.alias("fm"), visits.alias("count_trx"), F.col(clients).alias("uniq_clients"))

    found = F.concat(F.array(window("month", F.col("em"), F.col("ended"), "visitors")),
                     F.transform(F.sequence("em", until), lambda fm: window("half_year", fm, _half_year_visits(fm), "staying")))
    return (near.select("cell_level", "cell_id", F.inline(found)).where(F.col("fm").between(lo, hi) & (F.col("uniq_clients") > 0))
            .select("cell_level", "cell_id", report_month(F.col("fm")).alias("report_next_end"),
                    "time_window", "count_trx", "uniq_clients"))


def legacy_counts(events: DataFrame, levels: tuple[int, ...] = GEO_LEVELS, first_month: str = FIRST_FEATURE_MONTH,
                  last_month: str = LAST_FEATURE_MONTH) -> DataFrame:
    """Monthly counts for windows with the legacy bounds.

    For feature month M, with E = M's last day at 00:00: the month window is
    [M's first day 00:00, E] and the half-year [E - 6 months - 1 day 00:00, E],
    both ends included.  So a month counts whole in all half-years but two: that
    which it ends (visits up to E) and that which its last days begin.
    """
    day = F.to_date("event_time")
    begins = F.date_sub(F.add_months(month_end(month_index(day) + HALF_YEAR), -HALF_YEAR), 1)
    return monthly_counts(events, levels, first_month, last_month, HALF_YEAR + 1,
                          ended=F.count_if(F.col("event_time") <= F.last_day(day).cast("timestamp_ntz")),
                          tail=F.count_if(day >= begins))


def legacy_windows(events: DataFrame, levels: tuple[int, ...] = GEO_LEVELS, first_month: str = FIRST_FEATURE_MONTH,
                   last_month: str = LAST_FEATURE_MONTH) -> DataFrame:
    """Visits assigned to windows with the legacy bounds, per client and cell."""
    return per_client_cell(to_windows(legacy_counts(events, levels, first_month, last_month), first_month, last_month))


def client_cell_shares(monthly: DataFrame) -> DataFrame:
    """Per client, R, level and visited cell: visits, cells visited, all visits and the share."""
    whole = Window.partitionBy("client_id", "em", "cell_level")
    totals = monthly.select("*", F.count(F.lit(1)).over(whole).alias("cnt_geo"),
                            F.sum("visits").over(whole).cast("bigint").alias("sum_geo_trx"))
    return totals.select(
        "client_id", report_month(F.col("em")).alias("report_next_end"), "cell_level", "cell_id",
        F.col("visits").cast("bigint").alias("freq"), "cnt_geo", "sum_geo_trx",
        (F.col("visits") / F.col("sum_geo_trx")).alias("prc_use"))


def ranked_cells(shares: DataFrame) -> DataFrame:
    """``rank`` of each cell by its share per client, R and level; smallest id wins ties."""
    order = Window.partitionBy("client_id", "report_next_end", "cell_level") \
        .orderBy(F.desc("freq"), F.asc("cell_id"))
    return shares.withColumn("rank", F.row_number().over(order))


def profile_aggregates(n: Column | None = None, cell: Column | None = None) -> list[Column]:
    """cnt, sum_ids, mode_cell (smallest id on a tie), nunique, cnt_mode over (cell, n) rows."""
    n = F.col("n") if n is None else n
    cell = F.col("cell_id") if cell is None else cell
    # One number, visits first, so that profiles form in a hash table instead of sorting all rows.
    best = F.max(n * CELL_IDS + (CELL_IDS // 2 - 1 - cell))
    return [
        F.sum(n).cast("bigint").alias("cnt"),
        F.sum(n * cell).cast("bigint").alias("sum_ids"),
        (CELL_IDS // 2 - 1 - best.bitwiseAND(F.lit(CELL_IDS - 1))).cast("bigint").alias("mode_cell"),
        F.count(F.lit(1)).alias("nunique"),
        F.shiftright(best, 32).cast("bigint").alias("cnt_mode"),
    ]


def client_geo_profile(windowed_client_cell: DataFrame) -> DataFrame:
    """Per client, R, window and level: visits, id sum, modal cell, distinct cells, modal share."""
    return (windowed_client_cell.groupBy("client_id", "fm", "time_window", "cell_level")
            .agg(*profile_aggregates())
            .select("client_id", report_month(F.col("fm")).alias("report_next_end"), "time_window",
                    "cell_level", "cnt", "sum_ids", "mode_cell", "nunique", "cnt_mode",
                    (F.col("cnt_mode") / F.col("cnt")).alias("prc_visit")))


def labels_at_month_end(labels: DataFrame, targets: list[str] = TARGET_COLS) -> DataFrame:
    """Label rows keyed by month index, month-end rows only: (client_id, M, target_1..4)."""
    return labels.where(F.col("mon") == F.last_day("mon")) \
        .select("client_id", month_index(F.col("mon")).alias("fm"), *targets)


def cell_label_stats(monthly: DataFrame, labels: DataFrame, targets: list[str] = TARGET_COLS) -> DataFrame:
    """Per (level, cell, R): visitors' labels of M as sum, median and sample variance, also per visitor.

    Labels are 0/1, so the median over the visitors follows exactly from how
    many of them have a 1: sorted values are zeros then ones.
    """
    return labelled_cell_stats(beside_client(monthly.withColumn("fm", F.col("em")), labels_at_month_end(labels, targets),
                                             F.col("fm"), targets), targets)


def labelled_cell_stats(visitors: DataFrame, targets: list[str] = TARGET_COLS) -> DataFrame:
    """``cell_label_stats`` of monthly counts that have their client's labels of the month beside them."""
    aggs = [F.sum("visits").cast("bigint").alias("count_trx"), F.count(F.lit(1)).alias("uniq_clients")]
    for c in targets:
        aggs += [F.sum(F.col(c).cast("double")).alias(f"cur_sum_{c}"),
                 F.coalesce(F.var_samp(F.col(c).cast("double")), F.lit(0.0)).alias(f"cur_var_{c}")]
    stats = visitors.groupBy("cell_level", "cell_id", F.col("em").alias("fm")).agg(*aggs)
    n = F.col("uniq_clients")
    k1, k2 = F.floor((n + 1) / 2), F.floor(n / 2) + 1

    def median(c: str) -> Column:
        zeros = n - F.col(f"cur_sum_{c}")
        return ((k1 > zeros).cast("double") + (k2 > zeros).cast("double")) / 2

    base = [f"cur_sum_{c}" for c in targets]
    medians = [median(c).alias(f"cur_median_{c}") for c in targets]
    variances = [f"cur_var_{c}" for c in targets]
    out = stats.select("cell_level", "cell_id", report_month(F.col("fm")).alias("report_next_end"),
                       "count_trx", "uniq_clients", *base, *medians, *variances)
    names = base + [f"cur_median_{c}" for c in targets] + variances
    return out.select("*", *[(F.col(c) / n).alias(f"{c}__by_clients") for c in names])


def rows_in_windows(counts: DataFrame, windows: tuple[str, ...] = WINDOWS,
               first_month: str = FIRST_FEATURE_MONTH, last_month: str = LAST_FEATURE_MONTH) -> DataFrame:
    """Each monthly row once per window it falls in, keyed by feature month ``fm``.

    month: fm = em.  half_year: fm in em..em+5.  Only fm inside the calendar is kept.
    """
    lo, hi = month_index_of(first_month), month_index_of(last_month)
    pairs = []
    if "month" in windows:
        pairs.append(F.array(F.struct(F.lit("month").alias("time_window"), F.col("em").alias("fm"))))
    if "half_year" in windows:
        pairs.append(F.transform(F.sequence(F.lit(0), F.lit(HALF_YEAR - 1)),
                                 lambda k: F.struct(F.lit("half_year").alias("time_window"),
                                                    (F.col("em") + k).alias("fm"))))
    keep = [c for c in counts.columns if c != "em"]
    return (counts.select(*keep, F.explode(F.concat(*pairs) if len(pairs) > 1 else pairs[0]).alias("_w"))
            .select(*keep, "_w.time_window", "_w.fm")
            .where(F.col("fm").between(lo, hi)))


def window_label_sums(labels: DataFrame, windows: tuple[str, ...] = WINDOWS,
                      first_month: str = FIRST_FEATURE_MONTH, last_month: str = LAST_FEATURE_MONTH,
                      targets: list[str] = TARGET_COLS) -> DataFrame:
    """Per client, M and window: each target summed over label rows whose mon is a month end in the window."""
    monthly = labels_at_month_end(labels, targets).withColumnRenamed("fm", "em")
    windowed = rows_in_windows(monthly, windows, first_month, last_month)
    return windowed.groupBy("client_id", "fm", "time_window").agg(
        *[F.sum(F.col(c).cast("bigint")).alias(c) for c in targets])


def cell_label_rates(windowed_client_cell: DataFrame, label_sums: DataFrame,
                     targets: list[str] = TARGET_COLS) -> DataFrame:
    """Level-4 cell popularity and product uptake of its visitors per window.

    Long form (cell, R, window) first; one conditional aggregation then puts
    the month columns beside the half-year ones, with zeros for cells that
    had no visit in the month.
    """
    lvl4 = windowed_client_cell.where(F.col("cell_level") == 4)
    window = F.col("fm") * 2 + F.when(F.col("time_window") == "month", 0).otherwise(1)
    y = beside_client(lvl4, label_sums, window, targets)
    long = y.groupBy("cell_id", "fm", "time_window").agg(
        F.sum("n").cast("bigint").alias("count_trx"), F.count(F.lit(1)).alias("uniq_clients"),
        *[F.sum(c).cast("bigint").alias(f"cur_sum_{c}") for c in targets])
    stats = ["count_trx", "uniq_clients", *[f"cur_sum_{c}" for c in targets]]
    wide_aggs = []
    for w, prefix in (("half_year", "pre_ftime_"), ("month", "pre_mon_")):
        picked = {s: F.max(F.when(F.col("time_window") == w, F.col(s))) for s in stats}
        wide_aggs += [picked[s].alias(f"{prefix}{s}") for s in stats]
    wide = long.groupBy("cell_id", "fm").agg(*wide_aggs).where(F.col("pre_ftime_count_trx").isNotNull())
    cols = []
    for prefix in ("pre_ftime_", "pre_mon_"):
        filled = {s: F.coalesce(F.col(f"{prefix}{s}"), F.lit(0)).cast("bigint") for s in stats}
        cols += [filled["count_trx"].alias(f"{prefix}count_trx"),
                 filled["uniq_clients"].alias(f"{prefix}uniq_clients"),
                 *[filled[f"cur_sum_{c}"].alias(f"{prefix}cur_sum_{c}") for c in targets],
                 filled["uniq_clients"].alias(f"{prefix}cur_uniq_clients"),
                 *[F.coalesce(F.try_divide(filled[f"cur_sum_{c}"], filled["uniq_clients"]), F.lit(0.0))
                   .alias(f"{prefix}cur_sum_{c}__by_clients") for c in targets]]
    return wide.select(F.col("cell_id").alias("geohash_4"),
                       report_month(F.col("fm")).alias("report_next_end"), *cols)


def top_cell_enrichment(monthly: DataFrame, labels: DataFrame, targets: list[str] = TARGET_COLS) -> DataFrame:
    """Traffic and uptake, in the month, of each client's most visited level-4 cell."""
    lvl4 = monthly.where(F.col("cell_level") == 4).select("client_id", "cell_id", F.col("em").alias("fm"),
                                                          F.col("visits").alias("n"))
    modes = lvl4.groupBy("client_id", "fm").agg(*profile_aggregates()[2:3])
    y = beside_client(lvl4, labels_at_month_end(labels, targets), F.col("fm"), targets)
    cells = y.groupBy("cell_id", "fm").agg(
        F.sum("n").cast("bigint").alias("count_trx"), F.count(F.lit(1)).alias("uniq_clients"),
        *[F.sum(F.col(c).cast("bigint")).alias(f"cur_sum_{c}") for c in targets])
    joined = modes.join(cells, (modes.mode_cell == cells.cell_id) & (modes.fm == cells.fm))
    return joined.select(
        "client_id", report_month(modes.fm).alias("report_next_end"),
        F.col("mode_cell").alias("mode_geohash_4"), "count_trx", "uniq_clients",
        *[f"cur_sum_{c}" for c in targets],
        *[(F.col(f"cur_sum_{c}") / F.col("uniq_clients")).alias(f"cur_sum_{c}__by_clients") for c in targets])


PROFILE_STATS = ["cnt", "sum_ids", "mode_cell", "nunique", "cnt_mode", "prc_visit"]


def geo_feature_block(events: DataFrame, labels: DataFrame, sample: DataFrame) -> DataFrame:
    """The 58 location features per sampled (client_id, report_next_end).

    Visits are first restricted to the sampled (client, R) pairs (a semi-join
    on the pre-aggregated counts), then: 18 month and 18 half-year profile
    columns (six statistics at three levels) and 22 statistics of the
    client's most visited level-4 cell of the month, over sampled visitors.
    """
    keys = sample.select("client_id", (month_index(F.col("report_next_end")) - 1).alias("fm")).distinct()
    counts = monthly_counts(events).join(keys.select("client_id").distinct(), "client_id", "left_semi")
    months = keys.withColumn("wanted", F.lit(1))
    sampled = (beside_client(per_client_cell(to_windows(counts)), months, F.col("fm"), ["wanted"])
               .where("wanted = 1").drop("wanted"))
    profile = client_geo_profile(sampled)
    wide_aggs = []
    for w, prefix in (("month", "geo_"), ("half_year", "ftime_geo_")):
        for lvl in GEO_LEVELS:
            for s in PROFILE_STATS:
                wide_aggs.append(F.max(F.when((F.col("time_window") == w) & (F.col("cell_level") == lvl),
                                              F.col(s))).alias(f"{prefix}{s}_geohash_{lvl}"))
    wide = profile.groupBy("client_id", "report_next_end").agg(*wide_aggs)
    rates = cell_label_rates(sampled, window_label_sums(labels))
    features = (wide.join(rates, (wide.geo_mode_cell_geohash_4 == rates.geohash_4)
                          & (wide.report_next_end == rates.report_next_end), "left")
                .drop(rates.report_next_end).drop("geohash_4"))
    spine = keys.select("client_id", report_month(F.col("fm")).alias("report_next_end"))
    return spine.join(features, ["client_id", "report_next_end"], "left")


MAIN_CELL_STATS = {"cnt_mode": "freq", "nunique": "cnt_geo", "cnt": "sum_geo_trx", "prc_visit": "prc_use"}


def top_cells_filled(profile: DataFrame) -> DataFrame:
    """Each client's main cell of the half-year (``_ftime``) beside that of the month.

    ``profile`` is a ``client_geo_profile`` of one level.  A client without a
    visit in the month gets the median of the report month's other clients in
    each statistic, but no cell.
    """
    keys = ["client_id", "report_next_end"]

    def window(name: str, suffix: str, kind: str | None) -> DataFrame:
        stats = [F.col(c).cast(kind) if kind else F.col(c) for c in MAIN_CELL_STATS]
        return profile.where(F.col("time_window") == name).select(
            *keys, F.col("mode_cell").alias(f"geohash_4{suffix}"),
            *[c.alias(f"{n}{suffix}") for c, n in zip(stats, MAIN_CELL_STATS.values())])

    month = window("month", "", "double")
    names = list(MAIN_CELL_STATS.values())
    long = month.select("report_next_end", F.explode(F.array(*[F.struct(F.lit(n).alias("stat"), F.col(n).alias("value"))
                                                              for n in names])).alias("s")).select("report_next_end", "s.*")
    medians = (exact_median(long, "value", ["report_next_end", "stat"]).groupBy("report_next_end")
               .pivot("stat", names).agg(F.first("median"))
               .select("report_next_end", *[F.col(n).alias(f"median_{n}") for n in names]))
    # One row per report month.
    joined = window("half_year", "_ftime", None).join(month, keys, "left").join(F.broadcast(medians), "report_next_end", "left")
    return joined.select(*keys, "geohash_4_ftime", *[f"{n}_ftime" for n in names], "geohash_4",
                         *[F.coalesce(n, f"median_{n}").alias(n) for n in names])


def legacy_label_sums(labels: DataFrame, first_month: str = FIRST_FEATURE_MONTH, last_month: str = LAST_FEATURE_MONTH,
                      targets: list[str] = TARGET_COLS) -> DataFrame:
    """Per client, M and window: each target summed over label rows dated inside the window's legacy bounds."""
    em, e = month_index(F.col("mon")), month_end(F.col("fm"))
    spread = (labels.select("client_id", "mon", *targets, F.explode(F.sequence(em, em + HALF_YEAR)).alias("fm"))
              .where(F.col("fm").between(month_index_of(first_month), month_index_of(last_month)) & (F.col("mon") <= e)))
    names = F.array_compact(F.array(F.when(em == F.col("fm"), "month"),
                                    F.when(F.col("mon") >= F.date_sub(F.add_months(e, -HALF_YEAR), 1), "half_year")))
    return (spread.withColumn("time_window", F.explode(names)).groupBy("client_id", "fm", "time_window")
            .agg(*[F.sum(F.col(c).cast("bigint")).alias(c) for c in targets]))


def legacy_geo_features(events: DataFrame, labels: DataFrame) -> DataFrame:
    """The 58 location features of every client with a visit in the half-year, under the legacy window bounds.

    A level without cells in a window counts 0; a month without any visit is null.
    """
    keys = ["client_id", "report_next_end"]
    # Level 0 is one cell for the whole world: it tells a window without visits from one without cells.
    windowed = legacy_windows(events.withColumn("geohash_0", F.lit(0)), (0, *GEO_LEVELS))
    profile = client_geo_profile(windowed)
    stats = {"cnt": "cnt", "sum_ids": "sum", "mode_cell": "mode", "nunique": "nunique", "cnt_mode": "cnt_mode", "prc_visit": "prc_visit"}

    def at(window: str, level: int, stat: str) -> Column:
        return F.max(F.when((F.col("time_window") == window) & (F.col("cell_level") == level), F.col(stat)))

    columns = [at("month", 4, "mode_cell").alias("main_cell")]
    for window, prefix in (("half_year", "ftime_geo_"), ("month", "")):
        there = at(window, 0, "cnt").isNotNull()
        columns += [F.when(there, F.coalesce(at(window, level, stat), F.lit(0))).alias(f"{prefix}{name}_geohash_{level}")
                    for level in GEO_LEVELS for stat, name in stats.items()]
    wide = profile.groupBy(*keys).agg(*columns)
    rates = cell_label_rates(windowed, legacy_label_sums(labels)).withColumnsRenamed({"geohash_4": "cell", "report_next_end": "at"})
    return (wide.join(rates, (F.col("main_cell") == F.col("cell")) & (F.col("report_next_end") == F.col("at")), "left")
            .drop("main_cell", "cell", "at"))

"""Location jobs: cell traffic, client cell profiles, label statistics of cells, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from monthpanel.functions.calendar import month_index, report_month
from monthpanel.operators import geo
from monthpanel.operators.labels import clean_labels
from monthpanel.operators.stats import exact_median
from monthpanel.plans.common import clean_all_labels, labels_train, materialise
from monthpanel.plans.sampling_jobs import build_training_sample
from monthpanel.session import fresh_output
from monthpanel.sources.schemas import GEO_LEVELS, TARGET_COLS
from monthpanel.sources.tables import read_table, write_csv


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "geo_events")


def _windowed(spark: SparkSession, tables_dir: str, levels: tuple[int, ...] = GEO_LEVELS) -> DataFrame:
    counts = geo.monthly_counts(_events(spark, tables_dir), levels)
    return geo.per_client_cell(geo.to_windows(counts))


def _month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.monthly_counts(_events(spark, tables_dir), lookback=1)


def cell_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of the calendar year and distinct visitors per cell level, cell, report month and window."""
    return geo.monthly_cell_traffic(_month_counts(spark, tables_dir))


def cell_traffic_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell visits and visitors with the legacy window bounds."""
    return geo.monthly_cell_traffic(geo.legacy_counts(_events(spark, tables_dir)))


def client_cell_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client, report month, level and cell: visits and the cell's share of the client's visits."""
    return geo.client_cell_shares(_month_counts(spark, tables_dir))


def client_geo_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client, report month, window and level: visits, id sum, modal cell, distinct cells, modal share."""
    return geo.client_geo_profile(_windowed(spark, tables_dir))


def client_geo_profile_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client profiles over the legacy window bounds (month and half-year ending at 00:00 of
    the month's last day, half-year starting a day early), for comparing with features
    built under that convention."""
    return geo.client_geo_profile(geo.legacy_windows(_events(spark, tables_dir)))


def cell_label_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors' labels from the training file only; other visitors count as 0."""
    return geo.cell_label_stats(_month_counts(spark, tables_dir), clean_labels(labels_train(spark, tables_dir)))


def cell_label_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level-4 cell traffic and visitors' label sums for the month and half-year windows."""
    sums = geo.window_label_sums(clean_all_labels(spark, tables_dir))
    return geo.cell_label_rates(_windowed(spark, tables_dir, levels=(4,)), sums)


def top_cell_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic and uptake of each client's most visited level-4 cell of the month."""
    return geo.top_cell_enrichment(_month_counts(spark, tables_dir), clean_all_labels(spark, tables_dir))


def geo_input_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, clients, time range and exact medians of cells per client and visits per cell."""
    ev = _events(spark, tables_dir)
    overall = ev.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("client_id").alias("n_clients"),
                     F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))
    per_client = ev.groupBy("client_id").agg(F.count_distinct("geohash_6").alias("cells"))
    per_cell = ev.where(F.col("geohash_6").isNotNull()).groupBy("geohash_6").agg(F.count(F.lit(1)).alias("visits"))
    m1 = exact_median(per_client, "cells", [], out="median_cells_per_client")
    m2 = exact_median(per_cell, "visits", [], out="median_visits_per_cell")
    one = F.lit(0)
    return (overall.withColumn("_k", one).join(m1.withColumn("_k", one), "_k", "left")
            .join(m2.withColumn("_k", one), "_k", "left").drop("_k"))


def approx_geo_profile(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Exact row and client counts; medians from the quantile sketch (rank error 1/accuracy)."""
    ev = _events(spark, tables_dir)
    overall = ev.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("client_id").alias("n_clients"))
    per_client = ev.groupBy("client_id").agg(F.count_distinct("geohash_6").alias("cells"))
    per_cell = ev.where(F.col("geohash_6").isNotNull()).groupBy("geohash_6").agg(F.count(F.lit(1)).alias("visits"))
    m1 = per_client.agg(F.percentile_approx("cells", 0.5, accuracy).cast("double")
                        .alias("approx_median_cells_per_client"))
    m2 = per_cell.agg(F.percentile_approx("visits", 0.5, accuracy).cast("double")
                      .alias("approx_median_visits_per_cell"))
    one = F.lit(0)
    return (overall.withColumn("_k", one).join(m1.withColumn("_k", one), "_k", "left")
            .join(m2.withColumn("_k", one), "_k", "left").drop("_k"))


def approx_cell_uniq_clients(spark: SparkSession, tables_dir: str, log_entries: int = 14) -> DataFrame:
    """Exact visits and approximate distinct visitors per cell, level and month, in one scan.

    A theta sketch holds up to 2^``log_entries`` visitors of a cell exactly and
    the smallest hashes of more; its standard error is then below 1 %.  Sketches
    merge before the shuffle, and the estimate does not depend on row order.
    """
    return (geo.cell_visits(_events(spark, tables_dir).where(F.year("event_time") == 2022))
            .groupBy("cell_level", "cell_id", month_index(F.col("event_time")).alias("fm"))
            .agg(F.count(F.lit(1)).alias("count_trx"),
                 F.theta_sketch_estimate(F.theta_sketch_agg("client_id", log_entries)).cast("double").alias("n"))
            .select("cell_level", "cell_id", report_month(F.col("fm")).alias("report_next_end"), "count_trx",
                    F.col("n").alias("approx_uniq_clients")))


def visit_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of visits per client; every bin present, the maximum in the last bin."""
    per_client = _events(spark, tables_dir).groupBy("client_id").agg(F.count(F.lit(1)).alias("x"))
    bounds = per_client.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).withColumn("_k", F.lit(0))
    w = (F.col("hi") - F.col("lo")) / bins
    binned = per_client.withColumn("_k", F.lit(0)).join(bounds, "_k").select(
        F.when(F.col("hi") == F.col("lo"), F.lit(0))
        .otherwise(F.least(F.floor((F.col("x") - F.col("lo")) / w), F.lit(bins - 1))).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("clients"))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"), F.lit(0).alias("_k")).join(bounds, "_k")
    return (frame.join(counts, "bin", "left")
            .select("bin", (F.col("lo") + F.col("bin") * w).cast("double").alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * w).cast("double").alias("upper"),
                    F.coalesce(F.col("clients"), F.lit(0)).cast("bigint").alias("clients")))


def monthly_geo_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write cell label stats, client cell shares and top cells per level as nine headed CSV tables.

    The visits are read once.  A client's monthly counts get their shares, ranks
    and labels where they lie and are stored that way, so that the tables are
    written from them without another shuffle of clients' rows.
    Returns each table's name, level, folder and number of rows, as counted while it was written.
    """
    labels = geo.labels_at_month_end(clean_labels(labels_train(spark, tables_dir)))
    monthly = _month_counts(spark, tables_dir)
    ranked = geo.ranked_cells(geo.client_cell_shares(monthly))
    month = month_index(F.col("report_next_end")) - 1
    labelled = geo.beside_client(ranked.withColumn("fm", month), labels, F.col("fm"), TARGET_COLS)
    stored = materialise(spark, labelled, "monthly_cell_counts", partition_by=["cell_level"])
    base = fresh_output(spark, "monthly_geo_tables")
    written = []
    for level in GEO_LEVELS:
        rows = stored.where(F.col("cell_level") == level)
        shares = rows.drop("rank", "fm", *TARGET_COLS)
        stats = geo.labelled_cell_stats(rows.withColumnsRenamed({"fm": "em", "freq": "visits"}))
        for name, table in (("cell_stats", stats), ("client_shares", shares),
                            ("top_cells", shares.where(rows["rank"] == 1))):
            seen = Observation()
            path = write_csv(table.drop("cell_level").observe(seen, F.count(F.lit(1)).alias("rows")), f"{base}/{name}_{level}")
            written.append((name, level, path, seen.get["rows"]))
    return spark.createDataFrame(written, "table string, cell_level int, path string, rows long")


def geo_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 58 location features per sampled (client, R), written partitioned by report month."""
    sample = build_training_sample(spark, tables_dir)
    out = geo.geo_feature_block(_events(spark, tables_dir), clean_all_labels(spark, tables_dir), sample)
    return materialise(spark, out, "geo_features", partition_by=["report_next_end"])


def geo_features_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 58 location features under the legacy window bounds, written partitioned by report month."""
    out = geo.legacy_geo_features(_events(spark, tables_dir), clean_all_labels(spark, tables_dir))
    return materialise(spark, out, "geo_features_legacy", partition_by=["report_next_end"])


def client_top_cells_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's main level-4 cell of the month and of the half-year, months without visits filled with medians."""
    profile = geo.client_geo_profile(_windowed(spark, tables_dir, levels=(4,)))
    return geo.top_cells_filled(materialise(spark, profile, "main_cells"))

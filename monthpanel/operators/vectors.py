"""Embedding features: centroid similarity, chunk statistics, trajectories and per-group PCA.

Vectors are ``array<float>`` columns.  Element-wise means and sums go through
``pyspark.ml.stat.Summarizer`` on ML vectors, a JVM aggregate with map-side
partial aggregation, so a client with a third of all dialogs still costs one
partial vector per input partition.  Python runs only where the maths has no
SQL form -- the distance tiles of pairwise distances and the per-group PCA --
and there it works on Arrow batches with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthpanel.functions.calendar import (
    FIRST_FEATURE_MONTH, LAST_FEATURE_MONTH, month_index, month_index_of, report_month,
    report_month_of_time,
)
from monthpanel.functions.vectors import (
    array_moments, array_sum, chunks, cosine, element_stats, euclidean, norm,
)
from monthpanel.sources.schemas import TARGET_COLS

CENTROID_LABELS = [*TARGET_COLS, "is_target"]
REL_EPS = 1e-6


def with_report_month(dialogs: DataFrame, time_col: str = "event_time") -> DataFrame:
    """R of each event: the last day of the month after its month."""
    return dialogs.withColumn("report_next_end", report_month_of_time(F.col(time_col)))


def report_month_counts(dialogs: DataFrame, vec_col: str = "embedding") -> DataFrame:
    """Dialogs and null embeddings per client and report month."""
    return with_report_month(dialogs).groupBy("client_id", "report_next_end").agg(
        F.count(F.lit(1)).alias("dialogs"), F.count_if(F.col(vec_col).isNull()).alias("null_embeddings"))


def mean_event_gap(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Mean seconds between consecutive events = (latest - earliest) / (n - 1); null for one.

    The span is taken on the naive timestamps themselves, so the session time
    zone (and its daylight-saving shifts) never enters.
    """
    spans = events.groupBy("client_id").agg(F.count(F.lit(1)).alias("n_dialogs"),
                                            F.min(time_col).alias("_lo"), F.max(time_col).alias("_hi"))
    micros = F.timestamp_diff("MICROSECOND", F.col("_lo"), F.col("_hi"))
    return spans.select("client_id", "n_dialogs",
                        F.when(F.col("n_dialogs") > 1, micros / 1e6 / (F.col("n_dialogs") - 1))
                        .alias("mean_gap_seconds"))


def part_stats(vectors: DataFrame, vec_col: str, size: int, keys: list[str]) -> DataFrame:
    """Statistics of the whole vector (part 0) and of each ``size``-value chunk (parts 1..)."""
    v = F.col(vec_col).cast("array<double>")
    parts = F.concat(F.array(v), chunks(v, size))
    exploded = vectors.where(F.col(vec_col).isNotNull()) \
        .select(*keys, F.posexplode(parts).alias("part", "_p")) \
        .withColumn("_m", array_moments(F.col("_p")))
    return exploded.select(*keys, "part", *element_stats(F.col("_p"), F.col("_m"), prefix="", median=True)) \
        .select(*keys, "part", *[F.col(s).alias(f"{s}_value") for s in ("min", "max", "sum", "std", "mean", "median")])


def labelled_keys(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct (client, R) keys of ``vectors`` that have a label row with mon = R."""
    keys = vectors.select("client_id", "report_next_end").distinct()
    lab = labels.select("client_id", F.col("mon").alias("report_next_end"), *CENTROID_LABELS)
    return keys.join(lab, ["client_id", "report_next_end"])


def label_rows(vectors: DataFrame, labels: DataFrame, vec_col: str) -> DataFrame:
    """Vectors joined to the label of their report month (inner join); unlabelled vectors drop out."""
    lab = labels.select("client_id", F.col("mon").alias("report_next_end"), *CENTROID_LABELS)
    return vectors.where(F.col(vec_col).isNotNull()).join(lab, ["client_id", "report_next_end"])


def _label_class_rows(rows: DataFrame, vec_col: str, by: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(lab).alias("label"), F.col(lab).cast("int").alias("class"))
                      for lab in CENTROID_LABELS])
    return rows.select(*by, F.explode(pairs).alias("_lc"), array_to_vector(F.col(vec_col)).alias("_v")) \
        .select(*by, "_lc.label", "_lc.class", "_v")


def class_centroids(rows: DataFrame, vec_col: str, by: list[str] | None = None) -> DataFrame:
    """Per label and class (and ``by`` keys): row count and element-wise mean vector (double)."""
    by = by or []
    return (_label_class_rows(rows, vec_col, by)
            .groupBy(*by, "label", "class")
            .agg(F.count(F.lit(1)).alias("n_rows"), Summarizer.mean(F.col("_v")).alias("_c"))
            .select(*by, "label", "class", "n_rows", vector_to_array(F.col("_c")).alias("centroid")))


def wide_centroids(centroids: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row (per ``by`` key) holding good/bad centroids of every label and their norms."""
    by = by or []
    aggs = []
    for lab in CENTROID_LABELS:
        for cls, tag in ((1, "good"), (0, "bad")):
            pick = F.first(F.when((F.col("label") == lab) & (F.col("class") == cls), F.col("centroid")),
                           ignorenulls=True)
            aggs.append(pick.alias(f"_c_{lab}_{tag}"))
    grouped = centroids.groupBy(*by) if by else centroids.groupBy(F.lit(0).alias("_k"))
    wide = grouped.agg(*aggs)
    return wide.select("*", *[norm(F.col(f"_c_{lab}_{tag}")).alias(f"_n_{lab}_{tag}")
                              for lab in CENTROID_LABELS for tag in ("good", "bad")])


def _suffix(lab: str) -> str:
    return "" if lab == "is_target" else f"_{lab}"


def cosine_columns(vec: Column, vec_norm: Column) -> list[Column]:
    """Cosine of the row vector to the good and bad centroid of every label."""
    return [cosine(vec, F.col(f"_c_{lab}_{tag}"), vec_norm, F.col(f"_n_{lab}_{tag}")).alias(f"cos_sim_{lab}_{tag}")
            for lab in CENTROID_LABELS for tag in ("good", "bad")]


def centroid_features(rows: DataFrame, vec_col: str, centroids_wide: DataFrame, keys: list[str],
                      by: list[str] | None = None) -> DataFrame:
    """Score each row against the centroids of its ``by`` group (or the one global set).

    The wide centroid table has one row per ``by`` key -- at most one row per
    report month -- so the broadcast is bounded by the calendar, not by the data.
    """
    by = by or []
    v = F.col(vec_col).cast("array<double>")
    scored = rows.select(*keys, *[b for b in by if b not in keys], v.alias("_vec"))
    if by:
        joined = scored.join(F.broadcast(centroids_wide), by, "left")
    else:
        joined = scored.withColumn("_k", F.lit(0)).join(F.broadcast(centroids_wide), "_k", "left")
    with_norm = joined.withColumn("_vn", norm(F.col("_vec")))
    return _with_contrasts(with_norm.select(*keys, *cosine_columns(F.col("_vec"), F.col("_vn"))), keys)


def _with_contrasts(scored: DataFrame, keys: list[str]) -> DataFrame:
    """dist / diff / rel of each label's bad and good cosine, and row-wise summaries of each side."""
    cos_names = [f"cos_sim_{lab}_{tag}" for lab in CENTROID_LABELS for tag in ("good", "bad")]
    extra = []
    for lab in CENTROID_LABELS:
        good, bad = F.col(f"cos_sim_{lab}_good"), F.col(f"cos_sim_{lab}_bad")
        extra += [F.abs(bad - good).alias(f"dist{_suffix(lab)}"), (bad - good).alias(f"diff{_suffix(lab)}"),
                  F.try_divide(bad, good + F.lit(REL_EPS)).alias(f"rel{_suffix(lab)}")]
    for tag in ("good", "bad"):
        vals = F.array_compact(F.array(*[F.col(f"cos_sim_{lab}_{tag}") for lab in CENTROID_LABELS]))
        total = F.when(F.size(vals) > 0, array_sum(vals))
        extra += [(total / F.size(vals)).alias(f"{tag}_mean"),
                  F.array_max(vals).alias(f"{tag}_max"), F.array_min(vals).alias(f"{tag}_min"),
                  total.alias(f"{tag}_sum")]
    return scored.select(*keys, *cos_names, *extra)


def point_in_time_centroids(rows: DataFrame, vec_col: str, report_months: DataFrame) -> DataFrame:
    """For every report month R, centroids fitted on rows whose report month is before R.

    Monthly partial sums (count and vector sum per label and class) are
    exploded to every later report month present in ``report_months`` and
    summed: months x months x 10 partial rows, bounded by the calendar.
    """
    parts = (_label_class_rows(rows, vec_col, ["report_next_end"])
             .groupBy("report_next_end", "label", "class")
             .agg(F.count(F.lit(1)).alias("_n"), Summarizer.sum(F.col("_v")).alias("_s"))
             .withColumnRenamed("report_next_end", "_fit_month"))
    targets = report_months.select("report_next_end").distinct()
    later = parts.join(F.broadcast(targets), F.col("_fit_month") < F.col("report_next_end"))
    return (later.groupBy("report_next_end", "label", "class")
            .agg(F.sum("_n").alias("n_rows"), Summarizer.sum(F.col("_s")).alias("_t"))
            .select("report_next_end", "label", "class", "n_rows",
                    F.transform(vector_to_array(F.col("_t")), lambda x: x / F.col("n_rows")).alias("centroid")))


def dialog_centroid_block(dialogs: DataFrame, labels: DataFrame, vec_col: str = "embedding",
                          clients: DataFrame | None = None) -> DataFrame:
    """Per (client, R): mean cosine of the month's dialogs to buyer / non-buyer centroids
    fitted only on labelled dialogs of earlier report months.

    Scoring needs no label of its own, so clients to be scored get the block
    too; fitting never sees R's month or later.  With ``clients`` only their
    dialogs are scored; the centroids are still those of everybody.
    """
    dialogs_r = with_report_month(dialogs).where(F.col(vec_col).isNotNull())
    fitted = label_rows(dialogs_r, labels, vec_col)
    cents = point_in_time_centroids(fitted, vec_col, dialogs_r)
    wide = wide_centroids(cents, by=["report_next_end"])
    if clients is not None:
        dialogs_r = dialogs_r.join(clients, "client_id", "left_semi")
    scored = centroid_features(dialogs_r, vec_col, wide, ["client_id", "report_next_end"], by=["report_next_end"])
    names = [f"cos_sim_{lab}_{tag}" for lab in CENTROID_LABELS for tag in ("good", "bad")]
    return scored.groupBy("client_id", "report_next_end").agg(
        *[F.avg(n).alias(f"dlg_centroid_{n}") for n in names])


# ---------------------------------------------------------------- windows


def scoped_vectors(dialogs: DataFrame, vec_col: str = "embedding", first_month: str = FIRST_FEATURE_MONTH,
                   last_month: str = LAST_FEATURE_MONTH, distinct: bool = False) -> DataFrame:
    """Non-null vectors of events inside the calendar, with their event month ``em``."""
    lo, hi = month_index_of(first_month), month_index_of(last_month)
    out = dialogs.where(F.col(vec_col).isNotNull()) \
        .select("client_id", "event_time", F.col(vec_col).alias("vec"), month_index(F.col("event_time")).alias("em")) \
        .where(F.col("em").between(lo, hi))
    return out.dropDuplicates(["client_id", "event_time", "vec"]) if distinct else out


def _tag_month(name: str):
    """Lambda for ``transform``: a month index -> struct(time_window, fm)."""
    return lambda m: F.struct(F.lit(name).alias("time_window"), m.alias("fm"))


def explode_windows(df: DataFrame, windows: dict[str, int | None], last_month: str = LAST_FEATURE_MONTH,
                    first_month: str = FIRST_FEATURE_MONTH, month_col: str = "em") -> DataFrame:
    """Rows once per window containing their month: ``{"name": span}``; span None = expanding.

    One explode of (window, feature month) pairs per row, so the input is
    computed once for all windows.
    """
    lo, hi = month_index_of(first_month), month_index_of(last_month)
    pairs = []
    for name, span in windows.items():
        top = F.lit(hi) if span is None else F.least(F.col(month_col) + (span - 1), F.lit(hi))
        pairs.append(F.transform(F.sequence(F.col(month_col), F.greatest(top, F.col(month_col))),
                                 _tag_month(name)))
    arr = F.concat(*pairs) if len(pairs) > 1 else pairs[0]
    return (df.select("*", F.explode(arr).alias("_w"))
            .select(*df.columns, "_w.time_window", "_w.fm")
            .where(F.col("fm").between(lo, hi)))


CHUNK_STATS = ["min", "max", "sum", "std", "mean"]
CHUNK_AGGS = ["min", "max", "mean", "sum"]


def chunk_rollup(dialogs: DataFrame, size: int = 64, vec_col: str = "embedding") -> DataFrame:
    """Chunk statistics per dialog, rolled up per client, R, window and chunk.

    Each dialog's chunk statistics are computed once, before the window
    explode, so the half-year window multiplies 5 numbers per chunk, not
    the vector.
    """
    vecs = scoped_vectors(dialogs, vec_col, first_month=_back(FIRST_FEATURE_MONTH, 5))
    per_chunk = vecs.select("client_id", "em", F.posexplode(chunks(F.col("vec").cast("array<double>"), size))
                            .alias("chunk", "_c")) \
        .withColumn("_m", array_moments(F.col("_c"))) \
        .select("client_id", "em", "chunk", *element_stats(F.col("_c"), F.col("_m"), median=False))
    windowed = explode_windows(per_chunk, {"month": 1, "half_year": 6})
    aggs = [F.count(F.lit(1)).alias("n_dialogs")]
    fns = {"min": F.min, "max": F.max, "mean": F.avg, "sum": F.sum}
    for a in CHUNK_AGGS:
        aggs += [fns[a](F.col(s)).cast("double").alias(f"{a}__{s}") for s in CHUNK_STATS]
    return (windowed.groupBy("client_id", "fm", "time_window", "chunk").agg(*aggs)
            .select("client_id", report_month(F.col("fm")).alias("report_next_end"), "time_window",
                    F.col("chunk").cast("int").alias("chunk"), "n_dialogs",
                    *[f"{a}__{s}" for a in CHUNK_AGGS for s in CHUNK_STATS]))


def _back(month: str, k: int) -> str:
    idx = month_index_of(month) - k
    return f"{idx // 12:04d}-{idx % 12 + 1:02d}"


# ---------------------------------------------------------------- trajectories

TRAJECTORY_WINDOWS = {"month": 1, "expanding": None}


def _moments(vecs: DataFrame) -> DataFrame:
    """Per client and window: vector count, element-wise sum and sum of squares."""
    monthly = vecs.select("client_id", "em", array_to_vector(F.col("vec")).alias("_v"),
                          array_to_vector(F.transform(F.col("vec").cast("array<double>"), lambda x: x * x)).alias("_v2")) \
        .groupBy("client_id", "em").agg(F.count(F.lit(1)).alias("_n"), Summarizer.sum(F.col("_v")).alias("_s"),
                                        Summarizer.sum(F.col("_v2")).alias("_s2"))
    windowed = explode_windows(monthly, TRAJECTORY_WINDOWS)
    return windowed.groupBy("client_id", "fm", "time_window").agg(
        F.sum("_n").alias("n_vectors"), Summarizer.sum(F.col("_s")).alias("_s"), Summarizer.sum(F.col("_s2")).alias("_s2"))


def _moment_features(m: DataFrame) -> DataFrame:
    n = F.col("n_vectors")
    s, s2 = vector_to_array(F.col("_s")), vector_to_array(F.col("_s2"))
    mean = F.transform(s, lambda x: x / n)
    var = F.transform(F.arrays_zip(s.alias("a"), s2.alias("b")),
                      lambda z: F.greatest(z["b"] / n - (z["a"] / n) * (z["a"] / n), F.lit(0.0)))
    entropy = -F.aggregate(var, F.lit(0.0), lambda acc, v: acc + F.when(v > 0, v * F.log(v)).otherwise(F.lit(0.0)))
    return m.select("client_id", "fm", "time_window", "n_vectors", mean.alias("mean_embedding"),
                    array_sum(s).alias("sum_embedding"),
                    (array_sum(var) / F.size(var)).alias("embedding_variance"),
                    entropy.alias("embedding_entropy"))


def _steps(vecs: DataFrame) -> DataFrame:
    """Distances between consecutive vectors, per client and window.

    Order is event time, then the vector element by element.  Steps inside an
    hour come from a window over (client, hour); steps between hours join an
    hour's first vector to the previous non-empty hour's last one, through a
    window over one summary row per client-hour.  No window partition ever
    holds more than one client-hour of vectors.
    """
    bucketed = vecs.withColumn("_hour", F.date_trunc("hour", F.col("event_time")))
    order = Window.partitionBy("client_id", "_hour").orderBy("event_time", "vec")
    within = bucketed.withColumn("_prev", F.lag("vec").over(order)).where(F.col("_prev").isNotNull()) \
        .select("client_id", F.col("em").alias("em_from"), F.col("em").alias("em_to"),
                euclidean(F.col("vec").cast("array<double>"), F.col("_prev").cast("array<double>")).alias("d"))
    ends = bucketed.groupBy("client_id", "_hour", "em").agg(F.min(F.struct("event_time", "vec")).alias("_first"),
                                                            F.max(F.struct("event_time", "vec")).alias("_last"))
    hours = Window.partitionBy("client_id").orderBy("_hour")
    across = (ends.select("client_id", "em", F.col("_first.vec").alias("_f"),
                          F.lag(F.col("_last.vec")).over(hours).alias("_pl"),
                          F.lag("em").over(hours).alias("_pm"))
              .where(F.col("_pl").isNotNull())
              .select("client_id", F.col("_pm").alias("em_from"), F.col("em").alias("em_to"),
                      euclidean(F.col("_f").cast("array<double>"), F.col("_pl").cast("array<double>")).alias("d")))
    steps = within.unionByName(across).groupBy("client_id", "em_from", "em_to") \
        .agg(F.sum("d").alias("_sd"), F.count(F.lit(1)).alias("_nd"))
    month = steps.where(F.col("em_from") == F.col("em_to")).withColumn("fm", F.col("em_to")) \
        .withColumn("time_window", F.lit("month"))
    expanding = explode_windows(steps, {"expanding": None}, month_col="em_to")
    return month.unionByName(expanding).groupBy("client_id", "fm", "time_window") \
        .agg(F.sum("_sd").alias("_sd"), F.sum("_nd").alias("_nd"))


def _pair_tile_extremes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Min and max Euclidean distance of one tile: two blocks of vectors (or one with itself)."""
    for batch in batches:
        out = []
        for a_list, b_list, same in zip(batch["_va"], batch["_vb"], batch["_same"]):
            a = np.stack(a_list).astype(np.float64)
            b = a if same else np.stack(b_list).astype(np.float64)
            lo, hi = np.inf, -np.inf
            for i in range(0, len(a), 16):
                diff = a[i:i + 16, None, :] - b[None, :, :]
                d = np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))
                if same:
                    rows = np.arange(i, min(i + 16, len(a)))[:, None]
                    d = np.where(np.arange(len(b))[None, :] > rows, d, np.nan)
                if np.isfinite(d).any():
                    lo, hi = min(lo, np.nanmin(d)), max(hi, np.nanmax(d))
            out.append((lo if np.isfinite(lo) else None, hi if np.isfinite(hi) else None))
        yield pd.DataFrame({"client_id": batch["client_id"], "em_a": batch["em_a"], "em_b": batch["em_b"],
                            "dmin": [o[0] for o in out], "dmax": [o[1] for o in out]})


def _pairwise_extremes(vecs: DataFrame, block: int = 128, spread: int = 16) -> DataFrame:
    """Min and max distance over pairs of distinct vectors, per client and window.

    Vectors are cut into blocks of about ``block`` per (client, month); every
    pair of blocks of a client is one tile whose distances NumPy computes at
    once.  Tiles are rows of a self-join of blocks.  A client's first blocks are
    dealt to up to ``spread`` join keys and its second ones sent to each of them,
    so that the quadratic work of a busy client lies in several tasks; each task
    holds two blocks at a time.  A tile
    of months (a, b) counts for the month window when a = b and for every
    expanding window from the later month on.
    """
    nsub = F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("long")
    sizes = vecs.groupBy("client_id", "em").agg(nsub.alias("_nsub"))
    lanes = F.least(F.sum("_nsub").over(Window.partitionBy("client_id")), F.lit(spread))
    sizes = sizes.withColumn("_lanes", lanes)  # a window over one row per month
    blocks = (vecs.join(sizes, ["client_id", "em"])
              .withColumn("sub", F.pmod(F.xxhash64("event_time", "vec"), F.col("_nsub")))
              .groupBy("client_id", "em", "sub", "_lanes").agg(F.collect_list("vec").alias("vs")))
    a = blocks.select("client_id", F.col("em").alias("em_a"), F.col("sub").alias("sub_a"), F.col("vs").alias("_va"),
                      F.pmod(F.xxhash64("em", "sub"), F.col("_lanes")).alias("_lane_a"))
    b = blocks.select(F.col("client_id").alias("_cb"), F.col("em").alias("em_b"), F.col("sub").alias("sub_b"),
                      F.col("vs").alias("_vb"), F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1)).alias("_lane_b"))
    tiles = a.join(b, (a.client_id == b._cb) & (a._lane_a == b._lane_b) & ((a.em_a < b.em_b) | ((a.em_a == b.em_b) & (a.sub_a <= b.sub_b))))
    tiles = tiles.select("client_id", "em_a", "em_b", "_va", "_vb",
                         ((F.col("em_a") == F.col("em_b")) & (F.col("sub_a") == F.col("sub_b"))).alias("_same"))
    extremes = tiles.mapInPandas(_pair_tile_extremes,
                                 "client_id string, em_a int, em_b int, dmin double, dmax double") \
        .where(F.col("dmin").isNotNull())
    month = extremes.where(F.col("em_a") == F.col("em_b")).withColumn("fm", F.col("em_a")) \
        .withColumn("time_window", F.lit("month"))
    expanding = explode_windows(extremes.withColumn("_later", F.greatest("em_a", "em_b")),
                                {"expanding": None}, month_col="_later")
    return month.unionByName(expanding.drop("_later")).groupBy("client_id", "fm", "time_window") \
        .agg(F.min("dmin").alias("min_distance"), F.max("dmax").alias("max_distance"))


def trajectory_features(dialogs: DataFrame, vec_col: str = "embedding", block: int = 128) -> DataFrame:
    """Spread, entropy, pairwise distances and path length per client, R and window."""
    vecs = scoped_vectors(dialogs, vec_col, distinct=True)
    keys = ["client_id", "fm", "time_window"]
    feats = _moment_features(_moments(vecs)) \
        .join(_pairwise_extremes(vecs, block), keys, "left") \
        .join(_steps(vecs), keys, "left")
    return feats.select(
        "client_id", report_month(F.col("fm")).alias("report_next_end"), "time_window", "n_vectors",
        "mean_embedding", "sum_embedding", "embedding_variance", "embedding_entropy",
        F.coalesce("min_distance", F.lit(0.0)).alias("min_distance"),
        F.coalesce("max_distance", F.lit(0.0)).alias("max_distance"),
        (F.col("_sd") / F.col("_nd")).alias("mean_step"),
        F.coalesce(F.col("_sd"), F.lit(0.0)).alias("path_length"))


# ---------------------------------------------------------------- PCA


def _signed_axes(vt: np.ndarray) -> np.ndarray:
    """Flip each axis (row) so its entry of largest magnitude is positive (first on a tie)."""
    idx = np.argmax(np.abs(vt), axis=1)
    signs = np.where(vt[np.arange(len(vt)), idx] < 0, -1.0, 1.0)
    return vt * signs[:, None]


def _factor(x: np.ndarray) -> np.ndarray:
    """The triangular factor of the rows of ``x`` with a 1 in front of each.

    It has at most d + 1 rows, and factors of several sets of rows, put on top of
    each other, have the same factor as all their rows together.
    """
    return np.linalg.qr(np.column_stack([np.ones(len(x)), x]), mode="r")


def pca_scores(factor: np.ndarray, n: int, first: np.ndarray) -> np.ndarray:
    """``first``'s centred coordinates on the principal axes of the ``n`` rows that ``factor`` stands for.

    The factor's first row holds the mean, and the rest is a factor of the
    centred rows: it has their axes and singular values.
    """
    d = len(first)
    mean = factor[0, 1:] / factor[0, 0]
    _, s, vt = np.linalg.svd(factor[1:, 1:], full_matrices=False)
    scores = np.zeros(min(n, d))
    real = s > (s.max() if len(s) else 0.0) * max(n, d) * np.finfo(np.float64).eps
    scores[:len(s)][real] = (_signed_axes(vt) @ (first - mean))[real]
    return scores


PCA_PARTIAL = "client_id string, fm int, n long, first struct<event_time:timestamp_ntz,vec:array<double>>, factor array<double>"
PCA_OUT = "client_id string, fm int, n_vectors long, scores array<double>"


def _pca_partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One factor and the first row for each group in a batch."""
    for batch in batches:
        out = []
        for (client, fm), rows in batch.groupby(["client_id", "fm"], sort=False):
            x = np.stack(rows["vec"].to_numpy())
            times = rows["event_time"].to_numpy()
            earliest = min(x[times == times.min()].tolist())
            out.append((client, fm, len(x), {"event_time": rows["event_time"].min(), "vec": earliest}, _factor(x).ravel()))
        yield pd.DataFrame(out, columns=["client_id", "fm", "n", "first", "factor"])


def _pca_merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All factors of one group merged one after the other, then the scores of its first row."""
    n, first, factor, key = 0, None, None, None
    for batch in batches:
        for row in batch.itertuples(index=False):
            key = (row.client_id, row.fm)
            candidate = (row.first["event_time"], list(row.first["vec"]))
            first = candidate if first is None else min(first, candidate)
            part = np.asarray(row.factor).reshape(-1, len(candidate[1]) + 1)
            factor = part if factor is None else np.linalg.qr(np.concatenate([factor, part]), mode="r")
            n += row.n
    if key is not None:
        yield pd.DataFrame([(*key, n, pca_scores(factor, n, np.array(first[1])))], columns=["client_id", "fm", "n_vectors", "scores"])


def group_pca(dialogs: DataFrame, vec_col: str = "embedding") -> DataFrame:
    """Per client and report month: the first dialog's scores on the month's principal axes.

    Each Arrow batch turns its rows of a group into a triangular factor of at
    most d + 1 rows, and factors merge exactly.  So a group of any size takes the
    same way, most of its work is done where its rows lie, and no task holds
    more than two factors of it.
    """
    vecs = scoped_vectors(dialogs, vec_col, distinct=True) \
        .select("client_id", F.col("em").cast("int").alias("fm"), "event_time", F.col("vec").cast("array<double>").alias("vec"))
    partials = vecs.mapInPandas(_pca_partial, PCA_PARTIAL)
    return partials.groupBy("client_id", "fm").applyInPandas(_pca_merge, PCA_OUT) \
        .select("client_id", report_month(F.col("fm")).alias("report_next_end"), "n_vectors", "scores")

"""Source coverage audit: which clients each source knows, and how they overlap.

All audits start from one tagged union of (client_id, source) rows, grouped
once by client into presence flags.  Spark combines the flags map-side, so a
client with a third of all events costs one partial row per input partition.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthpanel.sources.schemas import TARGET_COLS

SOURCES = ["label", "trx", "geo", "dialog", "scoring"]
ACTIVITY = ["trx", "geo", "dialog"]


def tagged_clients(sources: dict[str, list[DataFrame]]) -> DataFrame:
    """(client_id, source) rows of every source; a source may span several tables."""
    parts = [df.select("client_id", F.lit(name).alias("source"))
             for name, frames in sources.items() for df in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def client_universe(sources: dict[str, list[DataFrame]]) -> DataFrame:
    """One row per client of any source with an ``in_<source>`` flag per source."""
    tagged = tagged_clients(sources)
    return tagged.groupBy("client_id").agg(
        *[F.bool_or(F.col("source") == s).alias(f"in_{s}") for s in sources])


def buyers(labels: DataFrame, targets: list[str] = TARGET_COLS) -> DataFrame:
    """Per label client: ``bought_<L>`` for each target and ``is_target``, over all its rows."""
    return labels.groupBy("client_id").agg(
        *[F.bool_or(F.col(c) == 1).alias(f"bought_{c}") for c in targets]) \
        .withColumn("bought_is_target", F.greatest(*[F.col(f"bought_{c}") for c in targets]))


def with_buyer(universe: DataFrame, labels: DataFrame) -> DataFrame:
    """The universe with ``buyer``: a label client with any target 1 in any row."""
    b = buyers(labels).select("client_id", F.col("bought_is_target").alias("buyer"))
    return universe.join(b, "client_id", "left").fillna(False, subset=["buyer"])


def coverage_report(universe_with_buyer: DataFrame) -> DataFrame:
    """Clients per combination of presence flags and buyer status."""
    flags = [f"in_{s}" for s in SOURCES] + ["buyer"]
    return universe_with_buyer.groupBy(*flags).agg(F.count(F.lit(1)).alias("clients"))


def overlap_matrix(universe_with_buyer: DataFrame) -> DataFrame:
    """Clients in both sets, for every ordered pair of sources and buyer cohorts."""
    u = universe_with_buyer
    sets = {s: F.col(f"in_{s}") for s in SOURCES}
    sets["buyer"] = F.col("in_label") & F.col("buyer")
    sets["non_buyer"] = F.col("in_label") & ~F.col("buyer")
    pairs = list(product(sets, sets))
    wide = u.agg(*[F.count_if(sets[a] & sets[b]).alias(f"{a}__{b}") for a, b in pairs])
    stack = ", ".join(f"'{a}', '{b}', `{a}__{b}`" for a, b in pairs)
    return wide.selectExpr(f"stack({len(pairs)}, {stack}) as (set_a, set_b, clients)") \
        .withColumn("clients", F.col("clients").cast("bigint"))


def missing_sources(universe: DataFrame) -> DataFrame:
    """Clients absent from label or from at least one activity source."""
    absent = [~F.col(f"in_{s}") for s in ACTIVITY]
    n_missing = sum((a.cast("int") for a in absent[1:]), absent[0].cast("int"))
    return (universe
            .select("client_id", "in_label", *[(~F.col(f"in_{s}")).alias(f"no_{s}") for s in ACTIVITY],
                    n_missing.cast("int").alias("n_missing"))
            .where(~F.col("in_label") | (F.col("n_missing") > 0)))


def coverage_by_label(universe: DataFrame, labels: DataFrame) -> DataFrame:
    """Buyers and non-buyers of each label among label clients missing activity sources."""
    labelled = universe.where("in_label").join(buyers(labels), "client_id", "left")
    cohorts = {f"no_{s}": ~F.col(f"in_{s}") for s in ACTIVITY}
    cohorts["no_activity"] = ~F.col("in_trx") & ~F.col("in_geo") & ~F.col("in_dialog")
    names = [*TARGET_COLS, "is_target"]
    aggs = []
    for c, cond in cohorts.items():
        aggs.append(F.count_if(cond).alias(f"{c}__clients"))
        for lab in names:
            aggs.append(F.count_if(cond & F.coalesce(F.col(f"bought_{lab}"), F.lit(False))).alias(f"{c}__{lab}"))
    wide = labelled.agg(*aggs)
    rows = [(c, lab) for c in cohorts for lab in names]
    stack = ", ".join(f"'{c}', '{lab}', `{c}__clients`, `{c}__{lab}`" for c, lab in rows)
    return (wide.selectExpr(f"stack({len(rows)}, {stack}) as (cohort, label, clients, buyers)")
            .select("cohort", "label", F.col("clients").cast("bigint").alias("clients"),
                    F.col("buyers").cast("bigint").alias("buyers"),
                    (F.col("clients") - F.col("buyers")).cast("bigint").alias("non_buyers")))


def split_overlap(train: DataFrame, test: DataFrame, holdouts: DataFrame) -> DataFrame:
    """Clients found in two sets that must be disjoint, one row per check and client."""
    sets = {
        "train": [train], "test": [test],
        "val": [holdouts.where(F.col("split") == "val")],
        "hold_test": [holdouts.where(F.col("split") == "test")],
    }
    u = client_universe(sets)
    held = F.col("in_val") | F.col("in_hold_test")
    checks = {
        "train_test": F.col("in_train") & F.col("in_test"),
        "val_test": F.col("in_val") & F.col("in_hold_test"),
        "holdout_scoring": held & F.col("in_test"),
        "holdout_not_train": held & ~F.col("in_train"),
    }
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    return (u.select("client_id", F.explode(F.array_compact(arr)).alias("check_name"))
            .select("check_name", "client_id"))


def approx_source_sizes(sources: dict[str, list[DataFrame]], log_entries: int = 14) -> DataFrame:
    """Theta-sketch estimate of the distinct clients of each source, exact for small sources, in one scan."""
    size = F.theta_sketch_estimate(F.theta_sketch_agg("client_id", log_entries)).cast("double")
    return tagged_clients(sources).groupBy("source").agg(size.alias("approx_clients"))

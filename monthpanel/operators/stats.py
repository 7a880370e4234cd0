"""Exact order statistics that scale: medians without holding a group in one buffer or task.

``F.median`` keeps every distinct value of a group in one aggregation buffer,
which breaks when one group (a busy month, the whole table) holds billions of
rows.  ``exact_median`` counts each (group, value) first, so tied values are one
row, and then ranks only the values near the middle by running counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, value: str, by: list[str], out: str = "median",
                 accuracy: int = 10000) -> DataFrame:
    """One row per group of ``by`` with at least one non-null, non-NaN value: the exact median.

    ``percentile_approx`` errs by at most n / ``accuracy`` ranks, so its answers
    for 0.5 -/+ 3 / ``accuracy`` enclose the middle ranks.  All values below are
    one count; running counts over the few values between find the middle one
    or two.  An even number of values gives the mean of the two.
    """
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    d = 3.0 / accuracy
    bands = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - d), min(1.0, 0.5 + d)], accuracy).alias("_q"))
    counts = vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"))
    if by:
        counts = counts.join(bands, by)
    else:  # one row, so its values can stand in the plan
        whole = bands.first()
        counts = counts.select("*", F.lit(whole["_n"]).alias("_n"), F.lit(whole["_q"]).cast("array<double>").alias("_q"))
    low = F.when(F.col("_v") >= F.col("_q")[0], F.col("_v")).alias("_v")
    near = counts.where(F.col("_v") <= F.col("_q")[1]).groupBy(*by, "_n", low).agg(F.sum("_c").alias("_c"))
    upto = F.sum("_c").over(Window.partitionBy(*by).orderBy(F.col("_v").asc_nulls_first()))
    ranked = near.withColumn("_upto", upto)

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_upto") >= rank) & (F.col("_upto") - F.col("_c") < rank), F.col("_v")))

    middle = (at(F.floor((F.col("_n") + 1) / 2)) + at(F.floor(F.col("_n") / 2) + 1)) / 2
    return ranked.groupBy(*by).agg(middle.alias(out)).where(F.col(out).isNotNull())


def impute_median(df: DataFrame, columns: list[str], by: list[str] | None = None) -> DataFrame:
    """Fill nulls (and NaN) of each column with its exact median, overall or per ``by`` group."""
    out = df
    for c in columns:
        med = exact_median(df, c, by or [], out=f"_median_{c}")
        if by:
            out = out.join(med, by, "left")
        else:
            whole = med.first()
            out = out.withColumn(f"_median_{c}", F.lit(whole[0] if whole else None).cast("double"))
        missing = F.col(c).isNull() | F.isnan(F.col(c))
        out = out.withColumn(c, F.when(missing, F.col(f"_median_{c}")).otherwise(F.col(c))).drop(f"_median_{c}")
    return out.select(*df.columns)

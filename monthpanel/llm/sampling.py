"""Bounded, repeatable samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = 1 << 20


def bounded_sample(docs: DataFrame, id_col: str, rows: int, class_col: str) -> DataFrame:
    """About ``rows`` rows of every class, or all of them where a class has fewer.

    A row is in or out by a hash of its id alone, so a task that runs twice
    picks the same rows.  ``class_col`` must have few values, as labels do; rows
    without a class or an id are left out.
    """
    docs = docs.where(F.col(id_col).isNotNull() & F.col(class_col).isNotNull())
    sizes = docs.groupBy(class_col).count()
    rates = sizes.select(F.col(class_col).alias("_class"), (F.lit(rows) / F.col("count") * SPACE).alias("_below"))
    picked = docs.join(F.broadcast(rates), F.col(class_col) == F.col("_class"))
    return (picked.where(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(SPACE)) < F.col("_below"))
            .drop("_class", "_below"))

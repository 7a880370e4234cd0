"""Array (embedding) expressions that stay inside the JVM.

Spark has no built-in dot product or cosine, so they are composed from
higher-order functions on ``array<double>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double_array(c: Column) -> Column:
    """The array cast to ``array<double>`` for exact arithmetic."""
    return c.cast("array<double>")


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def norm(a: Column) -> Column:
    """Euclidean length of an array."""
    return F.sqrt(F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, v: acc + v * v))


def cosine(a: Column, b: Column, a_norm: Column | None = None, b_norm: Column | None = None) -> Column:
    """Cosine similarity; 0 when either vector is all zeros, null when either is null."""
    na = norm(a) if a_norm is None else a_norm
    nb = norm(b) if b_norm is None else b_norm
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")) \
        .when((na == 0) | (nb == 0), F.lit(0.0)) \
        .otherwise(dot(a, b) / (na * nb))


def euclidean(a: Column, b: Column) -> Column:
    """Euclidean distance between two equal-length arrays."""
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
                              F.lit(0.0).cast("double"), lambda acc, v: acc + v))


def array_sum(a: Column) -> Column:
    """Sum of the elements."""
    return F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def array_mean(a: Column) -> Column:
    """Mean of the elements."""
    return array_sum(a) / F.size(a)


def array_moments(a: Column) -> Column:
    """One pass over the elements: struct(n, mean, m2) by Welford's update.

    ``m2`` is the sum of squared deviations from the mean, accumulated without
    the cancellation of the sum-of-squares formula.
    """
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).cast("double").alias("mean"),
                    F.lit(0.0).cast("double").alias("m2"))

    def step(acc: Column, x: Column) -> Column:
        n = acc["n"] + 1
        mean = acc["mean"] + (x - acc["mean"]) / n
        return F.struct(n.alias("n"), mean.alias("mean"),
                        (acc["m2"] + (x - acc["mean"]) * (x - mean)).alias("m2"))

    return F.aggregate(a, zero, step)


def array_pop_std(a: Column) -> Column:
    """Population standard deviation of the elements (one Welford pass)."""
    m = array_moments(a)
    return F.sqrt(m["m2"] / m["n"])


def array_median(a: Column) -> Column:
    """Median of the elements; an even count gives the mean of the middle two."""
    s = F.array_sort(a)
    n = F.size(a)
    lo = F.element_at(s, F.floor((n + 1) / 2).cast("int"))
    hi = F.element_at(s, F.floor(n / 2).cast("int") + 1)
    return (lo + hi) / 2


def chunks(a: Column, size: int) -> Column:
    """Consecutive chunks of ``size`` values; the last one may be shorter.  An empty array has none."""
    n_chunks = F.ceil(F.size(a) / F.lit(size)).cast("int")
    starts = F.filter(F.sequence(F.lit(0), F.greatest(n_chunks, F.lit(1)) - 1), lambda i: i < n_chunks)
    return F.transform(starts, lambda i: F.slice(a, i * size + 1, F.lit(size)))


def element_stats(a: Column, moments: Column, prefix: str = "", median: bool = True) -> list[Column]:
    """min, max, sum, population std, mean (and median) of one array's elements.

    ``moments`` is ``array_moments(a)`` already projected as a column, so the
    one Welford pass runs once per row however many statistics read it.
    """
    cols = [
        F.array_min(a).alias(f"{prefix}min"),
        F.array_max(a).alias(f"{prefix}max"),
        (moments["mean"] * moments["n"]).alias(f"{prefix}sum"),
        F.sqrt(moments["m2"] / F.nullif(moments["n"], F.lit(0))).alias(f"{prefix}std"),
        moments["mean"].alias(f"{prefix}mean"),
    ]
    if median:
        cols.append(array_median(a).alias(f"{prefix}median"))
    return cols

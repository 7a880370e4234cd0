"""Mix the sources of a corpus to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthpanel.llm.byte_words import byte_chunks, text_bytes, word_spans
from monthpanel.plans.common import materialise

IN_WORD = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Expected copies are counted in steps of 2 ** -26, so that prefix sums are exact for 2 ** 35 documents a source.
SCALE = 26


def word_counts(docs: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    """``id``, ``source`` and ``size``, the number of words between white space; 0 for a null text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in byte_chunks(batches, "text"):
            data, edges = text_bytes(rows.column("text"))
            starts, _ = word_spans(IN_WORD[data], edges)
            sizes = np.diff(np.searchsorted(starts, edges))
            yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("source"), pa.array(sizes, pa.int64())],
                                             names=["id", "source", "size"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, "
                                f"source {rows.schema['source'].dataType.simpleString()}, size long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Words that the mix should take of each source: ``source``, ``source_size`` and ``target``.

    The targets share the size of the whole corpus by weight.  None exceeds
    ``most`` times its source; what is cut off goes to the other sources by
    weight.  Sources take the weights in turn, in code point order with null
    last.  The windows hold one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    totals = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most))
    # With the sources that reach their limit first in front, the level at which all words are given out is the
    # highest that results from taking some of the first sources at their limit.
    first = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("most").over(first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(first.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - full) / rest
    return (totals.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target")))


def source_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """How often a mix with the given source weights takes each document.

    Every document of a source is expected ``target / source_size`` times.
    Within the source, longest documents first, these expectations are summed up
    from one random offset, and a document is taken once for each whole number
    that the sum passes.  Neighbours in this order have almost the same length,
    so the words taken miss the target by at most the longest document.

    Positions in the order come from one range shuffle and the row counts of its
    partitions, so a source of any size is spread over all tasks.  ``seed`` and
    the rows alone decide the result.

    A null or empty text has size 0, and null is a source like any other.  Rows
    without an id and rows that repeat one are documents of their own.

    Returns ``id_col``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``, one row per input row.
    """
    spark = docs.sparkSession
    sizes = materialise(spark, word_counts(docs, id_col, source_col, text_col), "mix_sizes")
    order = [F.col("source").asc_nulls_last(), F.col("size").desc(), F.xxhash64(F.lit(seed), "id"), F.col("id")]
    placed = sizes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = materialise(spark, placed.withColumn("part", F.shiftright("place", 33)), "mix_order")

    parts = placed.groupBy("source", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    step = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") * (1 << SCALE))).otherwise(0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "source"), F.lit(1 << SCALE))
    targets = source_targets(sizes, weights, most).withColumn("step", step).withColumn("offset", offset)
    parts = (parts.select(F.col("source").alias("of"), F.col("part").alias("in"), (F.col("before") - F.col("first")).alias("shift"))
             .join(targets.withColumnRenamed("source", "name"), F.col("of").eqNullSafe(F.col("name"))).drop("name"))

    # One row per partition, and one more for each source: small enough to send everywhere.
    rows = placed.join(F.broadcast(parts), F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    start = F.col("offset") + F.col("step") * (F.col("place") + F.col("shift"))
    copies = F.shiftright(start + F.col("step"), SCALE) - F.shiftright(start, SCALE)
    return rows.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``source_mix`` takes it.

    Rows without an id are left out.  Rows that repeat an id are each written as
    often as the one taken most.
    """
    copies = mix.groupBy(F.col(id_col).alias("id")).agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct(*docs.columns).alias("row")).join(copies, F.col("row")[id_col] == F.col("id"))
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, and the words that the mix takes of it."""
    return source_mix(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                                   "source", "copies")

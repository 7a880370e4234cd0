"""Structured Streaming jobs that keep monthly tables current as rows arrive.

Two exactly-once patterns:

* Row-preserving jobs (normalised transactions) use the Parquet file sink:
  its commit log under the checkpoint makes every micro-batch land once,
  also when a batch is replayed after a crash.
* Aggregating jobs (cell traffic, client profiles, dialog counts) reduce each
  micro-batch to small partial aggregates in ``foreachBatch`` and write them
  to ``partials/batch_id=<id>`` with overwrite.  A replayed batch has the same
  id and the same input offsets, so it replaces its own partials instead of
  adding a second copy.  The current table is a batch merge of all partials;
  late and out-of-order rows simply land in a later batch's partials and are
  merged like the rest, so no watermark ever drops them.

Progress lives in the checkpoint folder: a restarted job resumes after the
last committed batch.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthpanel.functions.calendar import month_index, report_month, report_month_of_time
from monthpanel.operators import geo
from monthpanel.operators.transactions import normalize_amounts
from monthpanel.session import path_is_dir, saved_state
from monthpanel.sources.schemas import SCHEMAS
from monthpanel.sources.tables import read_table


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int = 1) -> DataFrame:
    """A table of ``tables_dir`` as a stream, in file order, with its declared schema."""
    path = f"{tables_dir.rstrip('/')}/{name}"
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files)
    if path_is_dir(spark, f"{path}.parquet"):
        return reader.parquet(f"{path}.parquet")
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(f"{path}*.parquet")


def stream_home(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Stable folder of one job over one input: rerunning resumes from its checkpoint."""
    return saved_state(spark, "streams", job, tables_dir)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; errors surface to the caller."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _partials_sink(reduce_batch, partials: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        reduce_batch(batch).write.mode("overwrite").parquet(f"{partials}/batch_id={batch_id}")
    return write


def run_partials(stream: DataFrame, reduce_batch, home: str) -> str:
    """Stream ``stream`` into per-batch partial aggregates; returns the partials folder."""
    partials = f"{home}/partials"
    run_available(stream.writeStream.foreachBatch(_partials_sink(reduce_batch, partials)), f"{home}/checkpoint")
    return partials


def read_partials(spark: SparkSession, partials: str, schema: str) -> DataFrame:
    """All partial aggregates written so far (empty when none)."""
    if not path_is_dir(spark, partials):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(partials)


# ------------------------------------------------------------------ jobs


def stream_normalized_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalise transactions as they stream in; the sink holds each source row exactly once.

    The price index is a fixed lookup, validated before the stream starts; a
    transaction month missing from it stops the stream with an error.
    """
    home = stream_home(spark, "normalized_transactions", tables_dir)
    index = read_table(spark, tables_dir, "price_index")
    normal = normalize_amounts(stream_table(spark, tables_dir, "bank_trx"), index)
    run_available(normal.writeStream.format("parquet").option("path", f"{home}/table").outputMode("append"),
                  f"{home}/checkpoint")
    return spark.read.parquet(f"{home}/table")


CELL_PARTIAL = "cell_level int, cell_id bigint, fm int, client_id string, visits bigint"


def _cell_partials(batch: DataFrame) -> DataFrame:
    visits = geo.cell_visits(batch.where(F.year("event_time") == 2022))
    return visits.groupBy("cell_level", "cell_id", month_index(F.col("event_time")).alias("fm"), "client_id") \
        .agg(F.count(F.lit(1)).alias("visits"))


def stream_cell_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly visits and distinct visitors per cell, maintained from the visit stream."""
    home = stream_home(spark, "cell_traffic", tables_dir)
    partials = run_partials(stream_table(spark, tables_dir, "geo_events"), _cell_partials, home)
    merged = read_partials(spark, partials, CELL_PARTIAL) \
        .groupBy("cell_level", "cell_id", "fm", "client_id").agg(F.sum("visits").alias("n"))
    return (merged.groupBy("cell_level", "cell_id", "fm")
            .agg(F.sum("n").cast("bigint").alias("count_trx"), F.count(F.lit(1)).alias("uniq_clients"))
            .select("cell_level", "cell_id", report_month(F.col("fm")).alias("report_next_end"),
                    "count_trx", "uniq_clients"))


def stream_client_geo_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's monthly location profile, maintained from the visit stream."""
    home = stream_home(spark, "client_geo_profile", tables_dir)
    partials = run_partials(stream_table(spark, tables_dir, "geo_events"), _cell_partials, home)
    per_cell = read_partials(spark, partials, CELL_PARTIAL) \
        .groupBy("client_id", "fm", "cell_level", "cell_id").agg(F.sum("visits").alias("n"))
    return (per_cell.groupBy("client_id", "fm", "cell_level").agg(*geo.profile_aggregates())
            .select("client_id", report_month(F.col("fm")).alias("report_next_end"), "cell_level",
                    "cnt", "sum_ids", "mode_cell", "nunique", "cnt_mode",
                    (F.col("cnt_mode") / F.col("cnt")).alias("prc_visit")))


DIALOG_PARTIAL = "client_id string, report_next_end date, dialogs bigint, null_embeddings bigint"


def _dialog_partials(batch: DataFrame) -> DataFrame:
    return batch.groupBy("client_id", report_month_of_time(F.col("event_time")).alias("report_next_end")) \
        .agg(F.count(F.lit(1)).alias("dialogs"), F.count_if(F.col("embedding").isNull()).alias("null_embeddings"))


def stream_dialog_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dialogs and null embeddings per client and report month, maintained from the dialog stream."""
    home = stream_home(spark, "dialog_month_counts", tables_dir)
    partials = run_partials(stream_table(spark, tables_dir, "dialogs"), _dialog_partials, home)
    return read_partials(spark, partials, DIALOG_PARTIAL).groupBy("client_id", "report_next_end").agg(
        F.sum("dialogs").cast("bigint").alias("dialogs"),
        F.sum("null_embeddings").cast("bigint").alias("null_embeddings"))

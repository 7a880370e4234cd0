"""Model-ready tables: the assembled feature table and in-place refresh of one report month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthpanel.functions.calendar import month_index
from monthpanel.operators import geo as geo_ops, history, text, transactions as trx, vectors as vec
from monthpanel.operators.reshape import pivot_wide
from monthpanel.plans import sampling_jobs
from monthpanel.plans.common import clean_all_labels, materialise
from monthpanel.plans.vector_jobs import SEQUENCE_CHUNK, _dialogs, _sequences
from monthpanel.session import fresh_output, path_exists, saved_state
from monthpanel.sources.schemas import TARGET_COLS
from monthpanel.sources.tables import read_table, write_bucketed

KEYS = ["client_id", "report_next_end"]


def refresh_report_month(spark: SparkSession, tables_dir: str, report_month: str = "2023-01-31",
                         table: str | None = None) -> DataFrame:
    """Recompute the trailing purchase sums of one report month and replace only that partition.

    The stored table is partitioned by ``report_next_end``; a dynamic
    partition overwrite commits the new files of R0 and swaps only that
    partition when the job succeeds, so other months are never touched and a
    rerun -- also after a stop midway -- leaves exactly one copy of each row.
    """
    path = table or saved_state(spark, "tables", "trailing_purchase_sums", tables_dir)
    labels = clean_all_labels(spark, tables_dir)
    # A table counts as stored only once a write has committed (its _SUCCESS
    # marker); a first build stopped midway is simply built again.
    if not path_exists(spark, f"{path}/_SUCCESS"):
        full = history.client_history(labels, blocks=("trailing",))
        full.write.mode("overwrite").partitionBy("report_next_end").parquet(path)
    r0 = dt.date.fromisoformat(report_month)
    m0 = dt.date(r0.year, r0.month, 1) - dt.timedelta(days=1)
    month = f"{m0.year:04d}-{m0.month:02d}"
    fresh = history.client_history(labels, blocks=("trailing",), first_month=month, last_month=month)
    (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_next_end").parquet(path))
    stored = spark.read.parquet(path)
    trailing = [f"sum_{c}_by_{k}_mon" for c in TARGET_COLS for k in history.TRAILING_MONTHS]
    return stored.where(F.col("report_next_end") == F.lit(r0)).select("client_id", "report_next_end", *trailing)


EVENT_TYPES = range(1, 61)
SPEND_STATS = ["cnt_amount", "sum_amount", "mean_amount", "std_amount"]


def transaction_block(transactions: DataFrame, index: DataFrame) -> DataFrame:
    """One row per client and report month: amounts of all transactions, and their statistics per event type.

    Event types outside of ``EVENT_TYPES`` count in the totals only.
    """
    per_type = trx.month_aggregates(trx.normalize_amounts(transactions, index))
    totals = per_type.groupBy(*KEYS).agg(F.sum("cnt_amount").alias("trx_cnt_amount"), F.sum("sum_amount").alias("trx_sum_amount"))
    return totals.join(pivot_wide(per_type, KEYS, {"event_type": list(EVENT_TYPES)}, SPEND_STATS, "trx_type_"), KEYS, "left")


def feature_blocks(spark: SparkSession, tables_dir: str, keys: DataFrame,
                   encoder_factory: text.EncoderFactory | None = None) -> dict[str, DataFrame]:
    """Every feature block with at most one row for each (client_id, report_next_end) of ``keys``.

    Inputs are cut to the clients in ``keys`` before anything is computed.  Only
    what describes the whole population, such as centroids and monthly totals,
    still reads every client.
    """
    keys = keys.select(*KEYS).distinct()
    clients = keys.select("client_id").distinct()
    labels, dialogs = clean_all_labels(spark, tables_dir), _dialogs(spark, tables_dir)

    def own(df: DataFrame) -> DataFrame:
        return df.join(clients, "client_id", "left_semi")

    chunks = vec.chunk_rollup(own(dialogs))
    paths = vec.trajectory_features(own(dialogs))
    sequences = vec.part_stats(_sequences(spark, tables_dir).join(keys, KEYS, "left_semi"), "emb_trx", SEQUENCE_CHUNK, ["kind", *KEYS])
    prototypes = text.topic_prototypes(read_table(spark, tables_dir, "topic_examples"),
                                       encoder_factory or text.hashing_encoder_factory())
    months = keys.select("client_id", (month_index(F.col("report_next_end")) - 1).alias("fm"))
    blocks = {
        "history": history.label_history_features(spark, labels, clients=clients),
        "transactions": transaction_block(own(read_table(spark, tables_dir, "bank_trx")), read_table(spark, tables_dir, "price_index")),
        "location": geo_ops.geo_feature_block(read_table(spark, tables_dir, "geo_events"), labels, keys),
        "topics": text.topic_features(own(dialogs), prototypes, months),
        "chunks": pivot_wide(chunks.join(keys, KEYS, "left_semi"), KEYS,
                             {"time_window": ["month", "half_year"], "chunk": list(range(12))},
                             [f"{a}__{s}" for a in vec.CHUNK_AGGS for s in vec.CHUNK_STATS], "chunk_"),
        "trajectories": pivot_wide(paths.join(keys, KEYS, "left_semi"), KEYS, {"time_window": ["month", "expanding"]},
                                   ["n_vectors", "sum_embedding", "embedding_variance", "embedding_entropy",
                                    "min_distance", "max_distance", "mean_step", "path_length"], "traj_"),
        "sequences": pivot_wide(sequences, KEYS, {"kind": ["trx", "geo"], "part": list(range(17))},
                                ["min_value", "max_value", "sum_value", "std_value", "mean_value", "median_value"], "seq_"),
        "centroids": vec.dialog_centroid_block(dialogs, labels, clients=clients),
    }
    return {name: block.join(keys, KEYS, "left_semi") for name, block in blocks.items()}


def join_blocks(spark: SparkSession, keys: DataFrame, blocks: dict[str, DataFrame]) -> DataFrame:
    """Left-join all blocks to ``keys``, each stored in the same buckets first.

    Storing the blocks moves each of them once, by client and report month.  The
    joins then read bucket by bucket and move nothing, however many blocks
    there are, and a lost executor repeats only its buckets.
    """
    base, buckets = fresh_output(spark, "feature_blocks"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = write_bucketed(keys, f"{base}/keys", KEYS, buckets)
    for name, block in blocks.items():
        table = table.join(write_bucketed(block, f"{base}/{name}", KEYS, buckets), KEYS, "left")
    return table


def feature_table_assembly(spark: SparkSession, tables_dir: str, encoder_factory: text.EncoderFactory | None = None) -> DataFrame:
    """One model-ready row per sampled (client, R) with all feature blocks, written partitioned by report month.

    The blocks are purchase history, transactions, location, dialogs (topics,
    chunks, trajectories and centroids) and sequence embeddings.  Topic examples
    are embedded by the caller's ``encoder_factory``, which should be the model
    that made the dialog embeddings; without one it is the built-in encoder.
    """
    keys = sampling_jobs.build_training_sample(spark, tables_dir).select(*KEYS, "type")
    table = join_blocks(spark, keys, feature_blocks(spark, tables_dir, keys, encoder_factory))
    return materialise(spark, table, "feature_table", partition_by=["report_next_end"])

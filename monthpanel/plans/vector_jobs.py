"""Embedding jobs over support dialogs and precomputed sequence embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthpanel.operators import vectors as vec
from monthpanel.operators.clusters import cluster_vectors
from monthpanel.plans.common import clean_all_labels
from monthpanel.sources.tables import read_table

SEQUENCE_TABLES = {"trx": "trx_sequence_vectors", "geo": "geo_sequence_vectors"}
DIALOG_CHUNK = 64
SEQUENCE_CHUNK = 16


def _dialogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dialogs")


def _sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sequence-embedding tables, tagged with their ``kind``."""
    parts = [read_table(spark, tables_dir, t).withColumn("kind", F.lit(k)) for k, t in SEQUENCE_TABLES.items()]
    return parts[0].unionByName(parts[1])


def dialog_report_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dialogs and null embeddings per client and report month."""
    return vec.report_month_counts(_dialogs(spark, tables_dir))


def mean_dialog_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean seconds between a client's consecutive dialogs."""
    return vec.mean_event_gap(_dialogs(spark, tables_dir))


def sequence_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each sequence embedding and of its 16-value chunks (no shuffle)."""
    return vec.part_stats(_sequences(spark, tables_dir), "emb_trx", SEQUENCE_CHUNK,
                          ["kind", "client_id", "report_next_end"])


def labelled_sequence_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequence-embedding keys with the labels of their report month."""
    seqs = _sequences(spark, tables_dir)
    labels = clean_all_labels(spark, tables_dir)
    parts = [vec.labelled_keys(seqs.where(F.col("kind") == k), labels).withColumn("kind", F.lit(k))
             for k in SEQUENCE_TABLES]
    out = parts[0].unionByName(parts[1])
    return out.select("kind", "client_id", "report_next_end", "target_1", "target_2", "target_3", "target_4",
                      "is_target")


def _dialog_label_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    dialogs = vec.with_report_month(_dialogs(spark, tables_dir))
    return vec.label_rows(dialogs, clean_all_labels(spark, tables_dir), "embedding")


def class_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean dialog embedding of buyers and non-buyers per label."""
    return vec.class_centroids(_dialog_label_rows(spark, tables_dir), "embedding")


def dialog_centroid_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine of every labelled dialog to buyer / non-buyer centroids fitted on all labelled dialogs."""
    rows = _dialog_label_rows(spark, tables_dir)
    wide = vec.wide_centroids(vec.class_centroids(rows, "embedding"))
    return vec.centroid_features(rows, "embedding", wide, ["client_id", "report_next_end"])


def sequence_centroid_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same scores for sequence embeddings, with separate centroids per kind."""
    rows = vec.label_rows(_sequences(spark, tables_dir), clean_all_labels(spark, tables_dir), "emb_trx")
    wide = vec.wide_centroids(vec.class_centroids(rows, "emb_trx", by=["kind"]), by=["kind"])
    return vec.centroid_features(rows, "emb_trx", wide, ["kind", "client_id", "report_next_end"], by=["kind"])


def dialog_centroid_features_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroids of each report month fitted only on earlier report months: no look-ahead."""
    rows = _dialog_label_rows(spark, tables_dir)
    cents = vec.point_in_time_centroids(rows, "embedding", rows)
    wide = vec.wide_centroids(cents, by=["report_next_end"])
    scored = vec.centroid_features(rows, "embedding", wide, ["client_id", "report_next_end"],
                                   by=["report_next_end"])
    return scored.select("client_id", "report_next_end",
                         *[f"cos_sim_{lab}_{tag}" for lab in vec.CENTROID_LABELS for tag in ("good", "bad")])


def dialog_centroid_features_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (client, R): mean point-in-time centroid cosines of the month's dialogs, labelled or not."""
    return vec.dialog_centroid_block(_dialogs(spark, tables_dir), clean_all_labels(spark, tables_dir))


def chunk_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of 64-value embedding chunks rolled up per client, report month, window and chunk."""
    return vec.chunk_rollup(_dialogs(spark, tables_dir), DIALOG_CHUNK)


def trajectory_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread, entropy, pairwise distances and path length of dialog embeddings per window."""
    return vec.trajectory_features(_dialogs(spark, tables_dir))


def group_pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client and report month, the first dialog's scores on the month's principal axes."""
    return vec.group_pca(_dialogs(spark, tables_dir))


def dialog_clusters(spark: SparkSession, tables_dir: str, k: int = 13) -> DataFrame:
    """Every dialog with its cluster of similar dialogs, one per topic, and its distance to the cluster's centre."""
    own = F.element_at("distances", F.col("cluster") + 1)
    return cluster_vectors(_dialogs(spark, tables_dir), k=k).select(
        "client_id", "event_time", "embedding", "cluster", own.alias("distance"))


def labelled_dialog_clusters(spark: SparkSession, tables_dir: str, k: int = 13) -> DataFrame:
    """Cluster and distances to all centres of the dialogs whose client has a label in the report month.

    The clusters are those of all dialogs; labels only choose the rows.
    """
    labels = clean_all_labels(spark, tables_dir).select("client_id", F.col("mon").alias("report_next_end"))
    found = vec.with_report_month(cluster_vectors(_dialogs(spark, tables_dir), k=k))
    return found.join(labels, ["client_id", "report_next_end"], "left_semi").select(
        "client_id", "report_next_end", "event_time", F.col("cluster").alias("dialog_cluster"),
        F.col("distances").alias("dialog_distances"))

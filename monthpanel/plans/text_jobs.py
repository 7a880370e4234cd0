"""Text jobs: sentence embeddings, topic prototypes and prototype similarity of dialogs.

Every job takes an optional ``encoder_factory``; without one the built-in
feature-hashing encoder is used (see ``monthpanel.operators.text``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthpanel.functions.calendar import month_index
from monthpanel.operators import text
from monthpanel.plans.sampling_jobs import build_training_sample
from monthpanel.sources.tables import read_table


def _factory(encoder_factory):
    return encoder_factory or text.hashing_encoder_factory()


def embed_text(spark: SparkSession, tables_dir: str, encoder_factory=None) -> DataFrame:
    """Embeddings of the topic example utterances, computed as a distributed batch job."""
    examples = read_table(spark, tables_dir, "topic_examples")
    return text.embed_column(examples, "text", _factory(encoder_factory))


def topic_prototypes(spark: SparkSession, tables_dir: str, encoder_factory=None) -> DataFrame:
    """Positive, negative, joined-text and averaged vectors per topic, plus overall means."""
    return text.topic_prototypes(read_table(spark, tables_dir, "topic_examples"), _factory(encoder_factory))


def prototype_similarity(spark: SparkSession, tables_dir: str, encoder_factory=None) -> DataFrame:
    """Cosine of every dialog embedding to every topic prototype (long form)."""
    protos = topic_prototypes(spark, tables_dir, encoder_factory)
    return text.prototype_similarity(read_table(spark, tables_dir, "dialogs"), protos)


def topic_features(spark: SparkSession, tables_dir: str, encoder_factory=None) -> DataFrame:
    """Prototype-similarity statistics per sampled (client, R) for the month and the half-year."""
    protos = topic_prototypes(spark, tables_dir, encoder_factory)
    spine = build_training_sample(spark, tables_dir).select(
        "client_id", (month_index(F.col("report_next_end")) - 1).alias("fm"))
    return text.topic_features(read_table(spark, tables_dir, "dialogs"), protos, spine)


def extreme_matches(spark: SparkSession, tables_dir: str, encoder_factory=None) -> DataFrame:
    """Dialogs scored against probe utterances (here: the topic example texts)."""
    examples = read_table(spark, tables_dir, "topic_examples")
    probes = text.embed_column(examples, "text", _factory(encoder_factory), "vector") \
        .select(F.concat_ws("_", "polarity", "topic").alias("prototype"), "vector")
    return text.extreme_matches(read_table(spark, tables_dir, "dialogs"), probes)

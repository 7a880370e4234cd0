"""Text embedding and topic-prototype similarity of dialogs.

Texts are embedded by a caller-supplied sentence encoder: any factory that
returns an object with ``encode(list_of_texts) -> (n, dim) array`` (the
sentence-transformers interface).  The factory runs once per task inside an
iterator Pandas UDF, so a model is loaded once per task and fed Arrow batches.

``HashingEncoder`` is the built-in encoder: a deterministic feature-hashing
bag of word unigrams and bigrams.  It needs no model files, which makes it the
default where no pretrained model is installed; a deployment passes its own
model factory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthpanel.functions.calendar import report_month
from monthpanel.operators.vectors import explode_windows, scoped_vectors

EMBEDDING_DIM = 768
TOKEN = re.compile(r"\w+")


class HashingEncoder:
    """Signed feature hashing of lower-cased word unigrams and bigrams, L2-normalised."""

    def __init__(self, dim: int = EMBEDDING_DIM):
        self.dim = dim

    def _features(self, text: str) -> list[str]:
        words = TOKEN.findall((text or "").lower())
        return words + [f"{a} {b}" for a, b in zip(words, words[1:])]

    def encode(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float64)
        for i, text in enumerate(texts):
            for feat in self._features(text):
                h = int.from_bytes(hashlib.blake2b(feat.encode("utf-8"), digest_size=8).digest(), "little")
                out[i, h % self.dim] += 1.0 if (h >> 63) & 1 else -1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0)


EncoderFactory = Callable[[], object]


def hashing_encoder_factory(dim: int = EMBEDDING_DIM) -> EncoderFactory:
    """Factory of the built-in hashing encoder, picklable for tasks."""
    return lambda: HashingEncoder(dim)


def embed_column(df: DataFrame, text_col: str, factory: EncoderFactory, out: str = "embedding") -> DataFrame:
    """Add ``out``: the encoder's vector of ``text_col``, computed on Arrow batches."""

    @F.pandas_udf("array<double>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = factory()
        for texts in batches:
            vectors = np.asarray(model.encode(texts.fillna("").tolist()), dtype=np.float64)
            yield pd.Series(list(vectors))

    return df.withColumn(out, encode(F.col(text_col)))


def topic_prototypes(examples: DataFrame, factory: EncoderFactory) -> DataFrame:
    """Prototype vectors per topic: positive, negative, joined text and the mean of the two,
    plus the mean of all positive and of all negative vectors (4 x topics + 2 rows).

    Rows: (prototype, topic, kind, vector).
    """
    pairs = examples.groupBy("topic").agg(
        F.first(F.when(F.col("polarity") == "positive", F.col("text")), ignorenulls=True).alias("pos"),
        F.first(F.when(F.col("polarity") == "negative", F.col("text")), ignorenulls=True).alias("neg"))
    texts = pairs.select("topic", F.explode(F.array(
        F.struct(F.lit("pos").alias("kind"), F.col("pos").alias("text")),
        F.struct(F.lit("neg").alias("kind"), F.col("neg").alias("text")),
        F.struct(F.lit("posneg").alias("kind"), F.concat(F.col("pos"), F.col("neg")).alias("text")))).alias("t")) \
        .select("topic", "t.kind", "t.text")
    encoded = embed_column(texts, "text", factory, "vector").drop("text")
    wide = encoded.groupBy("topic").agg(*[F.first(F.when(F.col("kind") == k, F.col("vector")), ignorenulls=True)
                                          .alias(k) for k in ("pos", "neg")])
    mean = wide.select("topic", F.lit("posneg_mean").alias("kind"),
                       F.zip_with("pos", "neg", lambda a, b: (a + b) / 2).alias("vector"))
    per_topic = encoded.unionByName(mean)
    overall = (encoded.where(F.col("kind").isin("pos", "neg"))
               .groupBy("kind").agg(Summarizer.mean(array_to_vector("vector")).alias("_m"))
               .select(F.lit(None).cast("string").alias("topic"),
                       F.when(F.col("kind") == "pos", "positive").otherwise("negative").alias("kind"),
                       vector_to_array("_m").alias("vector")))
    out = per_topic.unionByName(overall)
    name = F.when(F.col("topic").isNull(), F.col("kind")).otherwise(F.concat_ws("_", "kind", "topic"))
    return out.select(name.alias("prototype"), "topic", "kind", "vector")


def _prototype_matrix(prototypes: DataFrame) -> tuple[list[str], np.ndarray]:
    """The prototype table is fixed-size (4 x topics + 2 rows); it is collected and unit-normalised."""
    rows = sorted(prototypes.select("prototype", "vector").collect(), key=lambda r: r["prototype"])
    names = [r["prototype"] for r in rows]
    mat = np.array([r["vector"] for r in rows], dtype=np.float64)
    norms = np.linalg.norm(mat, axis=1, keepdims=True)
    return names, np.divide(mat, norms, out=np.zeros_like(mat), where=norms > 0)


def similarity_scores(dialogs: DataFrame, prototypes: DataFrame, vec_col: str = "embedding",
                      out: str = "scores") -> tuple[DataFrame, list[str]]:
    """Add ``out``: cosines of each vector to every prototype, one matrix product per Arrow batch."""
    names, unit = _prototype_matrix(prototypes)
    shared = dialogs.sparkSession.sparkContext.broadcast(unit)

    @F.pandas_udf("array<double>")
    def score(vectors: pd.Series) -> pd.Series:
        p = shared.value
        x = np.stack(vectors.to_numpy()).astype(np.float64)
        n = np.linalg.norm(x, axis=1, keepdims=True)
        xu = np.divide(x, n, out=np.zeros_like(x), where=n > 0)
        return pd.Series(list(xu @ p.T))

    return dialogs.where(F.col(vec_col).isNotNull()).withColumn(out, score(F.col(vec_col))), names


def prototype_similarity(dialogs: DataFrame, prototypes: DataFrame) -> DataFrame:
    """Long form: one row per dialog and prototype with the cosine."""
    scored, names = similarity_scores(dialogs, prototypes)
    name_arr = F.array(*[F.lit(n) for n in names])
    return scored.select("client_id", "event_time", F.posexplode("scores").alias("_i", "cos_sim")) \
        .select("client_id", "event_time", F.element_at(name_arr, F.col("_i") + 1).alias("prototype"), "cos_sim")


TOPIC_STATS = ("sum", "mean", "min", "max", "std")
TOPIC_WINDOWS = {"month": ("dlg_", 1), "half_year": ("ftime_dlg_", 6)}


def topic_features(dialogs: DataFrame, prototypes: DataFrame, spine: DataFrame) -> DataFrame:
    """Per sampled (client, R): sum, mean, min, max and sample std of prototype cosines per window.

    Dialogs are scored once.  The scores of a dialog stay one vector through the
    window explode, the restriction to sampled keys (a semi-join) and the one
    aggregation; columns are taken out of the vectors at the very end.
    """
    vecs = scoped_vectors(dialogs, first_month="2021-08")
    scored, names = similarity_scores(vecs.withColumnRenamed("vec", "embedding"), prototypes)
    windowed = explode_windows(scored.select("client_id", "em", "scores"),
                               {w: span for w, (_, span) in TOPIC_WINDOWS.items()})
    keys = spine.select("client_id", "fm").distinct()
    stats = (windowed.join(keys, ["client_id", "fm"], "left_semi").groupBy("client_id", "fm", "time_window")
             .agg(Summarizer.metrics(*TOPIC_STATS).summary(array_to_vector("scores")).alias("s"))
             .select("client_id", "fm", "time_window", F.struct(*[vector_to_array(F.col(f"s.{stat}")).alias(stat)
                                                                 for stat in TOPIC_STATS]).alias("s")))
    sides = stats.groupBy("client_id", "fm").agg(*[
        F.first(F.when(F.col("time_window") == w, F.col("s")), ignorenulls=True).alias(w) for w in TOPIC_WINDOWS])
    columns = [F.col(w)[stat][i].alias(f"{p}{stat}_{n}") for w, (p, _) in TOPIC_WINDOWS.items()
               for i, n in enumerate(names) for stat in TOPIC_STATS]
    return keys.join(sides, ["client_id", "fm"], "left") \
        .select("client_id", report_month(F.col("fm")).alias("report_next_end"), *columns)


def extreme_matches(dialogs: DataFrame, probes: DataFrame) -> DataFrame:
    """Each dialog's least and most similar probe, flagged where it is the overall best or worst pair."""
    scored, names = similarity_scores(dialogs, probes)
    name_arr = F.array(*[F.lit(n) for n in names])
    pairs = F.arrays_zip(F.col("scores").alias("s"), name_arr.alias("p"))
    per = scored.select("client_id", "event_time",
                        F.array_min(pairs).alias("_lo"), F.array_max(pairs).alias("_hi"))
    per = per.select("client_id", "event_time", F.col("_lo.p").alias("worst_probe"), F.col("_lo.s").alias("worst_score"),
                     F.col("_hi.p").alias("best_probe"), F.col("_hi.s").alias("best_score"))
    overall = per.agg(F.max("best_score").alias("_best"), F.min("worst_score").alias("_worst")) \
        .withColumn("_k", F.lit(0))
    return (per.withColumn("_k", F.lit(0)).join(F.broadcast(overall), "_k")
            .select("client_id", "event_time", "worst_probe", "worst_score", "best_probe", "best_score",
                    (F.col("best_score") == F.col("_best")).alias("is_best_pair"),
                    (F.col("worst_score") == F.col("_worst")).alias("is_worst_pair")))

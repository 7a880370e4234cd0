"""What comes before a purchase: earlier products and the topics clients call about."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthpanel.functions.calendar import month_index, report_month_of_time
from monthpanel.operators.text import similarity_scores
from monthpanel.sources.schemas import TARGET_COLS


def cross_sell_rates(labels: DataFrame, max_months: int = 11, targets: list[str] = TARGET_COLS) -> DataFrame:
    """How often buyers of one product take each product 1 to ``max_months`` months later.

    ``labels`` has one row per (client_id, mon).  A row counts at a lag only if
    its client has a label at the end of that later month.  ``lift`` compares
    the rate with that of all such rows, whatever they bought; it is null where
    nobody took the product.

    Both sides of the self-join keep the panel's partitioning by client, and a
    client has few months, so one aggregation with a row per lag does the rest.
    """
    month = month_index(F.col("mon"))
    now = labels.select("client_id", month.alias("_m"), *[(F.col(t) == 1).alias(f"now_{t}") for t in targets])
    later = labels.where(F.col("mon") == F.last_day("mon")).select(
        "client_id", month.alias("_later"), *[(F.col(t) == 1).alias(f"next_{t}") for t in targets])
    lag = F.col("_later") - F.col("_m")
    counts = (now.join(later, "client_id").where(lag.between(1, max_months)).groupBy(lag.alias("months_later"))
              .agg(F.count(F.lit(1)).alias("observed"),
                   *[F.count_if(f"now_{t}").alias(f"cases_{t}") for t in targets],
                   *[F.count_if(f"next_{t}").alias(f"base_{t}") for t in targets],
                   *[F.count_if(F.col(f"now_{a}") & F.col(f"next_{b}")).alias(f"both_{a}_{b}")
                     for a in targets for b in targets]))
    pairs = F.array(*[F.struct(F.lit(a).alias("bought"), F.lit(b).alias("next_bought"),
                               F.col(f"cases_{a}").alias("cases"), F.col(f"both_{a}_{b}").alias("followed"),
                               (F.col(f"base_{b}") / F.col("observed")).alias("base_rate"))
                      for a in targets for b in targets])
    return (counts.select("months_later", F.inline(pairs)).where("cases > 0")
            .withColumn("rate", F.col("followed") / F.col("cases"))
            .select("bought", "next_bought", "months_later", "cases", "followed", "rate", "base_rate",
                    (F.col("rate") / F.nullif("base_rate", F.lit(0.0))).alias("lift")))


def topic_vectors(examples: DataFrame, text_vectors: DataFrame) -> DataFrame:
    """The embedding of each topic's positive example, looked up by its exact text.

    Topics without an embedding drop out.  Of topics with equal embeddings the
    first by name stays: no dialog can be closer to the others.
    """
    return (examples.where(F.col("polarity") == "positive").join(text_vectors, "text")
            .where(F.col("embedding").isNotNull())
            .groupBy(F.col("embedding").alias("vector")).agg(F.min("topic").alias("prototype")))


def closest_topic(dialogs: DataFrame, topics: DataFrame) -> DataFrame:
    """Add ``topic``: the topic whose vector has the highest cosine, the first by name on a tie.

    Dialogs without an embedding have no topic and are left out.
    """
    scored, names = similarity_scores(dialogs, topics)
    best = F.array_position("scores", F.array_max("scores")).cast("int")
    return scored.withColumn("topic", F.get(F.array(*[F.lit(n) for n in names]), best - 1)).drop("scores")


def topic_purchase_rates(dialogs: DataFrame, topics: DataFrame, labels: DataFrame,
                         targets: list[str] = TARGET_COLS) -> DataFrame:
    """Per topic and label: clients who called about it in a month, and how many bought in the next.

    A client counts once per topic and report month, and once per report month
    in the base rate.  ``lift`` is null where nobody bought.
    """
    called = (closest_topic(dialogs, topics)
              .groupBy("client_id", report_month_of_time(F.col("event_time")).alias("mon"))
              .agg(F.collect_set("topic").alias("topics")))
    names = [*targets, "is_target"]
    # A null topic stands for all topics together, so the base rate comes out of the same aggregation.
    either = F.explode(F.concat("topics", F.array(F.lit(None).cast("string")))).alias("topic")
    counts = (called.join(labels, ["client_id", "mon"]).select(either, *names).groupBy("topic")
              .agg(F.count(F.lit(1)).alias("clients"), *[F.count_if(F.col(n) == 1).alias(n) for n in names]))
    long = counts.select("topic", "clients", F.inline(F.array(*[
        F.struct(F.lit(n).alias("label"), F.col(n).alias("buyers")) for n in names]))) \
        .withColumn("rate", F.col("buyers") / F.col("clients"))
    base = F.max(F.when(F.col("topic").isNull(), F.col("rate"))).over(Window.partitionBy("label"))
    return (long.withColumn("base_rate", base).where(F.col("topic").isNotNull())
            .select("topic", "label", "clients", "buyers", "rate", "base_rate",
                    (F.col("rate") / F.nullif("base_rate", F.lit(0.0))).alias("lift")))

"""Exact text de-duplication by a tree merge of digest runs."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthpanel.plans.common import materialise


def fold_ascii_case(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest",
                 runs: int = 64, fan_in: int = 4) -> DataFrame:
    """Group rows of equal text and name the row of each group that stays.

    Texts are equal when they are identical after lower-casing A-Z.  Rows are
    dealt to ``runs`` digest runs by their id.  Each merge round brings
    ``fan_in`` neighbouring runs together and keeps one entry per digest, so a
    text that makes up a large share of the corpus arrives at the last round as
    a handful of entries.  The winners then travel back along the same runs,
    which spreads the copies of one text over ``runs`` join keys.  An entry is
    identified by SHA-256, a second 64-bit hash and the length together.

    Null text counts as empty text.  Rows without an id cannot be named and are
    left out.  Rows that repeat an id are counted one by one and share a fate.
    An empty table gives an empty result.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the lower-cased text), one row per input row.
    """
    pick = {"largest": F.max, "smallest": F.min}[keep]
    key = ["text_sha256", "check", "n_bytes"]
    text = fold_ascii_case(F.col(text_col))
    digests = (docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), text.alias("t"))
               .select("id", F.sha2("t", 256).alias("text_sha256"), F.xxhash64("t").alias("check"),
                       F.octet_length("t").alias("n_bytes"),
                       F.pmod(F.xxhash64("id"), F.lit(runs)).cast("int").alias("run")))
    digests = materialise(docs.sparkSession, digests, "text_digests")

    first = digests.groupBy("run", *key).agg(pick("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    merged, left = first, runs
    while left > 1:
        left = -(-left // fan_in)
        merged = (merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int")).groupBy("run", *key)
                  .agg(pick("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    winners = first.select("run", *key).join(merged.drop("run"), key)
    return (digests.join(winners, ["run", *key])
            .select(F.col("id").alias(id_col), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"),
                    "text_sha256"))

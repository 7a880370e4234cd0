"""Prepare a text corpus for training: five stages from raw documents to token ids.

Each stage takes the documents that the stage before it kept, as a table that
was written and read again, so a stage can be repeated without the earlier ones.
All stages but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthpanel.llm.batches import tokenizer_file
from monthpanel.llm.decontamination import contaminated
from monthpanel.llm.exact_dedup import exact_groups, fold_ascii_case
from monthpanel.llm.language import fit_language_model, language_probability
from monthpanel.llm.near_dedup import near_duplicates
from monthpanel.llm.pieces import encode_pieces
from monthpanel.plans.common import materialise

# Clean documents that the model had not seen all scored above 0.9, random letters of a paragraph's length almost all below 0.1.
LEAST_LANGUAGE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those that are letter noise rather than any language.

    A document stays if it is in some language with a probability of at least
    ``LEAST_LANGUAGE``.  Without any labelled document all with letters stay.
    """
    model = fit_language_model(docs, noise=True)
    found = docs.select(F.struct(*docs.columns).alias("row"), language_probability(docs, model).alias("known"))
    return found.where(F.col("known") >= LEAST_LANGUAGE).select("row.*")


def with_key(docs: DataFrame) -> DataFrame:
    """``row``, ``text`` and ``key``: the id, or for a row without one a number from its text that is larger than usual ids.

    All columns of the input are in ``row``, so none of them can clash with a name used here.
    """
    made = F.shiftrightunsigned(F.xxhash64(fold_ascii_case(F.col("text"))), 1).bitwiseOR(F.lit(1 << 62))
    return docs.select(F.struct(*docs.columns).alias("row"), "text", F.coalesce("doc_id", made).alias("key"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the smallest id; one without an id only if none has one.

    Null and empty texts are equal.
    """
    keyed = with_key(docs)
    keyed = keyed.where("row.doc_id is not null").union(keyed.where("row.doc_id is null").dropDuplicates(["key"]))
    copies = exact_groups(keyed, "key", keep="smallest").where("not kept").select("key")
    return keyed.join(copies, "key", "left_anti").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, similarity 0.8 or more.

    The smallest id stays.  Texts without words are copies of nothing.
    """
    keyed = with_key(docs)
    copies = near_duplicates(keyed, "key").where("not kept").select("key")
    return keyed.join(copies, "key", "left_anti").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark; null and empty texts contain none."""
    keyed = with_key(docs)
    leaks = contaminated(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "key").select("key").distinct()
    return keyed.join(leaks, "key", "left_anti").select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, the bytes each token stands for, and the text they decode to."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact de-duplication", drop_exact_copies),
    ("near de-duplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written to the shared work folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(spark, stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs

"""Corpus queries: each reads its whole table from ``tables_dir`` and applies one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthpanel.llm.batches import tokenizer_file
from monthpanel.llm.decontamination import contaminated
from monthpanel.llm.exact_dedup import exact_groups
from monthpanel.llm.language import identify_languages
from monthpanel.llm.mixture import mix_report
from monthpanel.llm.near_dedup import near_duplicates
from monthpanel.llm.personal_data import personal_data_report
from monthpanel.llm.phrases import collocations
from monthpanel.llm.pieces import piece_report
from monthpanel.llm.repeats import repeat_report
from monthpanel.llm.secrets import secret_report
from monthpanel.llm.token_count import count_tokens
from monthpanel.llm.warc import archive_report


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts and the document of each group that stays, the one with the largest id."""
    return exact_groups(_table(spark, tables_dir, "documents"), keep="largest")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the base spans, and all spans."""
    return secret_report(_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary, and whether they exceed a context of 512."""
    return count_tokens(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as counts and digests."""
    return piece_report(_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that learns outside the held-out fold."""
    return identify_languages(_table(spark, tables_dir, "documents"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the pattern matches, and all spans."""
    return personal_data_report(_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingle sets overlap by 80 % or more, named by their smallest id."""
    return near_duplicates(_table(spark, tables_dir, "documents"), size=4)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain at least half the words of a benchmark item, in any order of passages."""
    return contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All web pages written to archives and read back: size and digest of each payload, and who stores it."""
    return archive_report(_table(spark, tables_dir, "pages"))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier document has."""
    return repeat_report(_table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a training mix with weighted sources takes of every document."""
    return mix_report(_table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 most strongly bound phrases of two to four words in each language."""
    return collocations(_table(spark, tables_dir, "documents"))

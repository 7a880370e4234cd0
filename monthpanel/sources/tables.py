"""Readers and writers for the pipeline's tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthpanel.sources.schemas import SCHEMAS


class MissingColumnError(ValueError):
    """A shard lacks a column of its declared schema."""


def conform(df: DataFrame, schema: T.StructType, source: str = "input") -> DataFrame:
    """Select the declared columns by name and cast them to the declared types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise MissingColumnError(f"{source} lacks column(s) {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet(spark: SparkSession, *paths: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet shards, appended by column name (duplicates kept).

    With a schema, every shard must hold the declared columns; they are cast to
    the declared types.  Shards that differ in physical types are merged.
    """
    df = spark.read.option("mergeSchema", "true").parquet(*paths)
    return conform(df, schema, ", ".join(paths)) if schema is not None else df


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table of ``tables_dir`` with its declared schema (if any)."""
    return read_parquet(spark, table_path(tables_dir, name), schema=SCHEMAS.get(name))


# Quotes are doubled inside quoted values and nothing is trimmed, so that every string comes back as it was;
# an empty string is written as "" and a null as nothing at all.
KEY_FILE = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_keys_csv(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read headed comma-separated key files with a declared schema.

    ``path`` names files or folders, whose subfolders are read too.  Values may
    hold commas, quotes and line breaks.
    """
    # Spark puts this value in place of nothing and then takes it for null; no real value equals it.
    null = uuid.uuid4().hex
    return (spark.read.schema(schema).options(**KEY_FILE, nullValue=null, emptyValue="")
            .options(multiLine="true", recursiveFileLookup="true", mode="FAILFAST").csv(path))


def write_keys_csv(df: DataFrame, path: str) -> str:
    """Write a key list that ``read_keys_csv`` reads back unchanged, as a single file: such lists are short."""
    df.coalesce(1).write.options(**KEY_FILE, nullValue="", emptyValue='""').csv(path)
    return path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  compression: str = "zstd", mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet (optionally partitioned) and return the path."""
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, compression: str = "gzip", mode: str = "overwrite") -> str:
    """Write a headed text table; Spark writes one part file per task."""
    df.write.mode(mode).option("header", "true").option("compression", compression).csv(path)
    return path


def write_bucketed(df: DataFrame, path: str, keys: list[str], buckets: int) -> DataFrame:
    """Write ``df`` in ``buckets`` files by a hash of ``keys`` and return it as read from there.

    Tables written with the same keys and number of buckets join on these keys
    without moving a row.  The catalog entry that tells Spark about the buckets
    lasts as long as the session's catalog; the files are found under ``path``.
    """
    name = f"bucketed_{uuid.uuid4().hex}"
    (df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", path).option("compression", "zstd").format("parquet").saveAsTable(name))
    return df.sparkSession.table(name)

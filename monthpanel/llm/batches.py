"""Arrow plumbing shared by the operators that read whole texts in Python."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 16 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_chunks(batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES) -> Iterator[tuple[pa.Array, list[str]]]:
    """(ids, texts) in runs of about ``size`` bytes, so that long texts don't swell one output batch.

    The first column holds the ids, the second the texts; a null text is an empty one.
    """
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        chunk = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // size
        edges = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield ids[start:end], [t or "" for t in texts[start:end].to_pylist()]


def map_texts(docs: DataFrame, id_col: str, text_col: str, work: Callable, schema: str, size: int = CHUNK_BYTES) -> DataFrame:
    """Run ``work(texts) -> list of Arrow arrays`` over the texts, about ``size`` bytes at a time.

    ``schema`` names the columns of those arrays.

    Every row gives one row, keyed by its id; other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_chunks(batches, size):
            yield pa.RecordBatch.from_arrays([ids, *work(texts)], names=["id", *names])

    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, {schema}")
    return out.withColumnRenamed("id", id_col)

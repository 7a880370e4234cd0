"""Token counts by byte-pair merging over a heap and a linked list, without producing token ids."""

from __future__ import annotations

import json
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthpanel.llm.batches import map_texts

# The word pattern of byte-level BPE vocabularies; a letter run keeps the space before it.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeCounter(dict):
    """word -> number of tokens, filled on first use and emptied when it holds ``limit`` words.

    Symbols are numbered as they arise: 0 to 255 are the bytes, then one number
    per merged string.  ``pairs`` maps two symbols to (rank, merged symbol).
    """

    def __init__(self, vocabulary: bytes, limit: int = 400_000):
        spec = json.loads(vocabulary)
        numbers = byte_symbols()
        self.pairs: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            merged = numbers.setdefault(left + right, len(numbers))
            self.pairs[numbers[left], numbers[right]] = rank, merged
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take in the text around them are not supported")
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.words = regex.compile(WORDS)
        self.limit = limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = count = self.merge(word.encode())
        return count

    def merge(self, word: bytes) -> int:
        """Initial symbols less merges: pop the lowest-ranked adjacent pair until none is left."""
        symbols, end, pairs = list(word), len(word), self.pairs
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(*pairs[p], i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in pairs]
        heapify(heap)
        count = end
        while heap:
            _, merged, i, (left, right) = heappop(heap)
            j = after[i]
            if symbols[i] != left or j == end or symbols[j] != right:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = merged, -1
            after[i] = k = after[j]
            count -= 1
            if k < end:
                before[k] = i
                if (p := (merged, symbols[k])) in pairs:
                    heappush(heap, (*pairs[p], i, p))
            if (h := before[i]) >= 0 and (p := (symbols[h], merged)) in pairs:
                heappush(heap, (*pairs[p], h, p))
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token written out in the text is one token."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.words.findall(p))) for p in parts)


@lru_cache(maxsize=2)
def _counter(vocabulary: bytes) -> MergeCounter:
    return MergeCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """Count the tokens of every whole text under a byte-level BPE vocabulary file.

    Only ids and counts leave the tasks.  Each Python worker remembers the
    counts of words it has met, within a fixed number of words.  A null or
    empty text has 0 bytes and 0 tokens; null and repeated ids keep their rows.

    Returns ``id_col``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).
    """
    with open(vocabulary, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def work(texts: list[str]) -> list[pa.Array]:
        counter = _counter(shared.value)
        return [pa.array([len(t.encode()) for t in texts], pa.int64()),
                pa.array([counter.count(t) for t in texts], pa.int64())]

    counted = map_texts(docs, id_col, text_col, work, "n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

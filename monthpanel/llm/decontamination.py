"""Benchmark passages in a corpus, found by greedy string tiling."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from monthpanel.llm.batches import text_chunks
from monthpanel.llm.shingles import PUNCTUATION, shingle_hashes, word_hashes


# Scripts without spaces between words, and how much of a word one character is, in twelfths.
WORD = 12
HAN_KANA, HAN_KANA_SHARE = "\u3005-\u3007\u3041-\u3096\u30a1-\u30fa\u30fc\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff", 8
SOUTH_EAST, SOUTH_EAST_SHARE = "\u0e01-\u0e4e\u0e81-\u0ece\u1000-\u1049\u1780-\u17d3", 3  # Thai, Lao, Burmese, Khmer
UNSPACED = re.compile(f"[{HAN_KANA}{SOUTH_EAST}]")
WIDE_PUNCTUATION = re.compile("[\u3001-\u3003\u3008-\u301f\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")


def split_words(text: str, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, and from each word on the end of the shortest run that is worth ``seed`` words.

    In scripts without spaces every character stands as a word of its own, but
    is worth only its share of one.  The end is past the last word where too little is left.
    """
    if len(text.encode("latin-1", "ignore")) == len(text) or not UNSPACED.search(text):
        words = word_hashes(text, PUNCTUATION)
        return words, np.arange(seed, len(words) + seed)
    spaced = UNSPACED.sub(r" \g<0> ", WIDE_PUNCTUATION.sub(" ", text))
    words = word_hashes(spaced, PUNCTUATION)
    share = dict.fromkeys(word_hashes(" ".join(set(UNSPACED.findall(text)))).tolist(), HAN_KANA_SHARE)
    share |= dict.fromkeys(word_hashes(" ".join(set(re.findall(f"[{SOUTH_EAST}]", text)))).tolist(), SOUTH_EAST_SHARE)
    worth = np.cumsum([0, *(share.get(w, WORD) for w in words.tolist())])
    return words, np.searchsorted(worth, worth[:-1] + seed * WORD)


def seeds(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the run from each word to its end, for all words whose run is complete."""
    sizes = (ends - np.arange(len(words)))[ends <= len(words)]
    if len(sizes) and sizes.min() == sizes.max():
        return shingle_hashes(words, int(sizes[0]))[:len(sizes)]
    hashes = np.zeros(len(sizes), np.uint64)
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        hashes[own] = shingle_hashes(words, int(size))[own]
    return hashes


def greedy_tiles(diagonals: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """Non-overlapping matches (start in the text, start in the item, length), always the longest that is left.

    ``starts`` and ``diagonals`` (start in the text less start in the item) are
    the matches of seeds; ``ends`` has the end of the seed at each word of the
    text.  Seeds that follow each other on a diagonal are one longer match.  A
    match that runs into an earlier tile is cut to the parts that are still
    free and hold a seed, which compete again by their length.
    """
    order = np.lexsort((starts, diagonals))
    d, s = diagonals[order], starts[order]
    breaks = np.flatnonzero((np.diff(d) != 0) | (np.diff(s) != 1)) + 1
    first, last = np.append(0, breaks), np.append(breaks, len(s)) - 1
    heap = [(int(s[a] - ends[s[b]]), int(s[a]), int(s[a] - d[a])) for a, b in zip(first, last)]
    heapify(heap)
    in_text: set[int] = set()
    in_item: set[int] = set()
    tiles = []
    while heap:
        size, i, j = heappop(heap)
        free = [k for k in range(-size) if i + k not in in_text and j + k not in in_item]
        if len(free) == -size:
            tiles.append((i, j, -size))
            in_text.update(range(i, i - size))
            in_item.update(range(j, j - size))
        elif free:
            for part in np.split(free, np.flatnonzero(np.diff(free) > 1) + 1):
                if ends[i + part[0]] <= i + part[-1] + 1:
                    heappush(heap, (-len(part), i + int(part[0]), j + int(part[0])))
    return tiles


class SeedIndex:
    """Every run worth ``seed`` words of a block of benchmark items, sorted by its hash."""

    def __init__(self, items: list[Row], seed: int):
        self.ids, self.seed = [r.item_id for r in items], seed
        words = [split_words(r.text or "", seed) for r in items]
        self.length = np.array([len(w) for w, _ in words])
        grams = [seeds(*w) for w in words]
        item = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        hashes = np.concatenate(grams)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.place = hashes[order], item[order], place[order]

    def matches(self, text: str, least: float) -> Iterator[tuple[int, int, int, float]]:
        """(item, tiles, words covered, coverage) of the items that ``text`` covers to ``least`` or more."""
        words, ends = split_words(text, self.seed)
        grams = seeds(words, ends)
        if not len(grams) or not len(self.hashes):
            return
        low = np.searchsorted(self.hashes, grams)
        at = np.flatnonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == grams)
        if not len(at):
            return
        count = np.searchsorted(self.hashes, grams[at], side="right") - low[at]
        start = np.repeat(at, count)
        hit = np.repeat(low[at] - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, place = self.item[hit], self.place[hit]
        order = np.argsort(item, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(item[order])) + 1):
            i = int(item[own[0]])
            within, first = np.unique(place[own], return_index=True)
            size = ends[start[own][first]] - start[own][first]
            reach = np.minimum(np.diff(within, append=within[-1] + size[-1]), size).sum()
            if reach < least * self.length[i]:
                continue  # even all seeds together cover too little
            tiles = greedy_tiles(start[own] - place[own], start[own], ends)
            covered = sum(t[2] for t in tiles)
            if covered >= least * self.length[i]:
                yield i, len(tiles), covered, covered / self.length[i]


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                 item_text_col: str = "text", seed: int = 5, coverage: float = 0.5, block_bytes: int = 16 << 20) -> DataFrame:
    """Pairs of a document and a benchmark item whose words the document covers to the share ``coverage``.

    Words are compared without case and punctuation.  Tiles are at least
    ``seed`` words long and may stand in any order, so passages that were cut
    up and rearranged still count.  Chinese, Japanese, Thai, Lao, Burmese and
    Khmer are compared by characters; there a tile has at least as many
    characters as ``seed`` words have on average: 8 in Chinese and Japanese, 20
    in the others for a ``seed`` of 5.

    The benchmark is the query set.  It is taken in blocks of about
    ``block_bytes`` of text; each block's index is sent to all tasks and each
    block reads the corpus once, so memory stays the same however large the
    benchmark is.  Documents are never shuffled.

    A null or empty text matches nothing.  Neither do items shorter than one
    tile: so few words also stand in texts that never saw the benchmark.
    Rows with null or repeated ids are reported under the id they have.

    Returns ``id_col``, ``item_id``, ``n_tiles``, ``n_words`` (covered; or characters) and ``coverage``.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    kinds = [f.dataType.simpleString() for f in (docs.schema[id_col], items.schema["item_id"])]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(SeedIndex(rows, seed) if rows else None)
        schema = pa.schema([("n_tiles", pa.int64()), ("n_words", pa.int64()), ("coverage", pa.float64())])

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for ids, chunk in text_chunks(batches) if index else ():
                found = [(k, *m) for k, t in enumerate(chunk) for m in index.matches(t, coverage)]
                if found:
                    row, item, *rest = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(row)), pa.array([index.ids[i] for i in item]),
                         *(pa.array(c, t) for c, t in zip(rest, schema.types))], names=["id", "item_id", *schema.names])

        return texts.mapInArrow(run, f"id {kinds[0]}, item_id {kinds[1]}, n_tiles long, n_words long, coverage double")

    return reduce(DataFrame.union, map(search, range(blocks))).withColumnRenamed("id", id_col)

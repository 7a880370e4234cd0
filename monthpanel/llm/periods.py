"""Periodic runs: stretches of a text that repeat the same words over and over."""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthpanel.llm.batches import map_texts
from monthpanel.llm.shingles import shingle_hashes


def suffix_array(words: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n, length = len(words), 1
    rank = np.unique(words, return_inverse=True)[1]
    while True:
        following = np.zeros(n, np.int64)
        following[:-length] = rank[length:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        length *= 2
        if length >= n or rank[order[-1]] == n - 1:
            return order


def common_prefixes(words: list[int], order: list[int]) -> list[int]:
    """Length of the common prefix of each suffix with the one before it in sorted order."""
    n, shared = len(words), 0
    place, out = [0] * n, [0] * n
    for i, start in enumerate(order):
        place[start] = i
    for start in range(n):
        if place[start] == 0:
            shared = 0
            continue
        other = order[place[start] - 1]
        end = n - max(start, other)
        while shared < end and words[start + shared] == words[other + shared]:
            shared += 1
        out[place[start]] = shared
        shared = max(shared - 1, 0)
    return out


def find_runs(words: np.ndarray, shortest: int = 12) -> list[tuple[int, int, int]]:
    """All maximal periodic runs of a word sequence as sorted (start, length, period).

    A run is at least ``shortest`` words and two periods long.  Sets of suffixes
    are united by decreasing length of their common prefix.  Where two
    positions first become neighbours in one set and are no further apart than
    the prefix they share, the words between them repeat.  The pair at the very
    start of a run shares all of the run but one period, so that each run is
    reported once, by that pair.
    """
    depth = (shortest + 1) // 2
    windows = shingle_hashes(words.astype(np.uint64), depth)
    if len(words) < shortest or len(np.unique(windows)) == len(windows):
        return []
    order = suffix_array(words)
    words, order = words.tolist(), order.tolist()
    shared = np.array(common_prefixes(words, order))
    deep = np.flatnonzero(shared >= depth)
    root: dict[int, int] = {}
    members: dict[int, list[int]] = {}

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up]
        return x

    runs = []
    for i in deep[np.argsort(-shared[deep], kind="stable")].tolist():
        a, b, reach = find(order[i - 1]), find(order[i]), int(shared[i])
        large, small = members.setdefault(a, [a]), members.setdefault(b, [b])
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        for before, position, after in zip([-1, *small], small, [*small[1:], len(words)]):
            at = bisect_left(large, position)
            pairs = []
            if at and large[at - 1] > before:
                pairs.append((large[at - 1], position))
            if at < len(large) and large[at] < after:
                pairs.append((position, large[at]))
            for left, right in pairs:
                if right - left <= reach and right - left + reach >= shortest and (
                        left == 0 or words[left - 1] != words[right - 1]):
                    runs.append((left, right - left + reach, right - left))
        for position in small:
            insort(large, position)
        root[b] = a
        del members[b]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 12) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut back to one period.

    Words lie between ASCII white space and are compared as they are.  Returns
    ``id_col``, ``runs`` (an array of start, length and period, counted in
    words, by start and then period) and ``collapsed`` (the words outside of any
    run's repetitions, joined by single spaces).

    A null or empty text has no runs and collapses to the empty text.  Each text
    is worked through on its own, in time near to linear in its length; rows
    without an id and repeated rows are treated like all others.
    """
    def work(texts: list[str]) -> list[pa.Array]:
        found, left = [], []
        for text in texts:
            words = text.encode().split()
            # A word's number is the place where it first occurs.
            runs = find_runs(np.fromiter(map({}.setdefault, words, count()), np.int64, len(words)), shortest)
            if runs:
                edge = np.zeros(len(words) + 1, np.int64)
                for start, length, period in runs:
                    edge[start + period] += 1
                    edge[start + length] -= 1
                words = [w for w, inside in zip(words, np.cumsum(edge).tolist()) if not inside]
            found.append([dict(start=s, length=n, period=p) for s, n, p in runs])
            left.append(b" ".join(words).decode())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        return [pa.array(found, kind), pa.array(left, pa.string())]

    rows = docs.select(F.col(id_col), F.col(text_col))
    return map_texts(rows, id_col, text_col, work, "runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest run, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    # The first of the greatest: the longest run, then the smallest start, then the smallest period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"),
                                                              (-r.period).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    found = found.withColumn("best", best)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

"""Periodic runs against their definition, checked at every place and period."""

import random

import numpy as np
import pytest

from monthpanel.llm.periods import find_runs, periodic_runs


def by_definition(words, shortest):
    n, out = len(words), {}
    for q in range(1, n // 2 + 1):
        start = 0
        while start < n - q:
            end = start
            while end < n - q and words[end] == words[end + q]:
                end += 1
            if end > start and end - start + q >= max(shortest, 2 * q):
                out.setdefault((start, end - start + q), q)  # the smallest period comes first
            start = end + 1
    return sorted(((s, length, q) for (s, length), q in out.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("seed", range(300))
def test_runs_match_the_definition(seed):
    rng = random.Random(seed)
    words = []
    while len(words) < rng.randrange(1, 120):
        part = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(1, 14))]
        words += (part * rng.choice([1, 1, 2, 3, 6]))[:rng.randrange(1, 60)]
    for shortest in (2, 5, 12):
        assert find_runs(np.array(words), shortest) == by_definition(words, shortest)


def test_long_text_of_one_word():
    assert find_runs(np.zeros(100_000, np.int64)) == [(0, 100_000, 1)]


def test_texts(spark):
    rows = [(1, "a b " * 10 + "c", "x"), (2, None, None), (3, " \t\n", ""), (4, "A a " * 5, ""), (None, "é " * 12, ""), (1, "a b " * 10 + "c", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    ab = (1, [(0, 20, 2)], "a b c")
    assert sorted(found, key=repr) == sorted([ab, (2, [], ""), (3, [], ""), (4, [], "A a A a A a A a A a"), (None, [(0, 12, 1)], "é"), ab], key=repr)
    assert periodic_runs(docs.limit(0)).count() == 0

"""Near-duplicate groups against a comparison of all pairs."""

import os
import random
import re

import pytest

from monthpanel.llm.components import connected_components
from monthpanel.llm.near_dedup import near_duplicates, remaining_pairs, shingle_sets


def brute(rows, size, percent=80):
    """(doc_id, set size, smallest reachable id, kept) by comparing every pair of shingle sets."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
        sets[i] = grams
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    order = sorted(sets, key=lambda i: len(sets[i]))
    for x, i in enumerate(order):
        for j in order[x + 1:]:
            if len(sets[i]) * 100 < percent * len(sets[j]):
                break
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return sorted((i, len(s), top(i), top(i) == i) for i, s in sets.items())


@pytest.mark.parametrize("size", [4, 5])
def test_real_documents(spark, sf001, size):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(map(tuple, near_duplicates(docs, size=size).collect())) == brute(rows, size)


def test_made_up_chains_and_large_groups(spark):
    """Made-up texts: a chain of small edits, a large group of near copies, a passage in many texts, odd rows."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = [None, "", " \n", "one two", "ONE  two", "one two three four five", "É x y z", "é x y z"]
    chain = [word() for _ in range(120)]
    for _ in range(12):
        chain = list(chain)
        chain[rng.randrange(120)] = word()
        texts.append(" ".join(chain))
    base = [word() for _ in range(90)]
    for _ in range(150):
        copy = list(base)
        copy[rng.randrange(90)] = word()
        texts.append(" ".join(copy))
    passage = " ".join(word() for _ in range(30))
    texts += [passage + " " + " ".join(word() for _ in range(rng.randint(0, 60))) for _ in range(80)]
    texts += [" ".join(base[:n]) for n in range(4, 24)]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    assert sorted(map(tuple, near_duplicates(docs, size=4).collect())) == brute(list(enumerate(texts)), 4)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_links_do_not_depend_on_the_sketch(spark):
    """Made-up texts in pairs near the threshold, with sketches too short to show that they are alike."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghijklm") for _ in range(7))
    rows = []
    for pair in range(150):
        one = [word() for _ in range(120)]
        other = list(one)
        for at in rng.sample(range(4, 115, 5), 3):
            other[at] = word()
        rows += [(2 * pair, " ".join(one)), (2 * pair + 1, " ".join(other))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates(docs, size=4, k=6).collect())) == brute(rows, 4)


def test_copies_too_far_apart_are_not_compared(spark):
    """Made-up texts: 200 copies of one passage that each end in so many words of their own that none are linked."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefghijklm") for _ in range(7))
    passage = [word() for _ in range(170)]
    rows = [(i, " ".join(passage + [word() for _ in range(30)])) for i in range(200)]
    rows.append((200, rows[0][1] + " " + word()))
    docs = spark.createDataFrame(rows, "id long, text string")
    alone = spark.createDataFrame([], "node long, root long")
    found = [tuple(r) for r in remaining_pairs(shingle_sets(docs, 4), alone, 80).collect()]
    assert (0, 200) in found and len(found) <= 201
    assert brute(rows, 4) == sorted(map(tuple, near_duplicates(docs, "id", size=4).collect()))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(300, 200), (200, 250), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(1, 101)} | {250: 200, 300: 200}

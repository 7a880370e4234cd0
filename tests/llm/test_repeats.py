"""Removed repeats against a dictionary of all strings."""

import hashlib
import os
import random

import numpy as np

from monthpanel.llm import repeats
from monthpanel.llm.repeats import common_keys, deal_texts, repeat_report, repeated_spans, shared_prefixes, unpack_marks


def brute(rows, length):
    """(doc_id, bytes, removed bytes, removed runs, digest of the rest) from the first owner of every string."""
    first = {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            first.setdefault(data[k:k + length], i)
    out = []
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if first[data[k:k + length]] < i:
                gone[k:k + length] = b"\1" * length
        runs = len([r for r in bytes(gone).split(b"\0") if r])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((i, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_interval_expansion():
    rng = random.Random(5)
    for _ in range(200):
        text = b"".join(bytes(rng.choices(b"ab", k=rng.randint(1, 20))) + b"\xff" for _ in range(rng.randint(1, 6)))
        n = rng.randint(1, 6)
        at, group = shared_prefixes(np.frombuffer(text, np.uint8), n)
        groups = {}
        for k in range(len(text) - n + 1):
            if b"\xff" not in text[k:k + n]:
                groups.setdefault(text[k:k + n], set()).add(k)
        found = {g: set(at[group == g].tolist()) for g in set(group.tolist())}
        assert sorted(map(sorted, found.values())) == sorted(sorted(g) for g in groups.values() if len(g) > 1)


def test_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(map(tuple, repeat_report(docs).collect())) == brute(rows, 50)


def test_made_up_texts(spark):
    rng = random.Random(8)
    passage = "".join(rng.choice("abcdé ") for _ in range(90))
    texts = [None, "", "x" * 49, "x" * 50, "x" * 500, "ab" * 100, "ba" * 80, passage, passage[3:70] + "!" + passage[10:]]
    texts += ["".join(rng.choice("abcdé ") for _ in range(rng.randint(0, 60))) + passage[rng.randint(0, 40):] for _ in range(40)]
    texts += [passage * 2] * 3
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int").repartition(5)
    assert sorted(map(tuple, repeat_report(docs).collect())) == brute(rows, 50)
    assert repeat_report(docs.limit(0)).count() == 0


def test_only_shared_keys_are_sent(spark):
    """Texts of their own leave nothing to compare, and a passage in two of them only its own few pieces."""
    rng = random.Random(3)
    own = ["".join(rng.choices("abcdefgh ", k=2000)) for _ in range(40)]
    passage = "".join(rng.choices("abcdefgh ", k=200))

    def sent(texts):
        docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
        dealt, parts = deal_texts(docs, 4000)
        assert parts > 10
        marks = sum(len(unpack_marks(r.marks)) for r in common_keys(dealt, parts, 3, 50).collect())
        return marks, sorted(map(tuple, repeated_spans(dealt, parts).collect()))

    assert sent(own) == (0, [])
    marks, spans = sent([t + passage if i < 9 else t for i, t in enumerate(own)])
    assert 0 < marks < 9 * 40
    assert {i for i, _, _ in spans} == set(range(1, 9))
    assert min(s for _, s, _ in spans) >= 1990 and max(e for _, _, e in spans) == 2200


def test_short_common_strings_are_not_sorted(monkeypatch):
    """Pieces that have only a short string in common are told apart before any suffix is sorted."""
    rng = random.Random(4)
    pieces = [("".join(rng.choices("abcdefgh", k=30)) + "a common string of 30 letters." + "".join(rng.choices("abcdefgh", k=15))).encode()
              for _ in range(50)]
    sizes = []
    monkeypatch.setattr(repeats, "shared_prefixes", lambda data, length: sizes.append(len(data)) or shared_prefixes(data, length))
    ids = np.arange(50)
    assert repeats.earlier_strings(ids, ids * 0, pieces, 50) == [] and sizes == []
    pieces[7] = b"x" + pieces[3][:60]
    assert repeats.earlier_strings(ids, ids * 0, pieces, 50) == [(7, 1, 61)]
    assert sizes == [len(pieces[3]) + len(pieces[7]) + 2]

"""The weighted mix of sources against a plain sharing of words and its promises per source."""

import random

import pytest

from monthpanel.llm.mixture import mixed_documents, source_mix

SCHEMA = "doc_id long, source string, text string, _copies string"


def shared_out(sizes, weights, most):
    """Targets by the rule as told: share by weight, cut at the limit, share the rest again."""
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in sizes if s not in fixed]
        each = (total - sum(fixed.values())) / (sum(weights[s] for s in free) or 1)
        over = [s for s in free if each * weights[s] > most * sizes[s]]
        if not over:
            return fixed | {s: each * weights[s] for s in free}
        fixed |= {s: most * sizes[s] for s in over}


def documents(rng, sources, rows):
    out = []
    for i in range(rows):
        source = rng.choice(sources)
        n = min(int(rng.paretovariate(0.9)) - 1, 3000)
        out.append((i, source, rng.choice([" ", "\t", "\n", "\x0b"]).join(["wört x"] * n), "clash"))
    return out


@pytest.mark.parametrize("sources", [["a"] * 6 + ["b", "c", None], ["é", "z", "a", "b", "c", "d", "e"], ["one"]])
def test_targets_and_words_taken(spark, sources):
    rows = documents(random.Random(len(sources)), sources, 3000) + [(5000, "empty", None, ""), (5001, "empty", " \r", ""), (None, "a", "x y", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = source_mix(docs.repartition(7)).collect()
    assert len(found) == len(rows)
    sizes, taken, longest, target = {}, {}, {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        longest[r.source] = max(longest.get(r.source, 0), r.size)
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    names = sorted([s for s in sizes if s is not None], key=str.encode) + [None] * (None in sizes)
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    assert target == pytest.approx(shared_out(sizes, weights, 3))
    for r in found:
        assert r.source_size == sizes[r.source]
    for s in sizes:
        assert abs(taken[s] - target[s]) <= longest[s] + 1
    again = source_mix(docs.repartition(3)).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, again))


def test_mix_writes_each_document_as_often_as_taken(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 4 == 0], "w " * (i % 7), None) for i in range(200)], SCHEMA)
    mix = source_mix(docs)
    written = mixed_documents(docs, mix)
    assert written.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in written.groupBy("doc_id").count().collect()}
    assert counts == {r.doc_id: r.copies for r in mix.collect() if r.copies}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert source_mix(docs).count() == 0

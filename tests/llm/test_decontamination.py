"""Greedy string tiling against a word-by-word version, and leaks planted in made-up texts."""

import random

import numpy as np
from pyspark.sql import Row

from monthpanel.llm.decontamination import SeedIndex, contaminated


def tile_plainly(text, item, seed):
    """Words covered by marking the longest unmarked common run again and again."""
    used_text, used_item, covered = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while (i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n]
                       and i + n not in used_text and j + n not in used_item):
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < seed:
            return covered
        used_text.update(range(i, i + n))
        used_item.update(range(j, j + n))
        covered += n


def test_tiles_like_the_plain_version():
    rng = random.Random(4)
    for _ in range(300):
        item = [rng.choice("abcdefg") for _ in range(rng.randint(3, 14))]
        text = [rng.choice("abcdefg") for _ in range(rng.randint(0, 25))]
        for _ in range(rng.randint(0, 3)):
            a = rng.randrange(len(item))
            at = rng.randint(0, len(text))
            text[at:at] = item[a:a + rng.randint(3, 9)]
        index = SeedIndex([Row(item_id=1, text=" ".join(item))], 3)
        found = [m[2] for m in index.matches(" ".join(text), 1e-9)]
        assert sum(found) == tile_plainly(text, item, 3), (text, item)


def test_leaks(spark):
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("abcdefghij"), 6)) for _ in range(5000)]
    say = lambda n: " ".join(rng.choice(words, n))
    items = [say(40) for _ in range(30)] + [None, "", "too short"]
    cut = items[3].split()
    texts = [say(200), say(50) + " " + items[0] + " " + say(50), (items[1] + "! ").upper() * 2, None, "",
             " ".join(cut[28:] + ["and"] + cut[14:28] + ["then"] + cut[:14]), " ".join(items[4].split()[:15]), "too short"]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)] + [(1, texts[1], 9)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for size in (1 << 20, 2000):
        found = contaminated(docs, bench, block_bytes=size).collect()
        assert sorted((r.doc_id, r.item_id, r.coverage) for r in found) == [(1, 0, 1.0), (1, 0, 1.0), (2, 1, 1.0), (5, 3, 1.0)]
    assert contaminated(docs.limit(0), bench).count() == 0 and contaminated(docs, bench.limit(0)).count() == 0


def test_scripts_without_spaces():
    rng = random.Random(8)  # random characters, made up for the test
    han, thai = ([chr(rng.randrange(*span)) for _ in range(60)] for span in ((0x4E00, 0x9FFF), (0x0E01, 0x0E2F)))
    items = ["".join(han[:30]), "".join(thai), "".join(han[30:36]), "plain words of a spaced script " + "".join(han[40:50])]
    index = SeedIndex([Row(item_id=i, text=t) for i, t in enumerate(items)], 5)
    found = lambda text: [(i, n, c) for i, _, n, c in index.matches(text, 0.5)]
    assert found("前文。" + items[0][:15] + "，" + items[0][15:] + "。 after") == [(0, 30, 1.0)]
    assert found(items[0][18:] + " cut " + items[0][:18]) == [(0, 30, 1.0)]
    assert found("ก่อน" + items[1] + "หลัง") == [(1, 60, 1.0)]
    assert found(items[3].upper()) == [(3, 16, 1.0)]
    assert found(items[2]) == found(items[0][:7]) == found(items[1][:19]) == []

"""Language identification by held-out accuracy; personal data against plain patterns on made-up texts."""

import os
import random
import re

from monthpanel.llm.language import identify_languages
from monthpanel.llm.personal_data import KINDS, base_spans, build_graph, find_personal_data, fit_field, linked_spans, luhn, \
    personal_data_report


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    truth = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    found = [r for r in identify_languages(docs).collect() if r.held_out]
    assert found and all(0 <= r.score <= 1 for r in found)
    assert sum(r.lang_pred == truth[r.doc_id] for r in found) >= 0.98 * len(found)


def test_texts_without_language(spark):
    rows = [(i, ("the with of and " if i % 2 else "der und das mit ") * 5, "en" if i % 2 else "de") for i in range(60)]
    rows += [(100, None, "en"), (101, "12 .. 34", None), (102, "", "de"), (None, "the with of and", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumnRenamed("lang", "label")
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, label_col="label").collect()}
    assert {found[i] for i in (100, 101, 102)} == {"und"} and found[None] == "en" and len(found) == 64
    assert identify_languages(docs.limit(0), label_col="label").count() == 0
    unlabelled = identify_languages(docs.where("doc_id = 1").selectExpr("doc_id", "text", "string(null) label"), label_col="label")
    assert unlabelled.first().lang_pred == "und"


def plain_spans(text):
    """The patterns as they read, without any shortcut."""
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in [(2, r"[0-9]([\x20-]?[0-9])+", 16, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 8, 15)]:
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((kind, *m.span()))
    return found


# Made-up contact data for the test; the numbers are standard examples that belong to nobody.
PARTS = ["jo.doe@mail.example.com", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-9999", "10.0.0.255", "10.0.0.256",
         "1.2.3.4.5", "@", "a@b", "a@b.c_d@e.f", "é", " ", "00012.1.1.1", "+", "12", "x@@y.z", ".", "-", "5555-5555-5555-4444"]


def test_base_patterns():
    rng = random.Random(3)
    for _ in range(4000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 7)))
        assert base_spans(text) == plain_spans(text), repr(text)
    for long in ("a" * 300_000 + "@", "1" * 300_000, "@a" * 100_000, "1." * 100_000):
        base_spans(long)
        linked_spans([long], fit_field(build_graph(["a1@b.example x1"])))


def test_other_mentions_take_the_label():
    texts = [f"mail user{i}77@mail.example.com or user{i}77@post.example.org, room {i}" for i in range(200)]
    field = fit_field(build_graph(texts))
    text = "ask kim2077@mail.example.com today. " + "Nothing here. " * 50 + "Yes, kim2077@localhost, row 12"
    start = text.index("kim2077@localhost")
    assert linked_spans([text, "row 12 is free"], field) == [[(KINDS.index("email"), start, start + 17)], []]


def test_items_repeated_in_short():
    # Made-up contact data, as above.
    texts = [f"mail user{i}.x@mail.example.com or call +1 (555) 01{i % 10}-{1000 + i}, room {i}, item {i}b" for i in range(200)]
    field = fit_field(build_graph(texts + ["jo.miller@mail.example.com, that is jo.miller, row 77"] * 50))
    text = ("Write to jane.doe@mail.example.org, support@mail.example.org or +1 (555) 010-9999. " + "Nothing here. " * 20
            + "Ask Jane.Doe. In room 12 555 010 9999 or (555) 010-9999 or 0555 0109999, our support has 555 010 9998.")
    found = [(KINDS[k], text[s:e]) for k, s, e in sorted(linked_spans([text], field)[0], key=lambda x: x[1])]
    assert found == [("email", "Jane.Doe"), ("phone", "555 010 9999"), ("phone", "555) 010-9999"), ("phone", "0555 0109999")]


def test_distance_does_not_matter():
    # Made-up contact data, as above.
    field = fit_field(build_graph([f"mail user{i}.x@mail.example.com, room {i}, item {i}b" for i in range(200)]))
    text = "jane.doe@mail.example.org: " + "ask jane.doe in room 12, " * 60
    assert len(linked_spans([text], field)[0]) == 60


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, "", None), (None, "jo@mail.example.com", "y"), (2, "plain words", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert len(found[None].base) == 1 and found[2].spans == []
    assert personal_data_report(docs).count() == 4 and personal_data_report(docs.limit(0)).count() == 0

"""The corpus pipeline keeps clean documents, drops what each stage names, and encodes the rest."""

import os
import random

import corpus_pipeline
from monthpanel.llm.exact_dedup import exact_groups
from monthpanel.llm.language import fit_language_model, in_held_out_fold, language_probability


def test_every_stage(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).cache()
    spoilt = docs.limit(3).selectExpr("doc_id + 1000000 doc_id", "'12 .. 34' text", "lang", "source", "n_chars")
    left = docs.union(spoilt)
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, sf001).cache()
        assert left.columns == docs.columns
        counts.append(left.count())
    assert counts[0] == docs.count() and counts == sorted(counts, reverse=True)
    assert counts[1] == exact_groups(docs).where("kept").count() and counts[3] > 0.6 * counts[0]
    final = corpus_pipeline.run(spark, sf001)
    assert final.count() == counts[3] and final.where("decoded is null or size(ids) = 0").count() == 0


def test_language_stage_without_labels(spark, sf001):
    docs = spark.createDataFrame([(1, "the with of and", None), (2, "12 .. 34", None), (3, None, None)],
                                 "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, sf001).collect()] == [1]


def test_language_stage_drops_letter_noise_only(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang")
    rng = random.Random(7)  # the noise is made up for the test
    noise = [(-i, "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(400)), None) for i in range(1, 21)]
    kept = corpus_pipeline.keep_known_languages(spark, docs.union(spark.createDataFrame(noise, docs.schema)), sf001)
    assert kept.where("doc_id < 0").count() == 0 and kept.count() == docs.count()
    unseen = docs.where(in_held_out_fold())
    model = fit_language_model(docs.where(~in_held_out_fold()), noise=True)
    assert unseen.where(language_probability(unseen, model) < corpus_pipeline.LEAST_LANGUAGE).count() == 0


def test_rows_without_id(spark, sf001):
    passage = spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).where("text is not null").first().text
    rng = random.Random(9)
    one, two, three = (" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(60)) for _ in range(3))
    rows = [(5, one), (None, one), (None, two), (None, two.upper()), (None, two + " more"), (None, passage), (None, three)]
    left = spark.createDataFrame(rows, "doc_id long, text string")
    counts = []
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.drop_benchmark_leaks):
        left = stage(spark, left, sf001).cache()
        counts.append(left.count())
    assert counts == [5, 4, 3] and {r.doc_id for r in left.where(left.text == one).collect()} == {5}


def test_clashing_columns_long_texts_and_empty_tables(spark, sf001):
    rng = random.Random(3)
    long = " ".join(f"the word{rng.randrange(10 ** 5)} of" for _ in range(100_000))
    rows = [(1, long, "en", "k1", 5.0, "r"), (2, long + " end", "en", "k2", 6.0, "r"), (3, None, None, None, None, None), (4, "with the of and", "en", "k4", 8.0, "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, key string, known double, row string")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), sf001).count() == 0
        left = stage(spark, left, sf001).cache()
        assert left.schema == docs.schema
    assert sorted(left.collect()) == [rows[0], rows[3]]

"""Token counts and pieces agree with the public tokenizer libraries, odd texts included."""

import os
import random

import pytest
import sentencepiece
import tokenizers

from monthpanel.llm.batches import tokenizer_file
from monthpanel.llm.pieces import Normalizer, PieceEncoder, encode_pieces, model_pb2, piece_report
from monthpanel.llm.token_count import MergeCounter, count_tokens

# Made-up texts for the test: white space of every kind, other scripts, special strings, a long run.
ODD = ["", " ", "  ", "a", "don't  we'll\n\n x ", "\t\r\n\x0b\x1c\x85 end", "<|endoftext|>", "a<|endoftext|><|endoftext|> b",
       "naïve Ünïcode 漢字かな ١٢٣ 🙂👩‍👩‍👧", "aaaa" * 5000, "▁x ▁▁ y", "<s></s><unk>", "\x00\x01", "é ﬁ Ⅳ", "12345 6.7,8"]


def samples():
    rng = random.Random(7)
    pool = "ab eé\n\t 漢1'.<|>🙂s▁"
    return ODD + ["".join(rng.choice(pool) for _ in range(rng.randint(1, 60))) for _ in range(300)]


def test_counts_match_the_library():
    path = tokenizer_file("byte_bpe_50k.json")
    own = MergeCounter(open(path, "rb").read(), limit=50)
    library = tokenizers.Tokenizer.from_file(path)
    for text in samples():
        assert own.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text[:80])


def test_pieces_match_the_library_and_cover_the_text():
    path = tokenizer_file("piece_bpe_32k.model")
    own = PieceEncoder(open(path, "rb").read(), limit=50)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for text in samples():
        ids, start, end = own.encode(text)
        assert ids.tolist() == library.encode(text), repr(text[:80])
        spans = [(s, e) for s, e in zip(start.tolist(), end.tolist()) if e > s]
        assert b"".join(text.encode()[s:e] for s, e in spans) == text.encode()


@pytest.mark.parametrize("rule", ["nmt_nfkc", "identity"])
def test_normaliser_matches_the_library(rule):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    proto = model_pb2.ModelProto.FromString(library.serialized_model_proto())
    own = Normalizer(proto.normalizer_spec)
    for text in samples():
        text = text[:200]
        expected = library.normalize(text).replace(" ", "▁")
        normal, start, end = own(text)
        assert normal.removeprefix("▁" if own.prefix else "") == expected.removeprefix("▁" if own.prefix else ""), repr(text)
        assert len(start) == len(end) == len(normal.encode()) and all(end >= start)


def test_odd_tables(spark):
    rows = [(1, None, "x"), (None, "a b", "y"), (2, "a b", None), (2, "a b", None), (3, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    counts = count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), limit=1)
    assert sorted(map(tuple, counts.collect()), key=str) == sorted(
        [(1, 0, 0, False), (None, 3, 2, True), (2, 3, 2, True), (2, 3, 2, True), (3, 0, 0, False)], key=str)
    pieces = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")).where("doc_id = 2").first()
    assert pieces.decoded == "a b" and pieces.ends == [1, 3] and pieces.starts == [0, 1]
    empty = docs.limit(0)
    assert count_tokens(empty, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert piece_report(empty, tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_whole_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    library = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for r in count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).collect():
        assert r.n_tokens == len(library.encode(texts[r.doc_id]).ids) and r.n_bytes == len(texts[r.doc_id].encode())
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    for r in encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")).collect():
        assert r.ids == library.encode(texts[r.doc_id]) and r.decoded == library.decode(r.ids)


def test_piece_cache_is_bounded_in_bytes():
    """Long words without a repeat, made up for the test, are encoded but don't pile up."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        encoder = PieceEncoder(f.read(), limit=20_000)
    words = [f"{i:x}" * 500 for i in range(1, 60)]
    for word in [*words, *words, "short", "short"]:
        ids, _, _ = encoder.encode(word)
        assert encoder.decoder.decode(ids.tolist()) == word
        assert encoder.held <= 20_000

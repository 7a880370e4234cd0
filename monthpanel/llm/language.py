"""Language identification by sparse logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthpanel.llm.batches import text_chunks
from monthpanel.llm.sampling import bounded_sample

BUCKETS = 1 << 16
PART = 1 << 16  # n-grams weighed at once
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


def ngrams(text: str) -> np.ndarray:
    """The bucket of every character 1-, 2- and 3-gram of the lower-cased text, repeats included."""
    codes = np.frombuffer(f" {text} ".lower().encode("utf-32-le", "replace"), "<u4").astype(np.uint32)
    one = codes * np.uint32(2654435761)
    two = (one[:-1] ^ (codes[1:] + np.uint32(0x9E37))) * np.uint32(2246822519)
    three = (two[:-1] ^ (codes[2:] + np.uint32(0x79B9))) * np.uint32(3266489917)
    return np.concatenate([one, two, three]) >> np.uint32(16)


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts in the second column of ``docs``, and in how many of them each bucket occurs."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for _, texts in text_chunks(batches):
            for text in texts:
                seen = np.zeros(BUCKETS + 1, bool)
                seen[ngrams(text)] = seen[BUCKETS] = True
                total += seen
        hit = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(total[hit])], names=["bucket", "n"])

    sums = docs.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(BUCKETS + 1, np.int64)
    found[sums["bucket"].to_numpy(np.int64)] = sums["n"]
    return int(found[BUCKETS]), found[:BUCKETS]


@dataclass
class LanguageModel:
    """Languages, a weight per bucket and language with the inverse document frequency worked in, and biases."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, text: str) -> np.ndarray:
        """Calibrated probability of each language; the mean over all n-grams is the TF-IDF product."""
        found = ngrams(text)
        # In parts, so that a very long text doesn't need a row of weights for all its n-grams at once.
        total = sum(self.weights[found[i:i + PART]].sum(axis=0, dtype=np.float64) for i in range(0, len(found), PART))
        logits = total / len(found) + self.bias
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most probable language and its probability; ``und`` and 0 for a text without letters."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0
        p = self.probabilities(text)
        return self.languages[int(p.argmax())], float(p.max())

    def known(self, text: str | None) -> float:
        """Probability that a text is in any language at all: 0 without letters, 1 for letters if no language is known."""
        if not text or not LETTER.search(text):
            return 0.0
        if UNKNOWN not in self.languages:
            return 1.0
        return 1.0 - float(self.probabilities(text)[self.languages.index(UNKNOWN)])


def letter_noise(texts: list[str], n: int, seed: int = 6) -> list[str]:
    """``n`` texts of 5 to 3,000 characters, drawn evenly from some of the letters that ``texts`` use, and spaces."""
    rng = np.random.default_rng(seed)
    letters = sorted(c for c in set().union(*(t.lower() for t in texts)) if LETTER.match(c))
    made = []
    for _ in range(n if letters else 0):
        some = rng.permutation(letters)[:rng.integers(min(5, len(letters)), len(letters) + 1)]
        size, spaces = int(np.exp(rng.uniform(np.log(5), np.log(3000)))), rng.uniform(0, 0.25)
        made.append("".join(np.where(rng.random(size) < spaces, " ", rng.choice(some, size))))
    return made


def train(texts: list[str], labels: list[str], idf: np.ndarray, alpha: float = 0.5, beta: float = 1.0,
          l1: float = 0.02, l2: float = 0.01, epochs: int = 6, scale: float = 20.0, seed: int = 5) -> LanguageModel:
    """Follow-the-regularised-leader with an elastic net, then one temperature fitted on texts held back.

    Every fifth text is held back for the temperature.  The last bucket is the bias.
    """
    languages = sorted(set(labels))
    truth = np.searchsorted(languages, labels)
    rows = []
    for text in texts:
        bucket, n = np.unique(ngrams(text), return_counts=True)
        rows.append((np.append(bucket, BUCKETS), np.append(scale * idf[bucket] * n / n.sum(), 1.0)))
    z, n2 = np.zeros((2, BUCKETS + 1, len(languages)))

    def weights(at: np.ndarray) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -pull / ((beta + np.sqrt(n2[at])) / alpha + l2)

    def softmax(x: np.ndarray) -> np.ndarray:
        odds = np.exp(x - x.max())
        return odds / odds.sum()

    order = np.random.default_rng(seed)
    fitted = [i for i in range(len(rows)) if i % 5 or len(rows) < 10]
    for _ in range(epochs):
        for i in order.permutation(fitted):
            at, value = rows[i]
            w = weights(at)
            slope = np.outer(value, softmax(value @ w) - (np.arange(len(languages)) == truth[i]))
            grown = n2[at] + slope ** 2
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n2[at])) / alpha * w
            n2[at] = grown
    w = weights(np.arange(BUCKETS + 1))
    held = [(value @ w[at], truth[i]) for i, (at, value) in enumerate(rows) if i % 5 == 0]

    def loss(temperature: float) -> float:
        return -sum(np.log(softmax(x / temperature)[k] + 1e-12) for x, k in held)

    best = min(np.geomspace(0.2, 5, 41), key=loss)
    return LanguageModel(languages, (scale * idf[:, None] * w[:-1] / best).astype(np.float32), w[-1] / best)


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
                       rows_per_language: int = 600, noise: bool = False) -> LanguageModel:
    """Fit on the rows of ``labelled`` that have a text and a label.

    Document frequencies cover all of them; the weights are fitted in one task
    on a sample of about ``rows_per_language`` rows of each language.  Without
    any labelled row the model knows no language and answers ``und``.  With
    ``noise`` it also learns ``und`` from made-up letter noise, as many texts as
    a language has on average, so that it can tell a text that fits no language.
    """
    rows = (labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
            .select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label")))
    total, df = document_frequencies(rows.select("id", "text"))
    idf = np.log((1 + total) / (1 + df)) + 1

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted(pa.Table.from_batches(batches).to_pylist(), key=lambda r: (r["id"], r["text"])) if (
            batches := list(batches)) else []
        if found:
            texts, labels = [r["text"] for r in found], [r["label"] for r in found]
            made = letter_noise(texts, -(-len(texts) // len(set(labels)))) if noise else []
            m = train(texts + made, labels + [UNKNOWN] * len(made), idf)
            yield pa.RecordBatch.from_pydict({
                "language": m.languages, "bias": m.bias, "weights": [w.tobytes() for w in m.weights.T]})

    one = bounded_sample(rows, "id", rows_per_language, "label").repartition(1)  # only the sample moves
    learnt = one.mapInArrow(fit, "language string, bias double, weights binary").collect()
    weights = [np.frombuffer(bytes(r.weights), np.float32) for r in learnt]
    return LanguageModel([r.language for r in learnt], np.stack(weights, 1) if weights else np.zeros((BUCKETS, 0)),
                         np.array([r.bias for r in learnt]))


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """A column (lang_pred, score) for ``docs``: the language of each whole text and its calibrated probability."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(F.col(text_col))


def language_probability(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """A column for ``docs``: the probability that the text is in any language; ``model`` was fitted with noise."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def known(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.known(t) for t in texts], dtype="float64")

    return known(F.col(text_col))


def in_held_out_fold(id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the quarter that no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       label_col: str = "lang") -> DataFrame:
    """Learn from the labelled rows outside the held-out fold and predict the language of every row.

    Only the text decides a prediction.  A null text or one without letters is
    ``und`` with score 0; null and repeated ids keep their rows.

    Returns ``id_col``, ``held_out``, ``lang_pred`` and ``score``.
    """
    model = fit_language_model(docs.where(~in_held_out_fold(id_col)), id_col, text_col, label_col)
    found = docs.select(F.col(id_col), predict_language(docs, model, text_col).alias("_found"))
    return found.select(id_col, in_held_out_fold(id_col).alias("held_out"), "_found.lang_pred", "_found.score")

"""Personal data in text: exact patterns, extended to their other mentions by a skip-chain random field."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthpanel.llm.batches import map_texts, text_chunks
from monthpanel.llm.sampling import bounded_sample

KINDS = ["email", "ip", "card", "phone"]
OTHER = len(KINDS)  # the label of a token that is no personal data
Span = tuple[int, int, int]  # kind, start, end

MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TOKEN = re.compile(r"[0-9@][A-Za-z0-9._%+@-]*")
DIGIT = re.compile(r"[0-9]")
NAME = re.compile(r"[A-Za-z0-9._%+-]++")
GROUP = re.compile(r"[0-9]++")
# Mailboxes of a role: elsewhere in a text their names are ordinary words.
ROLES = {"abuse", "admin", "billing", "careers", "contact", "editor", "enquiries", "feedback", "hello", "hostmaster", "inquiries",
         "marketing", "noreply", "office", "orders", "postmaster", "press", "privacy", "sales", "security", "service", "support",
         "webmaster"}


def luhn(digits: str) -> bool:
    """Whether the check digit is right: every second digit from the right counts double."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their @ signs so that long words cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(MAILBOX))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def base_spans(text: str) -> list[Span]:
    """Personal data of every kind by its pattern, by kind and then start; offsets in code points."""
    found = [(0, *span) for span in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256
                                                                   for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append((2, *m.span()))
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def outside(spans: Iterable[tuple[int, int]], taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The spans that touch none of ``taken``; both are sorted."""
    k = 0
    for start, end in spans:
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if k == len(taken) or taken[k][0] >= end:
            yield start, end


def bare_names(text: str, names: set[str]) -> Iterator[tuple[int, int]]:
    """Where a mailbox name stands without an @ and a domain."""
    for m in NAME.finditer(text) if names else ():
        start, end = m.span()
        if m[0].lower() not in names:
            start, end = end - len(m[0].lstrip("._%+-")), start + len(m[0].rstrip("._%+-"))
        if text[start:end].lower() in names and text[m.end():m.end() + 1] != "@" and (
                text[m.start() - 1:m.start()] != "@" or text[max(m.start() - 2, 0)] not in MAILBOX):
            yield start, end


def grouped_numbers(text: str, numbers: dict[str, str], taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Where the last eight digits of a number stand again, in any groups, with those before them that belong to it."""
    groups = list(outside((m.span() for m in GROUP.finditer(text)), taken)) if numbers else []
    first = 0
    for i, (_, end) in enumerate(groups):
        digits, start, full = "", -1, None
        for k in range(i, first - 1, -1):
            if k < i and not (groups[k + 1][0] - groups[k][1] <= 3 and not text[groups[k][1]:groups[k + 1][0]].strip(" ().-/")):
                break
            digits = text[slice(*groups[k])] + digits if len(digits) < 20 else ""
            if full and not full.endswith(digits.lstrip("0") or "-"):
                break
            if full or len(digits) >= 8:
                full = full or numbers.get(digits[-8:])
                if not full:
                    break
                start = groups[k][0]
        if full:
            first = i + 1
            yield start, end


def repeats(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Mailbox names of five characters or more, and phone and card numbers, that repeat a known item in another form."""
    names = {text[s:e].partition("@")[0].lower() for kind, s, e in known if KINDS[kind] == "email"}
    names = {n for n in names if len(n) >= 5} - ROLES
    digits = [re.sub("[^0-9]", "", text[s:e]) for kind, s, e in known if KINDS[kind] in ("card", "phone")]
    taken = sorted((s, e) for _, s, e in known)
    numbers = list(grouped_numbers(text, {d[-8:]: d for d in digits}, taken))
    return sorted(numbers + list(outside(outside(bare_names(text, names), taken), numbers)))


def candidates(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Repeats of known items, and tokens with a digit or an @, that touch no known span."""
    again = repeats(text, known)
    taken = sorted([(s, e) for _, s, e in known] + again)
    out, k, free = again, 0, 0
    for m in TOKEN.finditer(text) if known or DIGIT.search(text) else ():
        start, end = free + len(text[free:m.start()].rstrip(MAILBOX)), m.end()
        free = end
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if k == len(taken) or taken[k][0] >= end:
            out.append((start, end))
    return out


def describe(token: str) -> list[float]:
    """What the field sees of a token by itself."""
    digits = re.sub("[^0-9]", "", token)
    size = np.searchsorted([4, 8, 12, 16, 20], len(digits), side="right")
    return [1.0, "@" in token, token.count(".") == 3, token[0] == "+", any(map(str.isalpha, token)),
            " " in token, "-" in token, size == 4 and luhn(digits), *(size == k for k in range(6))]


def mention(token: str) -> str:
    """What repeated and similar mentions of one item share: the mailbox name, or the last eight digits."""
    name, at, _ = token.partition("@")
    return name.lower() if at or any(map(str.isalpha, name)) else re.sub("[^0-9]", "", token)[-8:]


@dataclass
class Graph:
    """The tokens of many texts; ``chain`` joins neighbours, ``skip`` the mentions of one item.

    A mention without a pattern is joined to the first one that has one, so
    its distance in the text does not matter; all others to the one before.

    ``unsure`` marks tokens without a pattern that repeat an item with one;
    ``short`` are the features of every token as it looks when an item is
    repeated in short: a mailbox without its domain, a number as bare digits.
    """

    tokens: list[tuple[int, int, int]]  # text, start, end
    features: np.ndarray
    labels: np.ndarray  # OTHER where no pattern matched
    chain: np.ndarray
    skip: np.ndarray
    unsure: np.ndarray
    short: np.ndarray


def build_graph(texts: list[str]) -> Graph:
    """One component per text; the number of edges grows with the tokens, not with their pairs."""
    tokens, features, labels, chain, skip, unsure, short = [], [], [], [], [], [], []
    for k, text in enumerate(texts):
        known = base_spans(text)
        nodes = sorted([(s, e, kind) for kind, s, e in known] + [(s, e, OTHER) for s, e in candidates(text, known)])
        mentions: dict[str, list[int]] = {}
        items = {mention(text[s:e]) for _, s, e in known}
        for i, (start, end, kind) in enumerate(nodes, len(tokens)):
            word = text[start:end]
            features.append(describe(word))
            bare = word if kind in (KINDS.index("ip"), OTHER) else word.partition("@")[0] if "@" in word else re.sub("[^0-9]", "", word)
            short.append(features[-1] if bare == word else describe(bare))
            labels.append(kind)
            if tokens and tokens[-1][0] == k:
                chain.append((i - 1, i))
            key = mention(word)
            unsure.append(kind == OTHER and len(key) >= 5 and key in items)
            if len(key) >= 5:
                mentions.setdefault(key, []).append(i)
            tokens.append((k, start, end))
        for same in mentions.values():
            sure = [i for i in same if labels[i] != OTHER]
            skip += zip(sure or same, (sure or same)[1:])
            skip += [(sure[0], i) for i in same if sure and labels[i] == OTHER]
    edges = [np.array(e, np.int64).reshape(-1, 2) for e in (chain, skip)]
    looks = [np.array(f, float).reshape(-1, len(describe("0"))) for f in (features, short)]
    return Graph(tokens, looks[0], np.array(labels, np.int64), *edges, np.array(unsure, bool), looks[1])


@dataclass
class Field:
    """Weights of the token features per label, and of label pairs along chain and skip edges."""

    token: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def fit_field(graph: Graph, steps: int = 300, rate: float = 0.5, decay: float = 1e-3) -> Field:
    """Maximum pseudo-likelihood: each token's label given its own features and its neighbours' labels.

    Tokens that repeat an item in another form have no label to learn from.
    What they look like is learnt from the items instead: each also stands as
    its own short form, joined to itself, among the neighbours of any token,
    because a mention can stand anywhere.
    """
    hot = np.eye(OTHER + 1)[graph.labels] * ~graph.unsure[:, None]
    sides = []
    for edges in (graph.chain, graph.skip):
        around = np.zeros_like(hot)
        np.add.at(around, edges[:, 0], hot[edges[:, 1]])
        np.add.at(around, edges[:, 1], hot[edges[:, 0]])
        sides.append(around)
    item = graph.labels != OTHER
    anywhere = np.random.default_rng(4).permutation(sides[0])
    x = np.vstack([np.hstack([graph.features, *sides])[~graph.unsure], np.hstack([graph.short, anywhere, hot])[item]])
    hot = np.vstack([hot[~graph.unsure], hot[item]])
    w, square = np.zeros((2, x.shape[1], OTHER + 1))
    for _ in range(steps if len(x) else 0):
        p = np.exp(x @ w - (x @ w).max(axis=1, keepdims=True))
        slope = x.T @ (p / p.sum(axis=1, keepdims=True) - hot) / len(x) + decay * w
        square += slope ** 2
        w -= rate * slope / (np.sqrt(square) + 1e-8)
    token, chain, skip = np.split(w, [x.shape[1] - 2 * (OTHER + 1), x.shape[1] - OTHER - 1])
    return Field(token, (chain + chain.T) / 2, (skip + skip.T) / 2)


def beliefs(graph: Graph, field: Field, rounds: int = 12) -> np.ndarray:
    """Label probabilities of every token by loopy message passing; labels found by a pattern are fixed."""
    score = graph.features @ field.token
    fixed = graph.labels != OTHER
    score[fixed] = np.where(np.eye(OTHER + 1)[graph.labels[fixed]] > 0, 0.0, -50.0)
    edges = np.vstack([graph.chain, graph.skip])
    pair = np.concatenate([np.repeat(field.chain[None], len(graph.chain), 0),
                           np.repeat(field.skip[None], len(graph.skip), 0)])
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    pair, back = np.concatenate([pair, pair]), np.roll(np.arange(2 * len(edges)), len(edges))
    message = np.zeros((2 * len(edges), OTHER + 1))
    total = score.copy()
    for _ in range(rounds if len(edges) else 0):
        sent = (total[source] - message[back])[:, :, None] + pair
        top = sent.max(axis=1)
        new = top + np.log(np.exp(sent - top[:, None]).sum(axis=1))
        message = (message + new - new.max(axis=1, keepdims=True)) / 2  # damped, so that loops settle
        total = score.copy()
        np.add.at(total, target, message)
    odds = np.exp(total - total.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def linked_spans(texts: list[str], field: Field, least: float = 0.5) -> list[list[Span]]:
    """Per text, the repeated mentions without a pattern of their own that the field takes for personal data."""
    graph = build_graph(texts)
    found: list[list[Span]] = [[] for _ in texts]
    if len(graph.tokens):
        p = beliefs(graph, field)
        kind = p[:, :OTHER].argmax(axis=1)
        repeated = np.isin(np.arange(len(p)), graph.skip)
        for i in np.flatnonzero(repeated & (graph.labels == OTHER) & (p[np.arange(len(p)), kind] > least)):
            k, start, end = graph.tokens[i]
            found[k].append((int(kind[i]), start, end))
    return found


def fit_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = 4000) -> Field:
    """Fit the field on about ``rows`` texts that hold a digit or an @; the patterns supply the labels."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(1).alias("one"))
    sample = bounded_sample(texts.where(F.col("text").rlike("[0-9@]")), "id", rows, "one").select("id", "text")

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = fit_field(build_graph([t for _, texts in text_chunks(batches) for t in texts]))
        names = ["token", "chain", "skip"]
        yield pa.RecordBatch.from_pydict({"part": names, "weights": [getattr(field, n).ravel() for n in names]})

    learnt = sample.repartition(1).mapInArrow(fit, "part string, weights array<double>").collect()
    parts = {r.part: np.array(r.weights).reshape(-1, OTHER + 1) for r in learnt}
    return Field(**parts) if parts else fit_field(build_graph(["0"]))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mail addresses, IP addresses, card and phone numbers in whole texts.

    Whatever matches a pattern is reported.  A random field over the tokens of
    a text then adds other mentions of the same items, such as a mailbox name
    without its domain or a number in other groups: tokens that repeat an item are joined to it across any
    distance and take its label if their own look allows it.

    A null or empty text has no spans; null and repeated ids keep their rows.

    Returns ``id_col``, ``base`` and ``spans``: arrays of (kind, start, end)
    in code points by kind and start; ``spans`` holds the base ones too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_personal_data(docs, id_col, text_col))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def named(spans: list[Span]) -> list[dict]:
        return [{"kind": KINDS[k], "start": s, "end": e} for k, s, e in sorted(spans)]

    def work(texts: list[str]) -> list[pa.Array]:
        base = [base_spans(t) for t in texts]
        more = linked_spans(texts, shared.value)
        return [pa.array(map(named, base), kind), pa.array([named(b + m) for b, m in zip(base, more)], kind)]

    spans = "array<struct<kind:string,start:int,end:int>>"
    return map_texts(docs, id_col, text_col, work, f"base {spans}, spans {spans}")


def personal_data_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: how many items of each kind match a pattern, a digest of their spans, and all spans."""
    found = find_personal_data(docs, id_col, text_col)

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(id_col, *map(count, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))

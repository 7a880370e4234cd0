"""Secret scan with linking of credentials that come in several parts, in SQL expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"

# Strong kinds, reported wherever they match, in the order in which ties are listed.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

# Weak kinds, reported only next to the parts that complete them.
LOGIN = r"""(?i:(?:client|account|key|user)_?(?:id|name))["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{4,}"""
OPAQUE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9a-z+/_-]*[A-Z])[A-Za-z0-9+/_-]{32,}"
ENDPOINT = r"""(?:https?|wss?|jdbc:[a-z]+)://[^\x20\x09-\x0D"'<>]+"""

KINDS = ["assign", "access", "hex", "login", "opaque", "endpoint"]


def find_spans(text: Column, pattern: str, kind: str, min_group2: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as spans in code points, end exclusive.

    The pieces between the matches give the offsets: a match starts where the
    pieces and matches before it end.  With ``min_group2`` set, a match whose
    second group is shorter is dropped but still consumes its characters.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(F.split(text, pattern, -1), hits, lambda gap, hit: F.struct(
        F.length(gap).alias("gap"), F.length(hit).alias("len"),
        (F.length(F.regexp_extract(hit, pattern, 2)) >= min_group2 if min_group2 else F.lit(True)).alias("ok")))

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + part["gap"]
        end = start + F.coalesce(part["len"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"))
        keep = part["len"].isNotNull() & part["ok"]
        return F.struct(end.alias("at"), F.when(keep, F.concat(acc["spans"], F.array(span)))
                        .otherwise(acc["spans"]).cast(SPAN).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(parts, start, step, lambda acc: acc["spans"])


def _near(spans: Column, others: Column, scope: int) -> Column:
    """The spans that have one of ``others`` at most ``scope`` code points away."""
    return F.filter(spans, lambda s: F.exists(others, lambda o: (o["start"] - s["end"] <= scope)
                                              & (s["start"] - o["end"] <= scope)
                                              & ((o["start"] >= s["end"]) | (s["start"] >= o["end"]))))


def join_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 200) -> DataFrame:
    """Find secrets in whole texts and link the parts of multipart credentials.

    Labelled values of six characters or more, access-key identifiers and long
    hexadecimal strings are always reported.  Logins, opaque tokens and
    endpoints are weak: alone they are ordinary text.  An interval join inside
    each document reports them only where the missing parts lie within
    ``scope`` code points: a token needs an identifier, a login needs a secret,
    an endpoint needs both.

    The work stays inside each row, so nothing is shuffled and a busy source
    costs no more than its own text.  Null text is empty text and gives empty
    arrays; rows with a null or repeated id are scanned like any other.

    Returns ``id_col``, ``strong`` and ``spans``: arrays of (start, rank, end,
    kind) sorted by start and then kind; ``spans`` holds the strong ones too.
    """
    found = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    found = found.select(
        id_col, find_spans(F.col("_text"), ASSIGN, "assign", 6).alias("_assign"),
        *(find_spans(F.col("_text"), p, k).alias(f"_{k}") for k, p in [
            ("access", ACCESS), ("hex", HEX), ("login", LOGIN), ("opaque", OPAQUE), ("endpoint", ENDPOINT)]))
    names = F.concat("_access", "_login")
    values = F.concat("_assign", "_hex", "_opaque")
    weak = F.concat(_near(F.col("_login"), values, scope), _near(F.col("_opaque"), names, scope),
                    _near(_near(F.col("_endpoint"), names, scope), values, scope))
    strong = F.concat("_assign", "_access", "_hex")
    return found.select(id_col, F.array_sort(strong).alias("strong"),
                        F.array_sort(F.concat(strong, weak)).alias("spans"))


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: how many secrets of each strong kind, a digest of their spans, and all spans as text."""
    found = scan_secrets(docs, id_col, text_col)

    def count(kind: str) -> Column:
        return F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(id_col, count("assign"), count("access"), count("hex"),
                        F.sha2(join_spans(F.col("strong")), 256).alias("base_sha256"),
                        join_spans(F.col("spans")).alias("spans"))

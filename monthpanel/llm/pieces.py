"""SentencePiece encoding that keeps every piece's place in the original bytes, and decoding."""

from __future__ import annotations

from functools import lru_cache
from sys import getsizeof

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from monthpanel.llm.batches import map_texts

SPACE = "▁"  # how the vocabulary writes a space


def read_char_map(blob: bytes) -> dict[bytes, bytes]:
    """Unpack a compiled character map (a double-array trie over UTF-8, then its values) to source -> target."""
    if not blob:
        return {}
    size = int.from_bytes(blob[:4], "little")
    units = np.frombuffer(blob[4:4 + size], "<u4").astype(np.int64)
    values = blob[4 + size:]
    shift = np.where(units & 512, 8, 0)
    base = (units >> 10) << shift
    label = units & 0x800000FF
    found: dict[bytes, bytes] = {}
    stack = [(int(base[0]), b"")]
    codes = np.arange(1, 256)
    while stack:
        at, prefix = stack.pop()
        children = at ^ codes
        inside = children < len(units)
        for code in codes[inside][label[children[inside]] == codes[inside]].tolist():
            child = at ^ code
            below = child ^ int(base[child])
            source = prefix + bytes([code])
            if units[child] >> 8 & 1:
                start = int(units[below] & 0x7FFFFFFF)
                found[source] = values[start:values.index(b"\0", start)]
            stack.append((below, source))
    return found


class Normalizer:
    """Rewrites text as the model's own rules do and records where every byte of the result came from."""

    def __init__(self, spec: model_pb2.NormalizerSpec):
        self.map = {k.decode(): v.decode() for k, v in read_char_map(spec.precompiled_charsmap).items()}
        self.longest = max(map(len, self.map), default=0)
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces

    def units(self, text: str) -> list[tuple[str, int, int]]:
        """(target, first source byte, end of the source bytes), by the longest source that the map holds."""
        out, i, at = [], 0, 0
        while i < len(text):
            n = next((n for n in range(min(self.longest, len(text) - i), 0, -1) if text[i:i + n] in self.map), 0)
            source = text[i:i + max(n, 1)]
            end = at + len(source.encode())
            target = self.map[source] if n else source
            if self.squeeze and target.startswith(" ") and (not out or out[-1][0].endswith(" ")):
                target = target.lstrip(" ")
            if target:
                out.append((target, at, end))
            i, at = i + len(source), end
        while self.squeeze and out and out[-1][0].endswith((" ", SPACE)):
            target, start, end = out.pop()
            if target.rstrip(" " + SPACE):
                out.append((target.rstrip(" " + SPACE), start, end))
        return out

    def __call__(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The rewritten text, and for each of its UTF-8 bytes the source bytes [start, end) behind it."""
        if self.map or self.squeeze:
            units = self.units(text)
            text = "".join(u[0] for u in units).replace(" ", SPACE)
            width = [len(u[0].replace(" ", SPACE).encode()) for u in units]
            start, end = (np.repeat(np.array([u[k] for u in units], np.int32), width) for k in (1, 2))
        else:
            source = np.frombuffer(text.encode(), np.uint8)
            start = np.repeat(np.arange(len(source), dtype=np.int32), 1 + 2 * (source == 0x20))
            end = start + 1
            text = text.replace(" ", SPACE)
        if self.prefix and text:
            lead = np.zeros(len(SPACE.encode()), np.int32)
            return SPACE + text, np.concatenate([lead, start]), np.concatenate([lead, end])
        return text, start, end


class PieceEncoder(dict):
    """segment -> piece ids as packed integers, filled on first use and emptied when it holds ``limit`` bytes.

    No piece of the vocabulary has a space after another character, so no merge
    crosses from one word into the next and words can be encoded one by one.
    """

    def __init__(self, model: bytes, limit: int = 24 << 20):
        proto = model_pb2.ModelProto.FromString(model)
        if not proto.trainer_spec.byte_fallback or any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces):
            raise ValueError("the model must fall back to bytes and have spaces only at the start of pieces")
        self.normalize = Normalizer(proto.normalizer_spec)
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.width = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces], np.int32)
        proto.normalizer_spec.Clear()
        proto.normalizer_spec.add_dummy_prefix = proto.normalizer_spec.remove_extra_whitespaces = False
        proto.normalizer_spec.escape_whitespaces = False
        self.merger = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.segments = regex.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        self.limit, self.held = limit, 0

    def __missing__(self, segment: str) -> bytes:
        ids = np.array(self.merger.encode(segment), np.int32).tobytes()
        self.held += getsizeof(segment) + getsizeof(ids)
        if self.held > self.limit:
            self.clear()
            self.held = 0
        else:
            self[segment] = ids
        return ids

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids with the first and the end byte of each piece in ``text``."""
        normal, start, end = self.normalize(text)
        ids = np.frombuffer(b"".join(map(self.__getitem__, self.segments.findall(normal))), np.int32)
        stop = np.cumsum(self.width[ids])
        return ids, start[stop - self.width[ids]], end[stop - 1]


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text with a SentencePiece model file, locate the pieces, and decode the ids again.

    The text is normalised by the model's character map, longest source first,
    while the origin of every byte is kept; pieces found in the normalised text
    are then projected back.  A null or empty text has no pieces and decodes to
    an empty text; null and repeated ids keep their rows.

    Returns ``id_col``, ``ids``, ``starts`` and ``ends`` (byte offsets in the
    original UTF-8 text, end exclusive) and ``decoded``.
    """
    with open(model, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def work(texts: list[str]) -> list[pa.Array]:
        encoder = _encoder(shared.value)
        rows = [encoder.encode(t) for t in texts]
        offsets = pa.array(np.cumsum([0, *(len(r[0]) for r in rows)]), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([r[k] for r in rows]), pa.int32()))
                 for k in range(3)]
        return [*lists, pa.array([encoder.decoder.decode(r[0].tolist()) for r in rows], pa.string())]

    return map_texts(docs, id_col, text_col, work,
                     "ids array<int>, starts array<int>, ends array<int>, decoded string")


def piece_report(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: number of pieces, digests of the ids and of the decoded text, and the bytes the pieces span."""
    found = encode_pieces(docs, model, id_col, text_col)
    return found.select(id_col, F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"),
                        F.coalesce(F.array_max("ends"), F.lit(0)).cast("long").alias("n_bytes_spanned"))

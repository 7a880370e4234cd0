"""Removal of long strings that an earlier document already has, by Burrows-Wheeler interval expansion."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 24  # bytes hashed to find where equal strings meet; fewer for strings shorter than that
END = 0xFF  # closes a piece of text; no UTF-8 text contains this byte


def seed_hashes(data: np.ndarray, seed: int) -> np.ndarray:
    """A hash of the ``seed`` bytes, a multiple of eight, from every position on."""
    word = data.astype(np.uint64)
    for shift in (1, 2, 4):
        word = word[:-shift] | word[shift:] << np.uint64(8 * shift)
    n = len(data) - seed + 1
    mixed, factor = np.zeros(n, np.uint64), 0x9E3779B97F4A7C15
    for at in range(0, seed, 8):
        mixed += word[at:at + n] * np.uint64(factor)
        factor = factor * 0xC2B2AE3D27D4EB4F % (1 << 64)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from every position on."""
    low, held = values, 1
    while held < width:
        step = min(held, width - held)
        low, held = np.minimum(low[:-step], low[step:]), held + step
    return low


def pieces_of(data: np.ndarray, length: int, longest: int = SEED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut a text into overlapping pieces (key, start, end) so that equal strings lie in pieces of equal key.

    The key of a string of ``length`` bytes is its smallest seed hash, a piece
    is a run of strings with the same key, and every string is in one piece.
    Seeds have up to ``longest`` bytes.
    """
    if len(data) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    seed = max(8, min(longest, length) // 8 * 8)
    keys = window_minima(seed_hashes(data, seed), length - seed + 1)
    first = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
    return keys[first], first, np.append(first[1:], len(keys)) + length - 1


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by prefix doubling from eight bytes on."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[k:k + n]
    order, tied, held = np.argsort(key), np.arange(n), 8
    key, rank = key[order], np.empty(n, np.int64)
    while True:
        fresh = np.concatenate([[True], key[1:] != key[:-1]])
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(tied)), 0))]
        several = ~(fresh & np.append(fresh[1:], True))
        tied = tied[several]  # places in the order that are still shared
        if not len(tied):
            return order
        starts = order[tied]
        later = starts + held
        key = rank[starts] * (n + 1) + np.where(later < n, rank[np.minimum(later, n - 1)] + 1, 0)
        sort = np.argsort(key)
        order[tied], key = starts[sort], key[sort]
        held *= 2


def shared_prefixes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions that share their next ``length`` bytes with another position, and the number of their group.

    Starts with the interval of all suffixes and extends every interval of the
    Burrows-Wheeler transform by one character to the left at a time.  So all
    common prefixes of 1 byte are found first, then those of 2 bytes, and so on
    until ``length``.  Intervals of one suffix and those that run past the end of
    a piece are given up on the way.
    """
    order = suffix_order(data)
    last = data[order - 1]
    back = np.argsort(last, kind="stable").astype(np.int32)  # the interval rows by the character before them
    character = last[back]
    inside = character != END
    group = np.zeros(len(data), np.int32)
    alive = np.ones(len(data), bool)
    rows = np.arange(len(data))
    for _ in range(length):
        rows = np.flatnonzero(alive[back] & inside)
        if not len(rows):
            break
        old, char = group[back[rows]], character[rows]
        fresh = np.concatenate([[True], (old[1:] != old[:-1]) | (char[1:] != char[:-1])])
        number = np.cumsum(fresh, dtype=np.int32) - 1
        many = ~(fresh & np.append(fresh[1:], True))
        rows = rows[many]
        group[rows] = number[many]
        alive[:] = False
        alive[rows] = True
    return order[rows], group[rows]


def merge_spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, as maximal runs in order."""
    if not len(start):
        return start, end
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    first = np.concatenate([[True], start[1:] > reach[:-1]])
    return start[first], reach[np.append(np.flatnonzero(first)[1:] - 1, len(start) - 1)]


def sharing_texts(data: np.ndarray, begin: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """Which texts may share a string with a text of another owner, judged by seeds almost as long as the string.

    ``data`` holds the texts, each closed by ``END``, and ``begin`` where they begin.
    """
    key, _, end = pieces_of(data, length, length - 8)
    text = np.searchsorted(begin, end - length, side="right") - 1  # the first string of a run may begin in the text before
    order = np.lexsort((owner[text], key))
    key, text = key[order], text[order]
    edge = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    last = np.append(edge[1:], len(key)) - 1
    several = owner[text[edge]] != owner[text[last]]
    return np.unique(text[np.repeat(several, last - edge + 1)])


def earlier_strings(ids: np.ndarray, starts: np.ndarray, pieces: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """(id, start, end) of what each piece shares with a piece of a smaller id; starts are offsets in the documents."""
    first: dict[bytes, int] = {}
    for i, piece in zip(ids.tolist(), pieces):
        first[piece] = min(first.get(piece, i), i)
    found = [(i, s, s + len(p)) for i, s, p in zip(ids.tolist(), starts.tolist(), pieces) if first[p] < i]
    texts = list(first)
    if len(texts) < 2:
        return found
    data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
    begin = np.cumsum([0, *(len(t) + 1 for t in texts)])
    texts = [texts[i] for i in sharing_texts(data, begin, np.array(list(first.values())), length).tolist()]
    if not texts:
        return found
    data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
    begin = np.cumsum([0, *(len(t) + 1 for t in texts)])
    at, group = shared_prefixes(data, length)
    if not len(at):
        return found
    owner = np.searchsorted(begin, at, side="right") - 1
    own = np.array([first[t] for t in texts])[owner]
    least = np.full(group.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, own)
    hit = np.sort(at[least[group] < own])
    owner = np.searchsorted(begin, hit, side="right") - 1
    shared: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
    for part in np.split(np.arange(len(hit)), np.flatnonzero(np.diff(owner)) + 1) if len(hit) else ():
        inner = hit[part] - begin[owner[part[0]]]
        shared[texts[owner[part[0]]]] = merge_spans(inner, inner + length)
    for i, s, p in zip(ids.tolist(), starts.tolist(), pieces):
        if first[p] == i and p in shared:
            found += [(i, s + a, s + b) for a, b in zip(*(x.tolist() for x in shared[p]))]
    return found


def _span_batch(found: list[tuple[int, int, int]]) -> dict[str, pa.Array]:
    return dict(zip(("id", "start", "end"), (pa.array(c, pa.int64()) for c in zip(*found)))) if found else {
        k: pa.array([], pa.int64()) for k in ("id", "start", "end")}


def cut_texts(table: pa.Table, length: int) -> tuple[np.ndarray, ...]:
    """The pieces of all texts of ``table`` (``id``, ``text``): key, owner, start and end in the text; the text's offset; all bytes."""
    raw = [np.frombuffer(t.encode(), np.uint8) for t in table["text"].to_pylist()]
    parts = [pieces_of(r, length) for r in raw]
    key, start, end = (np.concatenate([p[k] for p in parts]) for k in range(3))
    row = np.repeat(np.arange(len(raw)), [len(p[0]) for p in parts])
    base = np.cumsum([0, *map(len, raw)])[row]
    return key, table["id"].to_numpy()[row], start, end, base, np.concatenate(raw)


def marks_of(key: np.ndarray, slots: int) -> np.ndarray:
    """Keys as (slot, 40 bits) in one number; two keys may share a mark, which costs a comparison and loses nothing."""
    mixed = key * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(31)
    return (mixed >> np.uint64(40)) % np.uint64(slots) << np.uint64(40) | mixed & np.uint64((1 << 40) - 1)


def among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each value is in ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def pack_marks(marks: np.ndarray) -> bytes:
    """Sorted numbers below 2**40, byte by byte: the high bytes of all of them hardly change and compress well."""
    return np.ascontiguousarray(marks.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].T).tobytes()


def unpack_marks(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(5, -1)
    wide = np.zeros((planes.shape[1], 8), np.uint8)
    wide[:, :5] = planes.T
    return wide.view("<u8").ravel()


def deal_texts(texts: DataFrame, part_bytes: int = 12 << 20) -> tuple[DataFrame, int]:
    """``texts`` (``id``, ``text``) dealt by id into parts of about ``part_bytes``, and the number of parts."""
    parts = int((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes) + 1
    return texts.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts))).repartition(parts, "part"), parts


def common_keys(dealt: DataFrame, parts: int, slots: int, length: int) -> DataFrame:
    """``part``, ``slot``, ``marks``: fingerprints of the piece keys that a part has in common with another part.

    Only fingerprints travel, each once per part, so this moves a fraction of the texts.
    Every slot of fingerprints is compared on its own.
    """

    def mark(table: pa.Table) -> pa.Table:
        marks = np.unique(marks_of(cut_texts(table, length)[0], slots))
        edges = np.searchsorted(marks, np.arange(slots + 1, dtype=np.uint64) << np.uint64(40))
        return pa.table({"part": pa.array([table["part"][0].as_py()] * slots, pa.int64()), "slot": pa.array(range(slots), pa.int64()),
                         "marks": pa.array([pack_marks(marks[a:b]) for a, b in zip(edges, edges[1:])], pa.binary())})

    def match(table: pa.Table) -> pa.Table:
        marks = [unpack_marks(m.as_py()) for m in table["marks"]]
        every = np.sort(np.concatenate(marks))
        common = every[1:][every[1:] == every[:-1]]
        return table.set_column(table.schema.get_field_index("marks"), "marks", pa.array(
            [pack_marks(m[among(m, common)]) for m in marks], pa.binary()))

    schema = "part long, slot long, marks binary"
    marks = dealt.groupBy("part").applyInArrow(mark, schema)
    return marks.repartition(parts, "slot").groupBy("slot").applyInArrow(match, schema)


def repeated_spans(dealt: DataFrame, parts: int, length: int = 50) -> DataFrame:
    """``id``, ``start``, ``end`` of strings in dealt texts that also start in a document of smaller id.

    Texts are cut into pieces whose keys decide where they meet.  Keys are
    compared first, and only pieces whose key another document has too are sent
    to meet the others; one bucket of keys is one task's work, and the number of
    buckets follows the size of the corpus.  Of equal pieces within one part only
    those of the smallest id travel on, since the others are settled; a passage in
    a third of all documents so reaches its bucket once per part.
    """
    slots = parts // 4 + 1

    def cut(common: pa.Table, table: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({"bucket": pa.array([], pa.int64()), "blob": pa.array([], pa.binary()), **_span_batch([])})
        key, owner, start, end, base, data = cut_texts(table, length)
        marks = [unpack_marks(m) | np.uint64(slot << 40) for slot, m in zip(common["slot"].to_pylist(), common["marks"].to_pylist())]
        wanted = among(marks_of(key, slots), np.sort(np.concatenate(marks)))
        order = np.lexsort((owner, key))
        first = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1])) if len(order) else order
        size = np.diff(np.append(first, len(order)))
        several = np.repeat(owner[order[first]] != owner[order[first + size - 1]], size)  # keys of two documents of this part
        view, least, settled = memoryview(data), {}, []
        for i, k, o, a, b in zip(*(x[order[several]].tolist() for x in (np.arange(len(key)), key, owner, base + start, base + end))):
            if least.setdefault(bytes(view[a:b]), o) < o:
                settled.append(i)
        wanted[order[several]] = True
        wanted[settled] = False
        kept = np.flatnonzero(wanted)
        bucket = (key[kept] % np.uint64(parts)).astype(np.int64)
        kept, bucket = kept[np.argsort(bucket, kind="stable")], np.sort(bucket)
        packer, blobs, numbers = zstandard.ZstdCompressor(3), [], []
        for rows in np.split(np.arange(len(kept)), np.flatnonzero(np.diff(bucket)) + 1) if len(kept) else ():
            part = kept[rows]
            size = end[part] - start[part]
            where = np.repeat(base[part] + start[part] - np.cumsum(size) + size, size) + np.arange(size.sum())
            head = np.stack([key[part].view(np.int64), owner[part], start[part], size])
            blobs.append(packer.compress(np.int64(len(part)).tobytes() + head.tobytes() + data[where].tobytes()))
            numbers.append(int(bucket[rows[0]]))
        n, spans = len(blobs), _span_batch(list(zip(*(x[settled].tolist() for x in (owner, start, end)))) if settled else [])
        return pa.table({
            "bucket": pa.array(numbers + (owner[settled] % parts).tolist() if settled else numbers, pa.int64()),
            "blob": pa.array(blobs + [None] * len(settled), pa.binary()),
            **{k: pa.concat_arrays([pa.nulls(n, pa.int64()), v]) for k, v in spans.items()}})

    def search(table: pa.Table) -> pa.Table:
        heads, texts = [], []
        settled = table.filter(pc.is_null(table["blob"])).select(["id", "start", "end"])
        for blob in table["blob"].drop_null():
            raw = zstandard.ZstdDecompressor().decompress(blob.as_py())
            n = int(np.frombuffer(raw[:8], np.int64)[0])
            heads.append(np.frombuffer(raw[8:8 + 32 * n], np.int64).reshape(4, n))
            texts.append(raw[8 + 32 * n:])
        if not heads:
            return settled
        key, owner, start, size = np.concatenate(heads, axis=1)
        data, at = b"".join(texts), np.cumsum(size) - size
        order = np.lexsort((owner, key))
        key, owner, start, size, at = (x[order] for x in (key, owner, start, size, at))
        ids, starts, begins, ends = (x.tolist() for x in (owner, start, at, at + size))
        edges = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(order)]
        found, held, pieces, held_bytes = [], [], [], 0
        for a, b in zip(edges, edges[1:]):
            if ids[a] != ids[b - 1]:  # a key of one document has nothing to share
                least, new = {}, []
                for i in range(a, b):
                    piece = data[begins[i]:ends[i]]
                    if least.setdefault(piece, ids[i]) < ids[i]:
                        found.append((ids[i], starts[i], starts[i] + len(piece)))
                    else:
                        new.append((i, piece))
                if len(least) > 1:  # copies of one piece are settled
                    held += [i for i, _ in new]
                    pieces += [piece for _, piece in new]
                    held_bytes += sum(len(piece) for _, piece in new)
            if held and (held_bytes > 1 << 20 or b == len(order)):
                found += earlier_strings(owner[held], start[held], pieces, length)
                held, pieces, held_bytes = [], [], 0
        return pa.concat_tables([pa.table(_span_batch(found)), settled])

    common = common_keys(dealt, parts, slots, length).repartition(parts, "part")
    cuts = common.groupBy("part").cogroup(dealt.groupBy("part")).applyInArrow(
        cut, "bucket long, blob binary, id long, start long, end long")
    return cuts.repartition(parts, "bucket").groupBy("bucket").applyInArrow(search, "id long, start long, end long")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts in a document with a smaller id.

    Strings are judged on the texts as they came, and never cross documents.  A
    null text is empty; ids are whole numbers, rows without one are left out,
    and rows that repeat an id must repeat its text.

    Returns ``id_col``, ``n_bytes``, ``spans`` (maximal removed runs, byte
    offsets) and ``kept`` (the remaining bytes; they may split a character).
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    dealt, parts = deal_texts(texts)
    runs = repeated_spans(dealt, parts, length).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts))).repartition(parts, "part")

    def apply(found: pa.Table, table: pa.Table) -> pa.Table:
        owner, start, end = (found[k].to_numpy() for k in ("id", "start", "end"))
        order = np.argsort(owner, kind="stable")
        owner, start, end = owner[order], start[order], end[order]
        ids = table["id"].to_numpy()
        first, last = np.searchsorted(owner, ids), np.searchsorted(owner, ids, side="right")
        sizes, spans, rest = [], [], []
        for text, a, b in zip(table["text"], first.tolist(), last.tolist()):
            text = text.as_py().encode()
            at, kept, removed = 0, [], []
            for s, e in zip(*(x.tolist() for x in merge_spans(start[a:b], end[a:b]))) if b > a else ():
                removed.append({"start": s, "end": e})
                kept.append(text[at:s])
                at = e
            sizes.append(len(text))
            spans.append(removed)
            rest.append(b"".join([*kept, text[at:]]))
        return pa.table({"id": table["id"], "n_bytes": pa.array(sizes, pa.int64()), "kept": pa.array(rest, pa.binary()),
                         "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))}
                        ).select(["id", "n_bytes", "spans", "kept"])

    return runs.groupBy("part").cogroup(dealt.groupBy("part")).applyInArrow(
        apply, "id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary").withColumnRenamed("id", id_col)


def repeat_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Per document: bytes in all, bytes and runs removed, and a digest of the bytes that stay."""
    found = remove_repeats(docs, id_col, text_col, length)
    return found.select(id_col, "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

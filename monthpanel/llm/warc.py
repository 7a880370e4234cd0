"""Web archives in seekable Zstandard bundles: write pages, look records up by id, read them back."""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthpanel.plans.common import materialise
from monthpanel.session import fresh_output

# Zstandard's seekable format: a skippable frame at the end lists the sizes of all frames.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
BREAKS = re.compile(r"[\x00-\x20\x7f]")


def warc_record(key: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """One record; a revisit has the headers of its payload but not the payload itself."""
    body = HTTP if refers_to is not None else HTTP + payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{key}>",
            "WARC-Date": date, "WARC-Target-URI": BREAKS.sub(lambda m: f"%{ord(m[0]):02X}", url or "about:blank"),
            "WARC-Payload-Digest": f"sha256:{digest}", "X-Payload-Length": len(payload),
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[:int(headers["Content-Length"])]
    return headers, body.partition(b"\r\n\r\n")[2]


class Bundle:
    """A file of independent frames, each with whole records, and a seek table behind them."""

    def __init__(self, folder: str, frame_bytes: int):
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path)
        self.name = f"{uuid.uuid4().hex}.warc.zst"  # a task that runs twice never writes the same file
        self.out = files.open_output_stream(f"{path}/{self.name}", compression=None)
        self.frame_bytes, self.held, self.sizes, self.pack = frame_bytes, bytearray(), [], zstandard.ZstdCompressor(3)

    def add(self, record: bytes) -> tuple[int, int, int]:
        """Frame, offset in the frame and length of the record."""
        if self.held and len(self.held) + len(record) > self.frame_bytes:
            self.flush()
        place = len(self.sizes), len(self.held), len(record)
        self.held += record
        return place

    def flush(self) -> None:
        packed = self.pack.compress(bytes(self.held))
        self.out.write(packed)
        self.sizes.append((len(packed), len(self.held)))
        self.held.clear()

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, folder: str, name: str):
        files, path = fs.FileSystem.from_uri(folder)
        self.source = files.open_input_file(f"{path}/{name}")
        size = self.source.size()
        count, _, magic = struct.unpack("<IBI", self.source.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        table = self.source.read_at(8 * count, size - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, full in struct.iter_unpack("<II", table):
            self.frames.append((at, packed, full))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, full = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.source.read_at(packed, at), max_output_size=full)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least: int = 100, frame_bytes: int = 1 << 20, date: str = "2022-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page into bundles under ``folder`` and return the index of the records.

    Of equal payloads of ``least`` bytes or more the page with the smallest id
    is stored; the others become revisits of it.  Only the digests that occur
    more than once are joined with the pages.  A null payload is an empty one.
    Each task writes bundles under names of its own, and only those that the
    written index names count, so lost or repeated tasks leave no wrong record.

    Returns ``id``, ``file``, ``frame``, ``offset`` and ``length``.
    """
    rows = (pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                         F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
            .withColumn("digest", F.sha2("payload", 256)))
    first = (rows.where(F.octet_length("payload") >= least).groupBy("digest")
             .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    rows = (rows.join(first, "digest", "left")
            .select("id", "url", "payload", "digest", F.expr("if(id <=> first, null, first)").alias("refers_to")))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            places = []
            for i in range(batch.num_rows):
                key, url, payload, digest, refers_to = (c[i].as_py() for c in batch.columns)
                bundle = bundle or Bundle(folder, frame_bytes)
                places.append(bundle.add(warc_record(key, url, payload.encode(), digest, refers_to, date)))
            if places:
                frame, offset, length = zip(*places)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([bundle.name] * len(places)), pa.array(frame, pa.int32()),
                     pa.array(offset, pa.int64()), pa.array(length, pa.int64())],
                    names=["id", "file", "frame", "offset", "length"])
        if bundle:
            bundle.close()

    kind = rows.schema["id"].dataType.simpleString()
    index = rows.mapInArrow(write, f"id {kind}, file string, frame int, offset long, length long")
    return materialise(pages.sparkSession, index, "warc_index")


def read_archives(index: DataFrame, folder: str, task_bytes: int = 32 << 20) -> DataFrame:
    """Read the records that ``index`` names, all of them or any selection; each frame is unpacked once.

    Returns ``id``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` of the full payload, and ``payload`` (null for revisits).
    A stored payload that does not match its digest fails the job.
    """
    total = index.agg(F.sum("length")).first()[0] or 0
    placed = (index.repartition(int(total // task_bytes) + 1, "file", "frame")
              .sortWithinPartitions("file", "frame", "offset"))
    kind = index.schema["id"].dataType

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, at, data = None, None, b""
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                if at != (r["file"], r["frame"]):
                    if at is None or at[0] != r["file"]:
                        reader = BundleReader(folder, r["file"])
                    at, data = (r["file"], r["frame"]), reader.frame(r["frame"])
                headers, payload = parse_record(data[r["offset"]:r["offset"] + r["length"]])
                digest, stored = headers["WARC-Payload-Digest"].removeprefix("sha256:"), headers["WARC-Type"] == "response"
                if stored and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"record {r['id']} in {r['file']} is damaged")
                rows.append((headers["WARC-Type"], headers.get("WARC-Refers-To", "")[10:-1] or None,
                             int(headers["X-Payload-Length"]), digest, payload.decode() if stored else None))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()])]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[
                    "id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    found = placed.mapInArrow(read, f"id {kind.simpleString()}, record_type string, refers_to string, payload_bytes long, "
                                    "payload_digest string, payload string")
    return found.withColumn("refers_to", F.col("refers_to").cast(kind))


def archive_report(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Archive all pages in the shared work folder, read every record back, and list what was stored."""
    folder = fresh_output(pages.sparkSession, "warc")
    found = read_archives(write_archives(pages, folder, id_col), folder)
    return found.select(F.col("id").alias(id_col), "payload_bytes", "payload_digest", "record_type", "refers_to")

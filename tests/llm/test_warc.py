"""Archives give back what was written, record by record."""

import hashlib

import zstandard
from pyarrow import fs

from monthpanel.llm.warc import archive_report, read_archives, write_archives
from monthpanel.session import fresh_output


def test_round_trip(spark):
    """Made-up pages: repeats, short repeats, nulls, odd addresses, a payload that looks like a record."""
    long = "<p>é\r\n\r\n" * 40
    html = [long, long, "short", "short", None, "", "WARC/1.1\r\nContent-Length: 3\r\n\r\n" * 9, "x" * 3_000_000, long]
    rows = [(i, f"http://a.example/{i} \r\nX: y" if i % 2 else None, t, "z") for i, t in enumerate(html)] + [(None, "u", long, "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3)
    folder = fresh_output(spark, "warc-test")
    index = write_archives(pages, folder, frame_bytes=2000)
    found = {r.id: r for r in read_archives(index, folder).collect()}
    assert len(found) == len(rows)
    for i, _, text, _ in rows:
        full = (text or "").encode()
        first = 0 if text == long and i != 0 else None
        r = found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(full), hashlib.sha256(full).hexdigest())
        assert (r.record_type, r.refers_to) == ("response" if first is None else "revisit", first)
        assert r.payload == (None if first == 0 else text or "")
    one = read_archives(index.where("id = 6"), folder).collect()
    assert [r.payload for r in one] == [html[6]]
    files, path = fs.FileSystem.from_uri(folder)
    for info in files.get_file_info(fs.FileSelector(path)):  # any Zstandard reader can unpack a bundle
        with files.open_input_stream(info.path, compression=None) as source, zstandard.ZstdDecompressor().stream_reader(
                source, read_across_frames=True) as plain:
            assert plain.read().startswith(b"WARC/1.1\r\n")
    assert archive_report(pages.limit(0)).count() == 0

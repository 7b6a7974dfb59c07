"""Archives as other programs write them: any record id, header spelling and kind of record, in *.warc.gz files."""

import gzip
import hashlib

from salesmart.llm import warc

HTTP = b"HTTP/1.1 200 OK\r\ncontent-length: 5\r\n\r\n"
ID = "<urn:uuid:9d1b6f3e-52a4-4c0e-9f0b-0c7e2f6a11d{}>"


def _member(kind, number, block, *more):
    lines = [f"WARC-Type: {kind}", f"warc-record-id:{ID.format(number)}", "WARC-Date: 2024-05-01T10:00:00Z", *more]
    head = "\r\n".join(["WARC/1.0", *lines, f"Content-Length: {len(block)}"])
    return gzip.compress(f"{head}\r\n\r\n".encode() + block + b"\r\n\r\n")


def test_archives_of_other_writers(spark, tmp_path):
    http = "Content-Type: application/http; msgtype=response"
    members = [
        _member("warcinfo", 0, b"software: made up for this test\r\n", "Content-Type: application/warc-fields"),
        _member("response", 1, HTTP + b"hello", http, "WARC-Target-URI: http://a/%20b"),
        _member("revisit", 2, HTTP, http, "WARC-Payload-Digest: sha1:ABC", f"WARC-Refers-To: {ID.format(1)}"),
        _member("metadata", 3, b""),
    ]
    for name in ("one.warc.gz", "two.warc"):
        (tmp_path / name).write_bytes(b"".join(members))
    rows = warc.read(spark, str(tmp_path)).collect()
    assert len(rows) == 8 and all(r.page_id is None and r.refers_to is None for r in rows)
    assert all(r.date == "2024-05-01T10:00:00Z" for r in rows)
    found = {r.record_id: r for r in rows}
    info, page, again, empty = (found[ID.format(i)] for i in range(4))
    assert bytes(info.payload).startswith(b"software") and bytes(empty.payload) == b""
    assert (page.url, bytes(page.payload), page.payload_digest) == (
        "http://a/%20b", b"hello", hashlib.sha256(b"hello").hexdigest()
    )
    assert (again.payload, again.payload_bytes, again.payload_digest) == (None, 5, "sha1:ABC")


def test_written_records_carry_their_date(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a", "x")], "page_id long, url string, html string")
    warc.write(pages, str(tmp_path / "a"))
    assert warc.read(spark, str(tmp_path / "a")).first().date.startswith("20")

"""Writes web pages as WARC archives and reads such archives back in splits.

An archive is a text file to Spark: each record is a gzip member of its own,
written as one line. A member ends with its length, whose last byte is zero
for anything under 16 MiB, so the zero byte serves as the line separator and
the files are plain ``.warc.gz`` content for any other reader.

Reading splits archives anywhere. A task scans its byte range for the first
bytes of a gzip member, which serve as the separator, and owns the candidates
that start inside the range. Compressed data can hold the same bytes by
chance: a candidate is a record only if it decodes to a WARC header. What is
not one belongs to the record before it and is put back, also across ranges.

Of records with the same payload, that with the smallest page id is written in
full, and the others as ``revisit`` records that refer to it and keep only the
HTTP header. Null payloads are empty ones.

Archives of other writers can be read too. Their records have no page id but
keep their record id, URL and digest as written; what isn't HTTP has its whole
block as payload. Hadoop doesn't split files named ``*.gz``, so each of those
is read by one task.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.stored import stored

_MAGIC = b"\x1f\x8b\x08"
_EMPTY_MEMBER = zlib.compressobj(wbits=31).flush()
_URL_CHARACTERS = "".join(map(chr, range(33, 127))).replace("%", "")


def _record_id(page: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page % (1 << 64))}>"


def _page_id(record_id: str | None) -> int | None:
    """The page id in a record id of ``record``; None for that of another writer."""
    try:
        number = uuid.UUID((record_id or "").strip("<>")).int
    except ValueError:
        return None
    if number >> 64:
        return None
    return number - (1 << 64) if number >> 63 else number


def record(
    page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str = "1970-01-01T00:00:00Z"
) -> bytes:
    """One WARC record as gzip, ending with a zero byte."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=_URL_CHARACTERS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = _record_id(refers_to)
        payload = b""
    fields["Content-Length"] = str(len(http) + len(payload))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    packer = zlib.compressobj(wbits=31)
    out = packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + http + payload + b"\r\n\r\n") + packer.flush()
    return out if out.endswith(b"\0") else out + _EMPTY_MEMBER


def write(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    least_bytes: int = 100, written: dt.datetime | None = None,
) -> None:
    """Write a record for each page to new archives in ``path``; payloads under ``least_bytes`` are always kept.

    Page ids must be integers without repeats. All records are dated
    ``written``, a time with its zone (default: now).
    """
    date = (written or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(
        F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"),
        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    first = stored(
        pages.filter(F.length("payload") >= least_bytes).groupBy("digest")
        .agg(F.min("page").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    )

    @F.pandas_udf("binary")
    def members(rows: pd.DataFrame) -> pd.Series:
        out = []
        for page, url, payload, digest, revisit, first_page in rows.itertuples(index=False):
            refers_to = int(first_page) if revisit else None
            # The writer adds the zero byte at the end as its separator.
            out.append(record(page, url, bytes(payload), digest, refers_to, date)[:-1])
        return pd.Series(out, dtype=object)

    revisit = F.coalesce(F.col("first") != F.col("page"), F.lit(False))
    joined = pages.join(first, "digest", "left").select(members(F.struct(
        "page", "url", "payload", "digest", revisit.alias("revisit"),
        F.coalesce("first", "page").alias("first_page"),
    )).cast("string").alias("value"))
    joined.write.option("lineSep", "\0").text(path)


def _decoded(member: bytes) -> tuple[bytes, bool]:
    """What a gzip member holds as far as it decodes, and whether it is whole."""
    unpacker = zlib.decompressobj(wbits=31)
    try:
        return unpacker.decompress(member), unpacker.eof
    except zlib.error:
        return b"", False


def _is_record(candidate: bytes) -> bool:
    """Whether a gzip member that starts like ``candidate`` holds a WARC record."""
    unpacker = zlib.decompressobj(wbits=31)
    try:
        return unpacker.decompress(candidate[:4096], 5) == b"WARC/"
    except zlib.error:
        return False


def parse(content: bytes) -> dict:
    """The fields of one WARC record; a revisit has no payload."""
    head, _, block = content.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    payload, sizes = block[: int(fields["content-length"])], []
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        sizes = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    full = fields["warc-type"] != "revisit"
    page, url = _page_id(fields.get("warc-record-id")), fields.get("warc-target-uri")
    digest = fields.get("warc-payload-digest")
    return {
        "page_id": page,
        "url": url if url is None or page is None else unquote(url),
        "payload": payload if full else None,
        "payload_bytes": len(payload) if full or not sizes else int(sizes[0]),
        "payload_digest": hashlib.sha256(payload).hexdigest() if full else digest and digest.removeprefix("sha256:"),
        "record_type": fields["warc-type"],
        "refers_to": _page_id(fields.get("warc-refers-to")),
        "record_id": fields.get("warc-record-id"),
        "date": fields.get("warc-date"),
    }


_FIELDS = [
    ("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("record_id", pa.string()), ("date", pa.string()),
]
_PIECE = [("file", pa.string()), ("start", pa.int64()), ("place", pa.int64()), ("piece", pa.binary())]
_SCHEMA = (
    "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, "
    "refers_to long, record_id string, date string"
)
# Spark would unpack files named *.gz itself, and the reader would find no members in them.
_AS_STORED = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    # The same setting as the Hadoop client that comes with Spark names it.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
}


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Records of candidates (piece, file, start) in their order; pieces that a range lacks the rest of, as they are."""
    here, held, place = None, None, 0

    def unfinished(piece: bytes) -> dict:
        return {"file": here[0], "start": here[1], "place": place, "piece": piece}

    for batch in batches:
        for piece, file, start in zip(*batch.columns, strict=True):
            if (file.as_py(), start.as_py()) != here:
                if held:
                    yield unfinished(held)
                here, held, place = (file.as_py(), start.as_py()), None, 0
                if here[1] == 0:
                    continue  # what comes before the first separator of a file
            candidate = _MAGIC + piece.as_py()
            if _is_record(candidate):
                held = candidate
            elif held is None:  # of a record that starts in an earlier range, if it is anything
                if place >= 0:
                    yield unfinished(candidate)
                    place += 1
                continue
            elif held:
                held += candidate
            if held:
                content, whole = _decoded(held)
                if whole:
                    yield parse(content)
                    held, place = b"", -1
                else:
                    place = 1 << 40
    if held:
        yield unfinished(held)


def read(spark: SparkSession, path: str) -> DataFrame:
    """All records in ``path``: page_id, url, payload and its size and digest, record_type, refers_to, record_id, date."""
    candidates = (
        spark.read.option("lineSep", _MAGIC.decode("latin-1")).option("encoding", "ISO-8859-1")
        .options(**_AS_STORED).text(path)
        .select(F.col("value").cast("binary").alias("piece"), F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("start"))
    )

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, rows, size = pa.schema(_FIELDS + _PIECE), [], 0
        for row in _records(batches):
            rows.append(row)
            size += len(row.get("payload") or b"")
            if size > 8_000_000 or len(rows) == 10_000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def put_together(pieces: pd.DataFrame) -> pd.DataFrame:
        rows, held = [], b""
        for piece in pieces.sort_values(["start", "place"])["piece"]:
            held = bytes(piece) if _is_record(bytes(piece)) else held + bytes(piece)
            content, whole = _decoded(held)
            if whole and content:
                rows.append(parse(content))
                held = b""
        return pd.DataFrame(rows, columns=[name for name, _ in _FIELDS]).astype({"page_id": "Int64", "refers_to": "Int64"})

    parts = candidates.mapInArrow(found, _SCHEMA + ", file string, start long, place long, piece binary")
    names = [name for name, _ in _FIELDS]
    # Chance separators at the end of a range are rare, so few pieces are shuffled.
    cut = parts.filter("piece is not null").groupBy("file").applyInPandas(put_together, _SCHEMA)
    return parts.filter("piece is null").select(*names).union(cut)

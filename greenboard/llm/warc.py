"""Derived records of web archives (WARC).

Each response record gives two records: a `conversion` with the page as plain
text, and a `metadata` record with the headers and digests of the response as
JSON. Both name the response in WARC-Refers-To, and the metadata names the
conversion, so each can be found from the others.
"""

from __future__ import annotations

import base64
import hashlib
import html
import io
import json
import re
import uuid
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.0\r\n"
RECORD_END = "\r\n\r\n"
#: What stands in a head; the first other thing ends it, also without an end tag.
IN_HEAD = (r"\s|<!--.*?(?:-->|\Z)|<(?P<part>script|style|template|noscript|noframes|title)\b[^>]*>.*?(?:</(?P=part)\s*>|\Z)|"
           r"</?(?:base|basefont|bgsound|link|meta)\b[^>]*>")
UNSEEN = re.compile(rf"<!--.*?(?:-->|\Z)|<head\b[^>]*>(?:{IN_HEAD})*+|"
                    r"<(?P<element>script|style|template|noscript)\b[^>]*>.*?(?:</(?P=element)\s*>|\Z)", re.DOTALL | re.IGNORECASE)
LINE_TAG = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|aside|header|footer|blockquote|pre|hr|"
                      r"main|form|dd|dt)\b[^>]*>", re.IGNORECASE)
ANY_TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.DOTALL | re.IGNORECASE)
CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)
LENGTH = re.compile(rb"^Content-Length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE)
CHUNK = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
#: Content codings and the names of their decoders.
CODINGS = {"gzip": "gzip", "x-gzip": "gzip", "deflate": "gzip", "br": "brotli", "zstd": "zstd"}
FIELDS = ["type", "record_id", "refers_to", "target_uri", "block_digest", "record"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files, plain or gzipped, as column `record`
    (binary), of any WARC version. Files are split wherever a record may begin,
    and one task for each file joins the pieces of records that hold such a
    place themselves."""
    pieces = spark.read.option("lineSep", RECORD_END + "WARC/").text(path) \
        .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("at"), F.col("value").cast("binary").alias("piece"))

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((file.as_py(), piece.as_py()) for b in batches for file, piece in zip(b["file"], b["piece"]))
        for _, of_file in groupby(rows, key=lambda row: row[0]):
            for records in batched(whole_records(piece for _, piece in of_file), 16):
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    return pieces.repartition("file").sortWithinPartitions("file", "block", "at").select("file", "piece") \
        .mapInArrow(join, "record binary")


def whole_records(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """The records of a file from its pieces, which were parted at RECORD_END
    and "WARC/". Pieces are joined if that gives just the length that the
    record states; otherwise the record is broken, and the next piece begins
    another one."""
    pieces = iter(pieces)
    waiting: deque[bytes] = deque()
    while waiting or (waiting := deque(piece for piece in [next(pieces, None)] if piece is not None)):
        first = waiting[0]
        head = first.find(b"\r\n\r\n")
        stated = LENGTH.search(first, 0, max(head, 0))
        needed = head + 4 + int(stated[1]) if stated else 0
        size, n = len(first), 1
        while size < needed:
            if n == len(waiting):
                piece = next(pieces, None)
                if piece is None:
                    break
                waiting.append(piece)
            size += len(RECORD_END) + len(b"WARC/") + len(waiting[n])
            n += 1
        joined = (RECORD_END.encode() + b"WARC/").join([waiting[i] for i in range(n)]) if size >= needed else first
        if joined[needed:].strip():
            joined = first
        for _ in range(n if joined is not first else 1):
            waiting.popleft()
        yield joined if joined.startswith(b"WARC/") else b"WARC/" + joined


def write_records(derived: DataFrame, path: str) -> None:
    """Write column `record` as WARC files, which must not exist yet."""
    derived.select(F.col("record").cast("string")).write.option("lineSep", RECORD_END).text(path)


def digest(block: bytes) -> str:
    """A digest as WARC headers have it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def split_headers(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """First line, headers and body of a record or an HTTP message. Of headers
    that repeat, the values are joined by commas."""
    head, _, body = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, _, value = line.partition(":")
        name, value = name.strip(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return first, headers, body


def without_chunks(body: bytes) -> tuple[bytes, bool]:
    """A chunked body without its framing, and whether it is complete. Archives
    may store the joined body under the old headers; that stays as it is."""
    parts, at = [], 0
    while chunk := CHUNK.match(body, at):
        size = int(chunk[1], 16)
        if not size:
            return b"".join(parts), True
        parts.append(body[chunk.end():chunk.end() + size])
        at = chunk.end() + size + 2
    return (b"".join(parts), False) if parts else (body, True)


class Drops(io.BytesIO):
    """Gives a few bytes at a time, so that a decoder gets far before it fails."""

    def read(self, size: int | None = -1) -> bytes:
        return super().read(16)


def decompressed(body: bytes, coding: str) -> tuple[bytes, bool]:
    """A body without its content coding, as far as it can be read, and whether
    that is all of it."""
    if coding not in CODINGS:
        return b"", False
    if coding == "deflate" and (len(body) < 2 or body[0] & 15 != 8 or int.from_bytes(body[:2]) % 31):
        stream, parts = zlib.decompressobj(-15), []  # without the header that it should have
        try:
            for at in range(0, len(body), 16):
                parts.append(stream.decompress(body[at:at + 16]))
        except zlib.error:
            pass
        return b"".join(parts), stream.eof
    for source in (pa.BufferReader(body), pa.PythonFile(Drops(body), mode="r")):
        parts = []
        try:
            stream = pa.CompressedInputStream(source, CODINGS[coding])
            while part := stream.read(1024):
                parts.append(part)
            return b"".join(parts), True
        except OSError:
            pass
    return b"".join(parts), False


def decoded_body(headers: dict[str, str], body: bytes) -> tuple[bytes, list[str]]:
    """The body of an HTTP response without transfer and content codings, and
    the codings that couldn't be undone, or not to the end."""
    named = {k.lower(): v.lower() for k, v in headers.items()}
    failed = []
    codings = [c.strip() for name in ("content-encoding", "transfer-encoding") for c in named.get(name, "").split(",")]
    for coding in reversed([c for c in codings if c not in ("", "identity")] if body else []):
        body, whole = without_chunks(body) if coding == "chunked" else decompressed(body, coding)
        failed += [] if whole else [coding]
    return body, failed


def body_text(headers: dict[str, str], body: bytes) -> str:
    """The text of a decoded body; characters that can't be read are replaced."""
    named = {k.lower(): v for k, v in headers.items()}
    charset = CHARSET.search(named.get("content-type", "").encode()) or CHARSET.search(body[:2048])
    try:
        return body.decode(charset[1].decode() if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def plain_text(page: str) -> str:
    """All text of a page, one line for each block."""
    text = html.unescape(ANY_TAG.sub("", LINE_TAG.sub("\n", UNSEEN.sub(" ", " ".join(page.split())))))
    return "\n".join(line for line in (" ".join(line.split()) for line in text.split("\n")) if line)


def build(headers: dict[str, str], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return VERSION + "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block


def derived_records(record: bytes | None) -> list[dict]:
    """The metadata and conversion record of a response; nothing for other records."""
    record = (record or b"").lstrip()
    if not record.startswith(b"WARC/"):
        record = VERSION + record  # the reader splits at this line
    _, source, rest = split_headers(record)
    if source.get("WARC-Type") != "response":
        return []
    length = int(source["Content-Length"]) if source.get("Content-Length", "").isdigit() else len(rest)
    block = rest[:length]
    status, http, body = split_headers(block)
    content, undecoded = decoded_body(http, body)
    page = body_text(http, content)
    title = TITLE.search(page)
    refers_to = source.get("WARC-Record-ID")
    identity = refers_to or digest(record)
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {identity}')}>" for kind in ("metadata", "conversion")}
    about = {"refers-to": refers_to, "conversion": ids["conversion"], "complete": len(rest) >= length, "undecoded": undecoded,
             "warc-headers": source, "http-status": status, "http-headers": http,
             "title": " ".join(html.unescape(title[1]).split()) if title else None,
             "payload-digest": source.get("WARC-Payload-Digest") or digest(body)}
    blocks = {"metadata": ("application/json", json.dumps(about, ensure_ascii=False).encode("utf-8", "replace")),
              "conversion": ("text/plain; charset=utf-8", plain_text(page).encode("utf-8", "replace"))}
    return [{"type": kind, "record_id": ids[kind], "refers_to": refers_to, "target_uri": source.get("WARC-Target-URI"),
             "block_digest": digest(content),
             "record": build({"WARC-Type": kind, "WARC-Record-ID": ids[kind], "WARC-Refers-To": refers_to,
                              "WARC-Target-URI": source.get("WARC-Target-URI"), "WARC-Date": source.get("WARC-Date"),
                              "WARC-Block-Digest": digest(content), "Content-Type": content_type}, content)}
            for kind, (content_type, content) in blocks.items()]


def derivatives(records: DataFrame, *keep: str) -> DataFrame:
    """Two rows for each response in column `record` of `records`: the columns
    to `keep`, then type, record_id, refers_to, target_uri, block_digest and
    the whole derived record (binary).

    Records of other types, null and empty ones give no row. Repeated responses
    give equal records with equal ids. A response without an id is still
    derived from, with a null refers_to."""
    kinds = [(name, pa.binary() if name == "record" else pa.string()) for name in FIELDS]

    @F.arrow_udf("array<struct<" + ", ".join(f"{n}: {'binary' if n == 'record' else 'string'}" for n in FIELDS) + ">>")
    def derive(column: pa.Array) -> pa.Array:
        return pa.array([derived_records(r.as_py()) for r in column], pa.list_(pa.struct(kinds)))

    return records.select(*keep, F.explode(derive("record")).alias("derived")) \
        .select(*keep, *[F.col("derived")[name].alias(name) for name in FIELDS])

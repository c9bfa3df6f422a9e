"""Derived records of a web archive: metadata and plain text for each archived response.

Both derived records name the response in ``WARC-Refers-To`` and each other in their
text, keep its address and date, and carry its digests and headers on. Their own ids
follow from the response's id, so a second run, or a task's second attempt, names them
alike.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What is never closed reaches to the end of the page, as in browsers. Every pattern reads the page once.
_DROPPED = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|section|article|nav|header|footer|title|body|head)\b[^>]*(?:>|\Z)", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*(?:>|\Z)")
_CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.I)
_HEAD_END, _LINE_END, _FOLD = re.compile(rb"\r?\n\r?\n"), re.compile(r"\r?\n"), re.compile(r"\r?\n[ \t]+")
#: Byte order marks tell the encoding better than any declaration.
_MARKS = {b"\xef\xbb\xbf": "utf-8-sig", b"\xff\xfe": "utf-16", b"\xfe\xff": "utf-16"}
SCHEMA = ("refers_to string, record_type string, record_id string, target_uri string, date string, content_type string, "
          "source_digest string, block_digest string, content string, record binary, problem string")


def digest(data: bytes) -> str:
    """The labelled SHA-1 digest that archives use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Named fields of a record, names in small letters, and its block."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not gap or not version.startswith("WARC/") or not fields.get("content-length", "").isdigit():
        raise ValueError("not a WARC record")
    if len(rest) < int(fields["content-length"]):
        raise ValueError("the block is cut short")
    return fields, rest[:int(fields["content-length"])]


def write_record(fields: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": str(len(block))}).items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def http_parts(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in order and payload of an HTTP message; folded headers are joined, bare line feeds end lines too."""
    end = _HEAD_END.search(message)
    head, payload = (message[:end.start()], message[end.end():]) if end else (message, b"")
    status, *lines = _LINE_END.split(_FOLD.sub(" ", head.decode("latin-1")))
    return status, [(k.strip(), v.strip()) for k, _, v in (line.partition(":") for line in lines)], payload


def unpacked(data: bytes, cut: bool = False) -> bytes:
    """All members of a gzip or zlib body. What follows them and is no member has no text. ``cut`` bodies may end anywhere."""
    parts = []
    while data and (not parts or b"\x1f\x8b".startswith(data[:2])):
        member = zlib.decompressobj(47)
        parts.append(member.decompress(data))
        if not member.eof and not cut:
            raise ValueError("the compressed body is cut short")
        data = member.unused_data
    return b"".join(parts)


def body(headers: dict[str, str], payload: bytes, cut: bool = False) -> bytes:
    """The payload without its transfer and content encodings."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        parts, at = [], 0
        while (line := payload.find(b"\r\n", at)) >= 0 and (size := int(payload[at:line].split(b";")[0] or b"0", 16)):
            parts.append(payload[line + 2:line + 2 + size])
            at = line + 4 + size
        payload = b"".join(parts)
    if headers.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
        payload = unpacked(payload, cut)
    return payload


def plain_text(markup: str) -> str:
    """What a page shows: blocks on lines of their own, white space collapsed, entities resolved."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", _DROPPED.sub(" ", markup))))
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def derive(record: bytes) -> list[dict]:
    """The metadata record and the conversion record of a response."""
    fields, block = parse_record(record)
    source = fields.get("warc-record-id")
    if fields.get("warc-type") != "response" or not source:
        raise ValueError("not a response with an id")
    status, lines, payload = http_parts(block)
    headers = {k.lower(): v for k, v in reversed(lines)}  # of repeated headers, the first counts
    kind = headers.get("content-type", "")
    data = body(headers, payload, "warc-truncated" in fields)
    declared = _CHARSET.search(kind) or _CHARSET.search(data[:2048].decode("latin-1"))
    marked = next((name for mark, name in _MARKS.items() if data.startswith(mark)), None)
    try:
        text = data.decode(marked or (declared[1] if declared else "utf-8"), "replace")
    except LookupError:
        text = data.decode("utf-8", "replace")
    text = plain_text(text) if "html" in kind or "<html" in text[:1024].lower() else text
    source_digest = fields.get("warc-payload-digest") or digest(payload)
    name = {k: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {k}')}>" for k in ("metadata", "conversion")}
    about = [("conversion", name["conversion"]), ("source-payload-digest", source_digest),
             ("source-block-digest", fields.get("warc-block-digest") or digest(block)), ("http-status", status),
             *((f"http-header-{k}", v) for k, v in lines)]
    out = []
    for record_type, content_type, content in (
            ("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in about)),
            ("conversion", "text/plain; charset=UTF-8", text)):
        block = content.encode("utf-8", "replace")
        own = {"WARC-Type": record_type, "WARC-Record-ID": name[record_type], "WARC-Refers-To": source,
               "WARC-Target-URI": fields.get("warc-target-uri", ""), "WARC-Date": fields.get("warc-date", ""),
               "WARC-Block-Digest": digest(block), "Content-Type": content_type}
        out.append({"refers_to": source, "record_type": record_type, "record_id": name[record_type],
                    "target_uri": own["WARC-Target-URI"], "date": own["WARC-Date"], "content_type": content_type,
                    "source_digest": source_digest, "block_digest": own["WARC-Block-Digest"],
                    "content": block.decode(), "record": write_record(own, block)})
    return out


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in SCHEMA.split(", ")]
    schema = pa.schema([(n, pa.binary() if n == "record" else pa.string()) for n in names])
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = []
            for record in batch.slice(at, 256)["record"].to_pylist():
                try:
                    rows.extend(derive(record or b""))
                except (ValueError, zlib.error) as problem:
                    rows.append({"problem": str(problem)})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _as_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            records = []
            for row in batch.slice(at, 256).to_pylist():
                message = row["response"] or b""
                fields = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, str(row['response_id']))}>",
                          "WARC-Target-URI": row["target_uri"], "WARC-Date": row["date"], "WARC-IP-Address": row["ip_address"],
                          "WARC-Truncated": row["truncated"], "WARC-Payload-Digest": digest(http_parts(message)[2]),
                          "WARC-Block-Digest": digest(message), "Content-Type": "application/http; msgtype=response"}
                records.append(write_record({k: v for k, v in fields.items() if v is not None}, message))
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])


def response_records(responses: DataFrame) -> DataFrame:
    """An archive record in ``record`` for each row of ``response_id``, ``target_uri``, ``fetch_time``, ``ip_address``,
    ``truncated`` and ``response``, the HTTP message. Null columns give no header."""
    date = F.date_format(F.to_utc_timestamp("fetch_time", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date")
    return responses.select("response_id", "target_uri", date, "ip_address", "truncated", "response").mapInArrow(_as_records, "record binary")


def derived_records(responses: DataFrame) -> DataFrame:
    """Two rows for each archived response in ``record`` (its bytes, uncompressed).

    ``record`` holds each derived record in full, ready to be appended to an archive file;
    the other columns repeat its fields. A null, damaged or other record gives one row that
    has only ``problem``. Repeated responses give equal rows. Empty pages have empty texts.
    """
    return responses.select("record").mapInArrow(_derive, SCHEMA)

"""Derivatives of archived web responses: linked metadata records and plain-text conversion records.

Each WARC response gives a ``metadata`` record, whose JSON holds the response's
own WARC and HTTP headers, digests, title and links, and, for HTML and plain
text, a ``conversion`` record with the readable text.  Both are linked by
referring to the same response.  Ids follow from the response's id, so a
repeated task writes the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.session import ship_package

SCHEMA = ("warc_type string, record_id string, refers_to string, target_uri string, warc_date string, "
          "source_digest string, digest_matches boolean, block_digest string, text string, record binary")

_HIDDEN = re.compile(r"<!--.*?-->|<(script|style|noscript|template)\b.*?</\1\s*>|<head\b.*?</head\s*>", re.S | re.I)
_COMMENT = re.compile(r"<!--.*?-->|<(script|style)\b.*?</\1\s*>", re.S | re.I)
_BLOCK = re.compile(r"</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|section|article|header|footer|nav|title|blockquote|pre)\b[^>]*>", re.I)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
_TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.S | re.I)
_LINK = re.compile(r"""<(a|img|link|script|iframe|form)\b[^>]*?\b(?:href|src|action)\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)""", re.I)
_META = re.compile(r"<meta\b[^>]*>", re.I)
_ATTRIBUTE = re.compile(r"""([\w:-]+)\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)""")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


@dataclass
class Response:
    """A parsed WARC response record."""

    headers: list[tuple[str, str]]
    status: str
    http_headers: list[tuple[str, str]]
    payload: bytes

    def header(self, name: str, http: bool = False) -> str | None:
        return next((v for k, v in (self.http_headers if http else self.headers) if k.lower() == name.lower()), None)


def _headers(block: bytes) -> tuple[str, list[tuple[str, str]]]:
    first, *lines = re.sub(r"\r?\n[ \t]+", " ", block.decode("utf-8", "replace")).splitlines() or [""]
    return first, [(k.strip(), v.strip()) for k, colon, v in (line.partition(":") for line in lines) if colon]


def parse_response(record: bytes | None) -> Response | None:
    """The parts of a WARC response record, or None for anything else."""
    head, gap, rest = (record or b"").partition(b"\r\n\r\n")
    version, headers = _headers(head)
    found = {k.lower(): v for k, v in headers}
    if not version.startswith("WARC/") or found.get("warc-type", "").lower() != "response" or "warc-record-id" not in found:
        return None
    if found.get("content-length", "").isdigit():
        rest = rest[: int(found["content-length"])]
    http, _, payload = rest.partition(b"\r\n\r\n")
    status, http_headers = _headers(http)
    return Response(headers, status, http_headers, payload)


def _unchunked(data: bytes) -> bytes:
    parts, at = [], 0
    while (end := data.find(b"\r\n", at)) >= 0:
        size = data[at:end].split(b";")[0].strip()
        if not re.fullmatch(rb"[0-9a-fA-F]+", size) or int(size, 16) == 0:
            break
        parts.append(data[end + 2: end + 2 + int(size, 16)])
        at = end + 4 + int(size, 16)
    return b"".join(parts)


def payload_text(response: Response) -> str | None:
    """The decoded source text of an HTML or plain-text payload; None for other content or a damaged encoding."""
    content_type = response.header("Content-Type", http=True) or "text/html"
    if not re.match(r"\s*(text/(html|plain)|application/xhtml)", content_type, re.I):
        return None
    data = response.payload
    if "chunked" in (response.header("Transfer-Encoding", http=True) or "").lower():
        data = _unchunked(data)
    try:
        match (response.header("Content-Encoding", http=True) or "").strip().lower():
            case "gzip" | "x-gzip":
                data = gzip.decompress(data)
            case "deflate":
                data = zlib.decompress(data)
            case "" | "identity":
                pass
            case _:
                return None
    except (OSError, EOFError, zlib.error):
        return None
    charset = _CHARSET.search(content_type) or _CHARSET.search(data[:2048].decode("latin-1"))
    try:
        return data.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return data.decode("utf-8", "replace")


def readable_text(source: str) -> str:
    """The visible text of HTML, one line per block."""
    text = _TAG.sub("", _BLOCK.sub("\n", _HIDDEN.sub(" ", source).replace("\n", " ")))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def page_facts(source: str) -> dict:
    """Title, meta elements and links of HTML."""
    source = _COMMENT.sub(lambda m: m[0][: m[0].find(">") + 1] if m[1] else "", source)
    title = _TITLE.search(source)
    value = lambda text: html.unescape(text.strip("\"'"))
    return {"title": " ".join(html.unescape(title[1]).split()) if title else None,
            "metas": [{k.lower(): value(v) for k, v in _ATTRIBUTE.findall(m)} for m in _META.findall(source)],
            "links": [{"element": m[1].lower(), "url": value(m[2])} for m in _LINK.finditer(source)]}


def _digest(data: bytes, like: str | None = None) -> str:
    """A labelled digest, with the algorithm and the notation of ``like`` if it is known."""
    label, _, value = (like or "sha1:").partition(":")
    name = label.lower().replace("-", "")
    if name not in ("md5", "sha1", "sha256", "sha512"):
        return ""
    made = hashlib.new(name, data)
    return f"{label}:{made.hexdigest() if len(value) == 2 * made.digest_size else base64.b32encode(made.digest()).decode()}"


def _record(kind: str, response: Response, content_type: str, block: bytes) -> tuple:
    source_id = response.header("WARC-Record-ID")
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source_id}')}>"
    uri, date = response.header("WARC-Target-URI"), response.header("WARC-Date")
    source_digest, digest = response.header("WARC-Payload-Digest"), _digest(block)
    headers = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", source_id), ("WARC-Target-URI", uri),
               ("WARC-Date", date), ("WARC-Block-Digest", digest), ("Content-Type", content_type),
               ("Content-Length", str(len(block)))]
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers if v is not None) + "\r\n"
    matches = _digest(response.payload, source_digest).lower() == source_digest.lower() if source_digest else None
    return (kind, record_id, source_id, uri, date, source_digest, matches, digest, block.decode(),
            head.encode() + block + b"\r\n\r\n")


def derivatives(record: bytes | None) -> list[tuple]:
    """The derived records of one response, as rows of SCHEMA."""
    response = parse_response(record)
    if response is None:
        return []
    source = payload_text(response)
    is_html = source is not None and "plain" not in (response.header("Content-Type", http=True) or "").lower()
    facts = {"warc_headers": response.headers, "http_status": response.status, "http_headers": response.http_headers,
             "payload_bytes": len(response.payload), "payload_digest": _digest(response.payload)}
    block = json.dumps(facts | (page_facts(source) if is_html else {}), ensure_ascii=False).encode("utf-8", "replace")
    made = [_record("metadata", response, "application/json", block)]
    if source is not None:
        text = (readable_text(source) if is_html else source).encode("utf-8", "replace")
        made.append(_record("conversion", response, "text/plain; charset=utf-8", text))
    return made


def derive_records(spark: SparkSession, responses: DataFrame, record: str = "record", keep: Sequence[str] = ()) -> DataFrame:
    """The metadata and conversion records of all responses, with the columns ``keep`` of their source.

    ``record`` holds whole uncompressed WARC records.  Null, unreadable and
    other records than responses give no rows; a response that is neither HTML
    nor plain text, or whose encoding is damaged, gives its metadata only.  A
    repeated response gives its records again, with the same ids.
    """
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    kinds = [pa.bool_() if " boolean" in p else pa.binary() if " binary" in p else pa.string() for p in SCHEMA.split(", ")]

    def derive(batches):
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                rows = [(k, row) for k, source in enumerate(part.column(0)) for row in derivatives(source.as_py())]
                kept = [column.take(pa.array([k for k, _ in rows], pa.int64())) for column in part.columns[1:]]
                made = list(zip(*(row for _, row in rows))) or [()] * len(names)
                yield pa.RecordBatch.from_arrays(
                    kept + [pa.array(c, kind) for c, kind in zip(made, kinds)], part.schema.names[1:] + names)

    ship_package(spark)
    source = responses.select(F.col(record).alias("_record"), *keep)
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[1:]]
    return source.mapInArrow(derive, ", ".join([*types, SCHEMA]))

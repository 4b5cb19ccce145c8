"""Derivatives of made-up archived responses."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json

from sheetwise.llm.warc_derivatives import derive_records, parse_response, readable_text

PAGE = ("<html><head><title>A &amp; B</title><meta name='author' content='me'><script>var x='<p>no</p>'</script></head>"
        "<body><!-- <a href='hidden'> --><h1>Héad</h1><p>One <b>two</b>\n three<br>four &lt;5</p><a href=\"/x?a=1&amp;b=2\">go</a></body></html>")


def response(body: bytes, number: int, http="Content-Type: text/html; charset=utf-8", digest=None, kind="response"):
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + body
    sha = "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
    return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{number}>\r\nWARC-Target-URI: http://a/{number}\r\n"
            f"WARC-Date: 2024-01-01T00:00:00Z\r\nWARC-Payload-Digest: {digest or sha}\r\n"
            f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


def test_derived_records(spark):
    body = PAGE.encode()
    chunked = b"%x\r\n%s\r\n5\r\n tail\r\n0\r\n\r\n" % (len(body), body)
    records = [response(body, 0), response(gzip.compress(body), 1, "Content-Type: text/html\r\nContent-Encoding: gzip"),
               response(chunked, 2, "Transfer-Encoding: chunked"), response("é".encode("latin-1"), 3, "Content-Type: text/plain; charset=latin-1"),
               response(b"\x89PNG", 4, "Content-Type: image/png"), response(b"broken", 5, "Content-Encoding: gzip"),
               response(b"", 6), response(body, 7, digest="sha1:WRONG"), response(body, 8, kind="request"), None, b"", b"junk",
               response(b"<p>" + b"long " * 200_000, 9)]
    df = spark.createDataFrame([(k, r, "clash") for k, r in enumerate(records)], "k long, record binary, text string")
    rows = derive_records(spark, df, keep=["k"]).collect()
    got = {(r["k"], r["warc_type"]): r for r in rows}
    both = {0, 1, 2, 3, 6, 7, 12}
    assert sorted(got) == sorted([(k, "conversion") for k in both] + [(k, "metadata") for k in both | {4, 5}])
    text = "Héad\nOne two three\nfour <5\ngo"
    assert [got[k, "conversion"]["text"] for k in (0, 1, 2, 3, 6)] == [text, text, text + " tail", "é", ""]
    assert len(got[12, "conversion"]["text"]) == 999_999
    for (k, kind), row in got.items():
        head, _, block = row["record"].partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert row["refers_to"] == headers["WARC-Refers-To"] == f"<urn:uuid:{k if k < 12 else 9}>"
        assert block[: int(headers["Content-Length"])].decode() == row["text"] and block.endswith(b"\r\n\r\n")
        digest = "sha1:" + base64.b32encode(hashlib.sha1(row["text"].encode()).digest()).decode()
        assert row["block_digest"] == headers["WARC-Block-Digest"] == digest
        assert row["digest_matches"] == (k != 7)
        if kind == "conversion":
            assert "WARC-Concurrent-To" not in headers and row["refers_to"] == got[k, "metadata"]["refers_to"]
    facts = json.loads(got[0, "metadata"]["text"])
    assert facts["title"] == "A & B" and facts["metas"] == [{"name": "author", "content": "me"}]
    assert facts["links"] == [{"element": "a", "url": "/x?a=1&b=2"}]
    assert ["WARC-Record-ID", "<urn:uuid:0>"] in facts["warc_headers"]
    assert derive_records(spark, df.where("false")).count() == 0


def test_parts():
    assert parse_response(response(b"x", 1)).status == "HTTP/1.1 200 OK"
    assert readable_text("a < b <unclosed") == "a < b <unclosed"

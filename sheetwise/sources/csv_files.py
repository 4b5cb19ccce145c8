"""Decoding uploaded CSV bytes into record rows, on the executors.

One uploaded file is one input row, and Spark spreads files over tasks.  A
task decodes the bytes of its files and yields Arrow batches of record rows:

    upload_id, row_index, header array<string>, cells array<string>, n_fields

``cells`` always has the header's width.  Downstream operators work on these
arrays with built-in functions (``posexplode``, ``zip_with``, ``to_json``), so
no later step regroups cells into rows.

Four reading modes share the parser:

* ``strict``  the default reader: valid UTF-8 only (a byte-order mark is
  removed), a record longer than the header rejects the whole file, and the
  missing-value tokens become null;
* ``ragged``  valid UTF-8 only; long records are cut to the header width,
  short ones padded with nulls; only an empty field is null;
* ``lossy``   as ``ragged``, but invalid bytes decode to U+FFFD instead of
  rejecting the file;
* ``legacy``  files that are not valid UTF-8, as Latin-1, and no others; the
  missing-value tokens become null.  Long records show more ``n_fields`` than
  the header has, so that a caller can set them aside.

Quoted fields may hold commas, doubled quotes and newlines; records end at
LF or CRLF; blank lines are skipped.
"""

from __future__ import annotations

import codecs
import csv
import io
import itertools
import re
import sys
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwise.functions.parsing import NA_TOKENS
from sheetwise.session import ship_package

STRICT, RAGGED, LOSSY, LEGACY = "strict", "ragged", "lossy", "legacy"
# The CSV reader ends records at every CR; this character, which no decoded file holds, stands in for lone ones.
_LONE_CR, _HELD_CR = re.compile("\r(?!\n)"), "\udc0d"
BOM = b"\xef\xbb\xbf"
BATCH_ROWS = 4096

RECORD_SCHEMA = "upload_id long, row_index long, header array<string>, cells array<string>, n_fields int"
FILE_SCHEMA = ("upload_id long, status string, encoding string, replaced long, "
               "header array<string>, rows long, max_fields int")

# Decoding error handler that counts each replaced invalid byte sequence.
_replacements = [0]


def _count_and_replace(err: UnicodeDecodeError):
    _replacements[0] += 1
    return "�", err.end


codecs.register_error("sheetwise_count_replace", _count_and_replace)


CHUNK = 1 << 20


def is_valid_utf8(content: bytes) -> bool:
    """Whether the bytes decode as UTF-8 (a leading byte-order mark allowed), checked in chunks."""
    decoder = codecs.getincrementaldecoder("utf-8-sig")()
    view = memoryview(content)
    try:
        for start in range(0, len(view), CHUNK):
            decoder.decode(view[start:start + CHUNK], final=False)
        decoder.decode(b"", final=True)
        return True
    except UnicodeDecodeError:
        return False


def text_stream(content: bytes, lossy: bool, encoding: str = "utf-8-sig") -> io.TextIOWrapper:
    """The file as a stream of text: a byte-order mark is dropped, line endings are kept.

    With ``lossy`` each invalid byte sequence becomes U+FFFD and is counted;
    the text is decoded chunk by chunk, never held whole.
    """
    errors = "sheetwise_count_replace" if lossy else "strict"
    return io.TextIOWrapper(io.BytesIO(content), encoding=encoding, errors=errors, newline="\n")


def header_names(raw: list[str]) -> list[str]:
    """Column names from a header record; all are different.

    An empty cell at 0-based position P is called ``Unnamed: P``.  The first
    column of a name keeps it; each further one gets the lowest number after a
    point that no other header cell or column has.
    """
    cells = [cell or f"Unnamed: {position}" for position, cell in enumerate(raw)]
    used, given, numbers = set(cells), {}, defaultdict(lambda: itertools.count(1))
    written_first = sorted(range(len(raw)), key=lambda position: raw[position] == "")
    for position in written_first:
        name = cells[position]
        if name in given.values():
            name = next(free for n in numbers[name] if (free := f"{cells[position]}.{n}") not in used)
            used.add(name)
        given[position] = name
    return [given[position] for position in range(len(raw))]


def _records(stream) -> Iterator[list[str]]:
    """Non-empty records; only LF and CRLF end one, a lone CR belongs to its cell."""
    csv.field_size_limit(sys.maxsize)  # a cell may be as long as its file
    held = False

    def lines() -> Iterator[str]:
        nonlocal held
        for line in stream:
            kept = _LONE_CR.sub(_HELD_CR, line) if "\r" in line else line
            held = held or kept != line
            yield kept

    for rec in csv.reader(lines()):
        if rec:
            yield [cell.replace(_HELD_CR, "\r") for cell in rec] if held else rec


def parse_file(content: bytes, mode: str):
    """Yields ``("file", facts)`` once, first, then ``("record", index, header, cells, n)``.

    The file facts hold ``status`` (``ok``, ``empty``, ``invalid_utf8`` or
    ``too_many_fields``), the encoding, replacements, header and row count.
    The text is streamed; replacements are final once all records are read.
    """
    if not content:
        yield "file", ("empty", None, 0, None, 0, 0)
        return
    valid = is_valid_utf8(content)
    if valid and mode == LEGACY:
        yield "file", ("valid_utf8", "utf-8", 0, None, 0, 0)
        return
    if not valid and mode not in (LOSSY, LEGACY):
        yield "file", ("invalid_utf8", "invalid", 0, None, 0, 0)
        return
    encoding = "utf-8" if valid else "latin-1" if mode == LEGACY else "utf-8-lossy"
    _replacements[0] = 0
    legacy = mode == LEGACY
    records = _records(text_stream(content, not valid and not legacy, "latin-1" if legacy else "utf-8-sig"))
    first = next(records, None)
    if first is None:
        yield "file", ("empty", encoding, _replacements[0], None, 0, 0)
        return
    header = header_names(first)
    width = len(header)
    if mode == STRICT:
        rows, widest = 0, 0
        for rec in _records(text_stream(content, lossy=False)):
            rows += 1
            widest = max(widest, len(rec))
        rows -= 1
        if widest > width:
            yield "file", ("too_many_fields", encoding, 0, header, rows, widest)
            return
        yield "file", ("ok", encoding, 0, header, rows, widest)
    else:
        yield "file", ("ok", encoding, None, header, None, None)
    na = set(NA_TOKENS) if mode in (STRICT, LEGACY) else set()
    for i, rec in enumerate(records):
        cells = [None if (v == "" or v in na) else v for v in rec[:width]]
        if len(cells) < width:
            cells.extend([None] * (width - len(cells)))
        yield "record", i, header, cells, len(rec)


def replacements_so_far() -> int:
    """U+FFFD characters introduced while decoding the file being parsed."""
    return _replacements[0]


def _record_batches(batches: Iterator[pd.DataFrame], mode: str, headers: bool) -> Iterator[pd.DataFrame]:
    buf: dict[str, list] = {"upload_id": [], "row_index": [], "header": [], "cells": [], "n_fields": []}
    for batch in batches:
        for uid, content in zip(batch["upload_id"], batch["content"]):
            for item in parse_file(bytes(content) if content is not None else b"", mode):
                if item[0] != "record":
                    if item[1][0] != "ok":
                        break
                    if not headers:
                        continue
                    item = "record", -1, item[1][3], [], len(item[1][3])
                _, idx, header, cells, n = item
                buf["upload_id"].append(int(uid))
                buf["row_index"].append(idx)
                buf["header"].append(header)
                buf["cells"].append(cells)
                buf["n_fields"].append(n)
                if len(buf["upload_id"]) >= BATCH_ROWS:
                    yield pd.DataFrame(buf)
                    buf = {k: [] for k in buf}
    if buf["upload_id"]:
        yield pd.DataFrame(buf)


def _file_batches(batches: Iterator[pd.DataFrame], mode: str) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for uid, content in zip(batch["upload_id"], batch["content"]):
            parts = parse_file(bytes(content) if content is not None else b"", mode)
            _, (status, encoding, replaced, header, rows, widest) = next(parts)
            if status == "ok" and rows is None:
                rows, widest = 0, len(header)
                for item in parts:
                    rows += 1
                    widest = max(widest, item[4])
                replaced = replacements_so_far()
            out.append((int(uid), status, encoding, replaced, header, rows, widest))
        yield pd.DataFrame(out, columns=["upload_id", "status", "encoding", "replaced", "header", "rows",
                                         "max_fields"])


def csv_records(files: DataFrame, mode: str = LOSSY, headers: bool = False) -> DataFrame:
    """Record rows of every file in ``files`` (``upload_id``, ``content``).

    Files the mode rejects give no rows.  With ``headers`` each file also has a row
    with ``row_index`` -1 and no cells, so that files without data rows are seen.
    """
    ship_package(files.sparkSession)
    return files.select("upload_id", "content").mapInPandas(
        lambda it: _record_batches(it, mode, headers), RECORD_SCHEMA)


def csv_file_facts(files: DataFrame, mode: str = LOSSY) -> DataFrame:
    """One row per file: status, encoding, replacements, header and data-row count."""
    ship_package(files.sparkSession)
    return files.select("upload_id", "content").mapInPandas(
        lambda it: _file_batches(it, mode), FILE_SCHEMA)


def record_cells(records: DataFrame, keep_nulls: bool = True) -> DataFrame:
    """Long form of record rows: one row per cell with its 1-based position and column name."""
    cells = records.select(
        "*", F.posexplode(F.arrays_zip(F.col("header").alias("column"), F.col("cells").alias("value"))))
    out = cells.select(*[c for c in records.columns if c not in ("header", "cells")],
                       (F.col("pos") + 1).cast("int").alias("position"),
                       F.col("col.column").alias("column"), F.col("col.value").alias("value"))
    return out if keep_nulls else out.where(F.col("value").isNotNull())

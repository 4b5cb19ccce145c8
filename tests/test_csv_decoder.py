"""CSV decoding of uploaded bytes in the three reading modes."""

from __future__ import annotations

from pyspark.sql import functions as F

from sheetwise.sources import csv_files
from sheetwise.sources.csv_files import LOSSY, RAGGED, STRICT, header_names, parse_file


def _records(content: bytes, mode: str):
    items = list(parse_file(content, mode))
    facts = items[0][1]
    return facts, [(i[1], i[3]) for i in items[1:]]


def test_header_names():
    assert header_names(["a", "a", ""]) == ["a", "a.1", "Unnamed: 2"]
    assert header_names(["note", "note", "note.1"]) == ["note", "note.2", "note.1"]
    assert header_names(["", "Unnamed: 0"]) == ["Unnamed: 0.1", "Unnamed: 0"]
    assert header_names(["x", "", "x", "x"]) == ["x", "Unnamed: 1", "x.1", "x.2"]


def test_quotes_newlines_bom_crlf():
    # Made-up file bytes exercising quoting, a byte-order mark and CRLF endings.
    content = b'\xef\xbb\xbfid,name,note\r\n1,"x ""y"", z","multi\nline"\r\n\r\n2,,NA\r\n'
    facts, rows = _records(content, RAGGED)
    assert facts[0] == "ok" and facts[3] == ["id", "name", "note"]
    assert rows == [(0, ["1", 'x "y", z', "multi\nline"]), (1, ["2", None, "NA"])]
    _, strict_rows = _records(content, STRICT)
    assert strict_rows[1] == (1, ["2", None, None])


def test_ragged_rows_and_strict_rejection():
    content = b"a,b,c\n1,2,3,4\n5\n"
    facts, rows = _records(content, RAGGED)
    assert rows == [(0, ["1", "2", "3"]), (1, ["5", None, None])]
    facts, rows = _records(content, STRICT)
    assert facts[0] == "too_many_fields" and rows == []


def test_invalid_utf8_modes():
    # Made-up Latin-1 bytes: not valid UTF-8 on purpose.
    content = "name\nCafé\n".encode("latin-1")
    assert _records(content, RAGGED)[0][0] == "invalid_utf8"
    facts, rows = _records(content, LOSSY)
    assert facts[1] == "utf-8-lossy" and csv_files.replacements_so_far() == 1
    assert rows == [(0, ["Caf�"])]


def test_empty_and_header_only():
    assert _records(b"", LOSSY)[0][0] == "empty"
    facts, rows = _records(b"a,b\r\n", LOSSY)
    assert facts[0] == "ok" and rows == []


def test_spark_records_and_facts(spark):
    # Made-up files: a repeated and an empty header name, an empty file, and a stray invalid byte.
    files = spark.createDataFrame([
        (1, b"a,a,\n1,2,3\n,,\n"),
        (2, b""),
        (3, b"x\n\xff\n"),
    ], "upload_id long, content binary")
    recs = csv_files.csv_records(files, LOSSY).orderBy("upload_id", "row_index").collect()
    assert [(r["upload_id"], r["row_index"], r["cells"]) for r in recs] == [
        (1, 0, ["1", "2", "3"]), (1, 1, [None, None, None]), (3, 0, ["�"])]
    assert recs[0]["header"] == ["a", "a.1", "Unnamed: 2"]
    facts = {r["upload_id"]: r for r in csv_files.csv_file_facts(files, RAGGED).collect()}
    assert facts[1]["rows"] == 2 and facts[2]["status"] == "empty" and facts[3]["status"] == "invalid_utf8"
    lossy = {r["upload_id"]: r for r in csv_files.csv_file_facts(files, LOSSY).collect()}
    assert lossy[3]["encoding"] == "utf-8-lossy" and lossy[3]["replaced"] == 1 and lossy[3]["rows"] == 1
    cells = csv_files.record_cells(csv_files.csv_records(files, LOSSY)).where(F.col("upload_id") == 1)
    assert cells.count() == 6


def test_long_cell_and_unclosed_quote():
    # Made-up file bytes: a cell of 200,000 characters, and a quote that is never closed.
    facts, rows = _records(b"a,b\n" + b"x" * 200_000 + b",2\n", RAGGED)
    assert facts[0] == "ok" and [len(c) for c in rows[0][1]] == [200_000, 1]
    facts, rows = _records(b'a,b\n1,"open ' + b"y" * 200_000, RAGGED)
    assert facts[0] == "ok" and len(rows) == 1


def test_header_names_match_pandas():
    import io
    import random

    import pandas as pd

    rng = random.Random(4)
    for _ in range(300):
        raw = [rng.choice(["a", "a.1", "a.2", "b", "", "Unnamed: 1", "a.1.1"]) for _ in range(rng.randrange(2, 7))]
        frame = pd.read_csv(io.StringIO(",".join(raw) + "\n" + ",".join("1" * len(raw)) + "\n"), index_col=False)
        assert header_names(raw) == list(frame.columns), raw

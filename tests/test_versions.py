"""Jobs over repeated uploads, against plain Python and DuckDB over the stored files."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter

import duckdb
import pytest

from sheetwise.plans import uploads, versions
from sheetwise.sources import csv_files

MISSING = {"", "NA", "N/A", "NULL", "null", "NaN", "None", "#N/A", "n/a", "nan", "-NaN", "<NA>"}


@pytest.fixture(scope="module")
def current_csv(sf001):
    """(upload_id, bytes) of the current version of every CSV path."""
    return duckdb.sql(f"""SELECT upload_id, content FROM '{sf001}/upload_history.parquet'
                          QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, upload_id DESC) = 1
                          AND lower(path) LIKE '%.csv'""").fetchall()


def records(text):
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


def amount(text):
    if text in MISSING:
        return None
    text = re.sub(r"[$₹€£¥%,\s]", "", text)
    sign, text = (-1, text[1:-1]) if text.startswith("(") and text.endswith(")") else (1, text)
    try:
        return sign * float(text)
    except ValueError:
        return None


def test_sales_sheets_are_merged_with_types(spark, sf001, current_csv):
    want = Counter()
    for upload_id, content in current_csv:
        rows = records(content.decode("utf-8-sig", "replace"))
        if rows and set(versions.SALES_COLUMNS) <= set(rows[0]):
            place = {name: rows[0].index(name) for name in versions.SALES_COLUMNS}
            for index, row in enumerate(rows[1:]):
                cell = lambda name: row[place[name]] if place[name] < len(row) else ""
                text = lambda name: None if cell(name) in MISSING else cell(name)
                quantity, paid = cell("Quantity"), text("Paid")
                want[upload_id, index, text("Order ID"), text("Product"), amount(cell("Revenue")), amount(cell("Unit Price")),
                     int(quantity) if re.fullmatch("-?[0-9]+", quantity) else None,
                     cell("Date") if re.fullmatch(r"\d{4}-\d\d-\d\d", cell("Date")) else None,
                     None if paid is None else paid.strip().lower() in {"true", "yes", "1", "t", "y"}] += 1
    versions.merge_sales_sheets(spark, sf001, "merged_for_test")
    got = Counter(tuple(r) for r in spark.sql(
        "SELECT upload_id, row_index, order_id, product, revenue, unit_price, quantity, CAST(sold_on AS string), paid "
        "FROM merged_for_test").collect())
    assert want and got == want


def test_legacy_files_keep_accents_and_set_long_records_aside(spark, sf001, current_csv, tmp_path):
    want, skipped = {}, set()
    for upload_id, content in current_csv:
        try:
            content.decode("utf-8-sig")
        except UnicodeDecodeError:
            header, *rows = records(content.decode("latin-1"))
            for index, row in enumerate(rows):
                if len(row) > len(header):
                    skipped.add((upload_id, index))
                else:
                    row = [None if c in MISSING else c for c in row] + [None] * (len(header) - len(row))
                    want |= {(upload_id, index, k + 1): c for k, c in enumerate(row)}
    got = versions.recover_legacy_csv(spark, sf001, str(tmp_path / "out")).collect()
    assert want and {(r["upload_id"], r["row_index"], r["position"]): r["value"] for r in got} == want
    kept = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert {(r["upload_id"], r["row_index"]) for r in kept} == skipped


def test_every_byte_becomes_the_character_of_its_number():
    # Made-up file: one quoted cell with all 256 byte values.
    cell = bytes(range(256)).replace(b'"', b'""')
    _, record = csv_files.parse_file(b'a,b\r\n"' + cell + b'",x\ry\r\n', csv_files.LEGACY)
    assert record[3] == ["".join(map(chr, range(256))), "x\ry"]


def test_version_gaps_match_sql_and_loads_match_ingest(spark, sf001):
    got = {r["path"]: r for r in versions.upload_versions_report(spark, sf001).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW upload_history AS SELECT * FROM '{sf001}/upload_history.parquet'")
    want = con.sql(versions.UPLOAD_GAPS_SQL).fetchall()
    assert len(got) == len(want)
    for path, n, newest, gap, mean in want:
        row = got[path]
        assert (row["versions"], row["newest_upload_id"]) == (n, newest)
        assert row["last_gap_seconds"] == (pytest.approx(gap) if gap is not None else None)
        assert row["mean_gap_seconds"] == (pytest.approx(mean) if mean is not None else None)
        assert row["broken"] == (not row["newest_loads"] and row["last_good_upload_id"] is not None)
        assert row["newest_loads"] == (row["last_good_upload_id"] == newest)
    empty = con.sql("SELECT path FROM upload_history QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, "
                    "upload_id DESC) = 1 AND size_bytes = 0").fetchall()
    assert not any(got[path]["newest_loads"] for path, in empty)


def test_cleaned_tables_are_typed_and_open_to_sql(spark, tmp_path):
    # Made-up uploads: one with numbers, flags and a gap, one with a header only.
    body = b"Name,Pay (USD),Paid,Left\n" + b"".join(b"p%d,\"$1,%03d.50\",%s,\n" % (k, k, b"yes" if k % 2 else b"no") for k in range(9)) + b"q,,,\n"
    rows = [(1, "in/pay-list 1.csv", body), (2, "in/only.csv", b"A,B\n")]
    spark.createDataFrame(rows, "upload_id long, path string, content binary").selectExpr(
        "*", "octet_length(content) AS size_bytes", "timestamp_ntz'2025-01-01 00:00:00' AS modified_at").write.parquet(str(tmp_path / "uploads.parquet"))
    uploads.clean_uploads_on_load(spark, str(tmp_path))
    assert dict(spark.table("pay_list_1").dtypes) == {"Name": "string", "Pay (USD)": "double", "Paid": "boolean", "Left": "string"}
    assert spark.sql("SELECT sum(`Pay (USD)`), count_if(Paid), count(Paid), count(Left) FROM pay_list_1").first()[:] == (9040.5, 4, 10, 0)
    assert spark.table("only").columns == ["A", "B"] and spark.table("only").count() == 0
    out = str(tmp_path / "ingested")
    uploads.ingest_upload_folder(spark, str(tmp_path), out)
    assert set(uploads.register_ingested_tables(spark, out)) == {"pay_list_1", "only"}
    assert spark.table("only").columns == ["A", "B"] and spark.table("only").count() == 0


def test_sales_totals_when_asked(spark, sf001):
    files = duckdb.sql(f"SELECT path, modified_at, upload_id, content FROM '{sf001}/upload_history.parquet'").fetchall()
    asked = duckdb.sql(f"""SELECT question_id, asked_at FROM '{sf001}/questions.parquet'
                           WHERE table_hint = 'order_lines'""").fetchall()
    sheets = {}
    for path, _, upload_id, content in files:
        rows = records(content.decode("utf-8-sig", "replace")) if path.lower().endswith(".csv") else []
        if rows and set(versions.SALES_COLUMNS) <= set(rows[0]):
            place = rows[0].index("Revenue")
            amounts = [amount(row[place]) if place < len(row) else None for row in rows[1:]]
            sheets[upload_id] = len(amounts), [a for a in amounts if a is not None]
    want = {}
    for question_id, asked_at in asked:
        current = {}
        for path, arrived, upload_id, _ in files:
            if arrived <= asked_at:
                current[path] = max(current.get(path, (arrived, upload_id)), (arrived, upload_id))
        valid = sorted(version for version in current.values() if version[1] in sheets)
        amounts = [a for _, upload_id in valid for a in sheets[upload_id][1]]
        want[question_id] = (len(valid), sum(sheets[upload_id][0] for _, upload_id in valid),
                             pytest.approx(sum(amounts)) if amounts else None, valid[-1][1] if valid else None)
    got = {r[0]: tuple(r[1:]) for r in versions.sales_totals_when_asked(spark, sf001).collect()}
    assert len(got) == len(asked) and got == want

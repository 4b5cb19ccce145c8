"""Jobs on the stored test tables against plain sequential re-implementations."""

from __future__ import annotations

import csv
import io
import os

import pyarrow.parquet as pq
import pytest

from sheetwise.functions.parsing import BOOLEAN_TOKENS
from sheetwise.plans import analytics, uploads
from sheetwise.sources.csv_files import header_names


def _greedy(texts: list[str]) -> list[str]:
    chunks, current = [], ""
    for t in texts:
        if current and len(current) + len(t) > 1500:
            chunks.append(current)
            current = ""
        current += t
        if len(current) >= 1200:
            chunks.append(current)
            current = ""
    if current:
        chunks.append(current)
    return [c.strip() for c in chunks]


def _current_csv_bytes(sf_dir: str) -> dict[int, bytes]:
    t = pq.read_table(f"{sf_dir}/uploads.parquet").to_pandas()
    t = t.sort_values(["modified_at", "upload_id"]).groupby("path").tail(1)
    t = t[t["path"].str.lower().str.endswith(".csv") & (t["size_bytes"] > 0)]
    return dict(zip(t["upload_id"], t["content"]))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_ragged_reader_matches_csv_module(spark, data_root, folder):
    sf001 = os.path.join(data_root, folder)
    want = {}
    for uid, content in _current_csv_bytes(sf001).items():
        try:
            text = content.decode("utf-8-sig")
        except UnicodeDecodeError:
            continue
        recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        width = len(recs[0])
        for i, rec in enumerate(recs[1:]):
            cells = (rec + [""] * width)[:width]
            for p, v in enumerate(cells, start=1):
                want[(int(uid), i, p)] = v if v != "" else None
    got = {(r["upload_id"], r["row_index"], r["position"]): r["value"]
           for r in uploads.read_csv_ragged(spark, sf001).collect()}
    assert got == want


def test_detect_types_matches_pandas(spark, sf001):
    orgs = pq.read_table(f"{sf001}/organizations.parquet").to_pandas()
    got = {r["column"]: (r["detected"], r["sample_size"], r["matched"])
           for r in analytics.detect_types(spark, sf001).collect()}
    noise = r"[$₹€£¥%,\s]"
    for col in [c for c in orgs.columns if orgs[c].dtype == object]:
        values = orgs[col].dropna()
        sample = values.head(100).astype(str)
        n = len(sample)
        if n == 0:
            assert got[col][0] == "all_null"
            continue
        b = int(sample.str.strip().str.lower().isin(BOOLEAN_TOKENS).sum())
        cleaned = sample.str.replace(noise, "", regex=True)
        i = int(cleaned.str.fullmatch(r"-?[0-9]+").sum())
        f = int(cleaned.str.fullmatch(r"-?[0-9]+\.?[0-9]*").sum())
        digits = values.astype(str).str.replace(r"[^0-9-]", "", regex=True)
        all_parse = bool(digits.str.fullmatch(r"-?[0-9]+").all())
        if b * 5 > n * 4:
            want = ("boolean", n, b)
        elif i * 5 > n * 4 and all_parse:
            want = ("integer", n, i)
        elif f * 5 > n * 4:
            want = ("float", n, f)
        else:
            want = ("string", n, n)
        assert got[col] == want, col


def test_missing_values_match_pandas(spark, sf001):
    lines = pq.read_table(f"{sf001}/order_lines.parquet").to_pandas()
    got = {r["column"]: r["null_count"] for r in analytics.missing_values(spark, sf001).collect()}
    want = {c: int(lines[c].isna().sum()) for c in lines.columns}
    want["*"] = sum(want.values())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_strict_reader_matches_pandas(spark, data_root, folder):
    sf001 = os.path.join(data_root, folder)
    import pandas as pd

    from sheetwise.functions.parsing import NA_TOKENS

    want = {}
    for uid, content in _current_csv_bytes(sf001).items():
        try:
            frame = pd.read_csv(io.BytesIO(content), dtype=str, keep_default_na=False,
                                na_values=NA_TOKENS + [""], encoding="utf-8")
        except (pd.errors.ParserError, UnicodeDecodeError, pd.errors.EmptyDataError):
            continue
        for i, row in enumerate(frame.itertuples(index=False)):
            for p, v in enumerate(row, start=1):
                want[(int(uid), i, p)] = (frame.columns[p - 1], None if pd.isna(v) else v)
    got = {(r["upload_id"], r["row_index"], r["position"]): (r["column"], r["value"])
           for r in uploads.read_csv(spark, sf001).collect()}
    assert got == want


def _python_records(sf_dir: str):
    """(upload_id, path, row_index, header, cells) from the csv module, lossy UTF-8, blank lines skipped."""
    t = pq.read_table(f"{sf_dir}/uploads.parquet").to_pandas()
    t = t.sort_values(["modified_at", "upload_id"]).groupby("path").tail(1)
    t = t[t["path"].str.lower().str.endswith(".csv") & (t["size_bytes"] > 0)]
    for uid, path, content in zip(t["upload_id"], t["path"], t["content"]):
        text = content.decode("utf-8-sig", errors="replace")
        recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        if not recs:
            continue
        header = header_names(recs[0])
        for i, rec in enumerate(recs[1:]):
            cells = [v if v != "" else None for v in (rec + [""] * len(header))[:len(header)]]
            yield int(uid), path, i, header, cells


def test_row_documents_and_record_text_match_python(spark, sf001):
    records = list(_python_records(sf001))
    want_docs = {}
    for uid, path, i, header, cells in records:
        lines = [f"{h}: {v}" for h, v in zip(header, cells) if v is not None]
        if lines:
            want_docs[(uid, i)] = "\n".join(lines).strip()
    got_docs = {(r["upload_id"], r["row_index"]): r["text"] for r in uploads.row_documents(spark, sf001).collect()}
    assert got_docs == want_docs
    want_text = {}
    for uid, path, i, header, cells in records:
        name = path.rsplit("/", 1)[-1]
        pairs = ", ".join(f"{h}={'nan' if v is None else v}" for h, v in zip(header, cells))
        want_text[(uid, i + 1)] = f"File: {name}, Row: {i + 1}\nData: {pairs}\n\n"
    got_text = {(r["upload_id"], r["row_number"]): r["text"] for r in uploads.record_text(spark, sf001).collect()}
    assert got_text == want_text


def _money(text):
    import re
    s = re.sub(r"[$₹€£¥%,\s]", "", text)
    if len(s) >= 2 and s.startswith("(") and s.endswith(")"):
        s = "-" + s[1:-1]
    return float(s) if re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?", s) else None


def test_cleaning_report_matches_pandas(spark, sf001):
    orgs = pq.read_table(f"{sf001}/organizations.parquet").to_pandas()
    noise = r"[$₹€£¥%,\s]"
    want = []
    for col in orgs.columns:
        values = orgs[col]
        if values.dtype != object:
            nulls = int(values.isna().sum())
            if nulls:
                want.append((col, "null", "0", f"Filled {nulls} null values with 0"))
            continue
        present = values.dropna().astype(str)
        sample = present.head(100)
        n = len(sample)
        if n == 0:
            want.append((col, "String", "String", "All null values"))
            continue
        cleaned = sample.str.replace(noise, "", regex=True)
        b = int(sample.str.strip().str.lower().isin(BOOLEAN_TOKENS).sum())
        i = int(cleaned.str.fullmatch(r"-?[0-9]+").sum())
        f = int(cleaned.str.fullmatch(r"-?[0-9]+\.?[0-9]*").sum())
        all_parse = bool(present.str.replace(r"[^0-9-]", "", regex=True).str.fullmatch(r"-?[0-9]+").all())
        nulls = int(values.isna().sum())
        if b * 5 > n * 4:
            want += [(col, "String", "Boolean", "Converted to Boolean")]
            fill = ("False", nulls)
        elif i * 5 > n * 4 and all_parse:
            want += [(col, "String", "Int64", "Converted to Integer")]
            fill = ("0", nulls)
        elif f * 5 > n * 4:
            want += [(col, "String", "Float64", "Converted to Float")]
            fill = ("0", nulls + int(sum(_money(v) is None for v in present)))
        else:
            want += [(col, "String", "String", "Kept as String")]
            fill = None
        if fill and fill[1]:
            want.append((col, "null", fill[0], f"Filled {fill[1]} null values with {fill[0]}"))
    got = [(r["column"], r["from_type"], r["to_type"], r["action"])
           for r in analytics.cleaning_report(spark, sf001).orderBy("seq").collect()]
    assert got == want

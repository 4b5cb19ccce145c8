"""Jobs against SQL that states their results, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from sheetwise.plans import analytics as a
from sheetwise.plans import questions as q
from sheetwise.plans import uploads as u
from sheetwise.plans import vectors as v

PAIRS = [
    (a.aggregate_column, a.AGGREGATE_COLUMN_SQL), (a.keyword_search, a.KEYWORD_SEARCH_SQL),
    (a.tag_filter, a.TAG_FILTER_SQL), (a.compound_filter, a.COMPOUND_FILTER_SQL),
    (a.group_aggregate, a.GROUP_AGGREGATE_SQL), (a.column_stats, a.COLUMN_STATS_SQL),
    (a.top_frequencies, a.TOP_FREQUENCIES_SQL), (a.top_n, a.TOP_N_SQL), (a.filtered_top_n, a.FILTERED_TOP_N_SQL),
    (a.arg_max, a.ARG_MAX_SQL), (a.organizations_by_country, a.ORGANIZATIONS_BY_COUNTRY_SQL),
    (a.employees_by_industry, a.EMPLOYEES_BY_INDUSTRY_SQL), (a.convert_integer, a.CONVERT_INTEGER_SQL),
    (a.convert_float, a.CONVERT_FLOAT_SQL), (a.total_revenue, a.TOTAL_REVENUE_SQL),
    (a.average_unit_price, a.AVERAGE_UNIT_PRICE_SQL), (a.revenue_by_category, a.REVENUE_BY_CATEGORY_SQL),
    (a.revenue_by_product, a.REVENUE_BY_PRODUCT_SQL), (a.derived_ratio, a.DERIVED_RATIO_SQL),
    (a.top_products_by_margin, a.TOP_PRODUCTS_BY_MARGIN_SQL), (a.equi_join, a.EQUI_JOIN_SQL),
    (a.fill_numeric_nulls, a.FILL_NUMERIC_NULLS_SQL), (a.count_distinct, a.COUNT_DISTINCT_SQL),
    (a.duplicate_rows, a.DUPLICATE_ROWS_SQL), (a.result_preview, a.RESULT_PREVIEW_SQL),
    (a.missing_values, a.MISSING_VALUES_SQL), (a.revenue_by_region_month, a.REVENUE_BY_REGION_MONTH_SQL),
    (a.late_lines_report, a.LATE_LINES_REPORT_SQL),
    (v.validate_collection_vectors, v.VALIDATE_COLLECTION_VECTORS_SQL),
    (v.collection_stats, v.COLLECTION_STATS_SQL), (v.knn_l2, v.KNN_L2_SQL), (v.knn_cosine, v.KNN_COSINE_SQL),
    (v.hybrid_search, v.HYBRID_SEARCH_SQL),
    (q.route_questions, q.ROUTE_QUESTIONS_SQL), (q.review_answers, q.REVIEW_ANSWERS_SQL),
    (u.discover_files, u.DISCOVER_FILES_SQL), (v.duplicate_passages, v.DUPLICATE_PASSAGES_SQL),
]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(x) for x in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _rows(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for name in os.listdir(sf001):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(sf001, name)}')")
    yield con
    con.close()


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql(spark, sf001, duck, job, sql):
    got = job(spark, sf001)
    want = duck.execute(sql)
    assert [c.lower() for c in got.columns] == [d[0].lower() for d in want.description]
    assert _rows(got.collect()) == _rows(want.fetchall())

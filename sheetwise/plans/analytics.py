"""Questions about the loaded sales sheet, movie catalog and organization directory.

Sales lines arrive as typed by people: money is text and re-sent lines are
identical copies under one ``line_id``.  Every job projects the columns it
needs first, then keeps one copy per key, so the de-duplicating shuffle
carries a few narrow columns only.  One product holds about a tenth of all
lines; grouping by product aggregates map-side first, so that product costs a
partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwise.functions.parsing import (
    four_digit_year, integer_parse_failed, money_sum, parse_digits_integer, parse_money, strict_double, strip_ws,
)
from sheetwise.operators import profile, query, sketches
from sheetwise.operators.clean import cleaning_report as build_report
from sheetwise.operators.clean import detect_types as detect
from sheetwise.session import new_run_dir
from sheetwise.sources.tables import data_columns, keep_one_copy, read_in_stored_order, read_table, stored_order

# ---------------------------------------------------------------- movies


def aggregate_column(spark: SparkSession, base: str) -> DataFrame:
    """SUM, AVG, COUNT, MIN and MAX of movie revenue in one pass, one row each."""
    movies = read_table(spark, base, "movies")
    return query.aggregate_column(movies, "revenue_millions", query.AGGREGATE_OPERATIONS)


AGGREGATE_COLUMN_SQL = """
SELECT 'SUM' AS operation, CAST(SUM(revenue_millions) AS DOUBLE) AS result FROM movies
UNION ALL SELECT 'AVG', CAST(AVG(revenue_millions) AS DOUBLE) FROM movies
UNION ALL SELECT 'COUNT', CAST(COUNT(revenue_millions) AS DOUBLE) FROM movies
UNION ALL SELECT 'MIN', CAST(MIN(revenue_millions) AS DOUBLE) FROM movies
UNION ALL SELECT 'MAX', CAST(MAX(revenue_millions) AS DOUBLE) FROM movies
"""


def filter_rows(spark: SparkSession, base: str) -> DataFrame:
    """Up to 20 movies rated 8.0 or more, as the filter tool returns them."""
    movies = read_table(spark, base, "movies").select("movie_id", "title", "rating")
    return query.filter_rows(movies, "rating", ">=", 8.0, limit=20)


def keyword_search(spark: SparkSession, base: str) -> DataFrame:
    """Movies mentioning 'lighthouse' in title, description or genre."""
    movies = read_table(spark, base, "movies")
    hits = query.keyword_search(movies, ["title", "description", "genre"], "lighthouse")
    return hits.select("movie_id", "title", "matched_in")


KEYWORD_SEARCH_SQL = """
SELECT movie_id, title,
       list_filter([CASE WHEN contains(title, 'lighthouse') THEN 'title' END,
                    CASE WHEN contains(description, 'lighthouse') THEN 'description' END,
                    CASE WHEN contains(genre, 'lighthouse') THEN 'genre' END], lambda x: x IS NOT NULL) AS matched_in
FROM movies
WHERE contains(title, 'lighthouse') OR contains(description, 'lighthouse') OR contains(genre, 'lighthouse')
"""


def tag_filter(spark: SparkSession, base: str) -> DataFrame:
    """How many movies carry the Sci-Fi genre tag: by substring and by exact tag."""
    return query.tag_counts(read_table(spark, base, "movies"), "genre", "Sci-Fi")


TAG_FILTER_SQL = """
SELECT count(*) FILTER (WHERE contains(genre, 'Sci-Fi')) AS substring_count,
       count(*) FILTER (WHERE list_contains(list_transform(string_split(genre, ','), lambda x: lower(trim(x))), 'sci-fi')) AS tag_count
FROM movies
"""


def compound_filter(spark: SparkSession, base: str) -> DataFrame:
    """Long, highly rated movies and organizations founded in the 1990s, as one row.

    Both counts are scalar subqueries, so the two tables are never joined.
    """
    movies = read_table(spark, base, "movies")
    orgs = read_table(spark, base, "organizations")
    long_high = movies.where((F.col("runtime_minutes") > 150) & (F.col("rating") >= 8.0)).select(
        F.count(F.lit(1)))
    year = four_digit_year("founded")
    nineties = orgs.where(year.between(1990, 1999)).select(F.count_distinct("org_key"))
    return spark.range(1).select(long_high.scalar().alias("long_high_rated"),
                                 nineties.scalar().alias("founded_1990s"))


COMPOUND_FILTER_SQL = """
SELECT (SELECT count(*) FROM movies WHERE runtime_minutes > 150 AND rating >= 8.0) AS long_high_rated,
       (SELECT count(DISTINCT org_key) FROM organizations
        WHERE regexp_full_match(trim(founded, ' ' || chr(9) || chr(10) || chr(13)), '[0-9]{4}')
          AND CAST(trim(founded, ' ' || chr(9) || chr(10) || chr(13)) AS INTEGER) BETWEEN 1990 AND 1999) AS founded_1990s
"""


def distinct_values(spark: SparkSession, base: str) -> DataFrame:
    """Up to ten distinct sales categories, exactly as typed, null included."""
    lines = read_table(spark, base, "order_lines")
    return query.distinct_values(lines, "category", 10)


def group_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """The ten directors with the largest total movie revenue."""
    movies = read_table(spark, base, "movies")
    return query.group_aggregate(movies, "director", "revenue_millions", "SUM", 10).select(
        "director", "result", "rank")


GROUP_AGGREGATE_SQL = """
SELECT director, result, CAST(row_number() OVER (ORDER BY result DESC NULLS LAST, director ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT director, CAST(SUM(revenue_millions) AS DOUBLE) AS result FROM movies GROUP BY director)
ORDER BY result DESC NULLS LAST, director ASC NULLS LAST LIMIT 10
"""


def column_stats(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, min, max and sample standard deviation of movie ratings."""
    return query.column_stats(read_table(spark, base, "movies"), "rating")


COLUMN_STATS_SQL = """
SELECT count(rating) AS count, avg(rating) AS mean, min(rating) AS min, max(rating) AS max,
       stddev_samp(rating) AS std FROM movies
"""


def top_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """The three directors with the most movies."""
    movies = read_table(spark, base, "movies")
    return query.top_frequencies(movies, "director", 3, "movies").select(
        F.col("rank").cast("int"), "director", "movies")


TOP_FREQUENCIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY movies DESC, director) AS INTEGER) AS rank, director, movies
FROM (SELECT director, count(*) AS movies FROM movies WHERE director IS NOT NULL GROUP BY director)
ORDER BY movies DESC, director LIMIT 3
"""


def top_n(spark: SparkSession, base: str) -> DataFrame:
    """The ten movies with the highest revenue, nulls last, ties by id."""
    movies = read_table(spark, base, "movies")
    return query.top_n(movies, "revenue_millions", 10, descending=True, tie_key="movie_id").select(
        "rank", "movie_id", "title", "year", "revenue_millions")


TOP_N_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue_millions DESC NULLS LAST, movie_id) AS INTEGER) AS rank,
       movie_id, title, year, revenue_millions
FROM movies ORDER BY revenue_millions DESC NULLS LAST, movie_id LIMIT 10
"""


def filtered_top_n(spark: SparkSession, base: str) -> DataFrame:
    """The three highest-revenue movies released after 2010."""
    movies = read_table(spark, base, "movies").where(
        (F.col("year") > 2010) & F.col("revenue_millions").isNotNull())
    return query.top_n(movies, "revenue_millions", 3, descending=True, tie_key="movie_id").select(
        "rank", "movie_id", "title", "year", "revenue_millions")


FILTERED_TOP_N_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue_millions DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, year, revenue_millions
FROM movies WHERE year > 2010 AND revenue_millions IS NOT NULL
ORDER BY revenue_millions DESC, movie_id LIMIT 3
"""


def arg_max(spark: SparkSession, base: str) -> DataFrame:
    """Every movie with the highest rating (all ties)."""
    movies = read_table(spark, base, "movies")
    return query.arg_max(movies, "rating").select("movie_id", "title", "rating")


ARG_MAX_SQL = "SELECT movie_id, title, rating FROM movies WHERE rating = (SELECT max(rating) FROM movies)"

# ---------------------------------------------------------------- organizations


def organizations_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Organizations per country, ranked; rank 1 is the country with the most."""
    orgs = keep_one_copy(read_table(spark, base, "organizations").select("org_key", "country"), "org_key")
    counts = orgs.groupBy("country").agg(F.count(F.lit(1)).alias("organizations"))
    # One row per country: the ranking window runs over a result bounded by the country list.
    w = Window.orderBy(F.col("organizations").desc(), F.col("country").asc())
    return counts.withColumn("rank", F.row_number().over(w))


ORGANIZATIONS_BY_COUNTRY_SQL = """
SELECT country, organizations, CAST(row_number() OVER (ORDER BY organizations DESC, country) AS INTEGER) AS rank
FROM (SELECT country, count(*) AS organizations FROM (SELECT DISTINCT org_key, country FROM organizations) GROUP BY country)
"""


def employees_by_industry(spark: SparkSession, base: str) -> DataFrame:
    """Average head count per industry after parsing the employee text."""
    orgs = keep_one_copy(read_table(spark, base, "organizations").select("org_key", "industry", "employees"),
                         "org_key")
    parsed = orgs.select("industry", parse_digits_integer("employees").alias("v"))
    return parsed.groupBy("industry").agg(
        F.count(F.lit(1)).alias("organizations"), F.count("v").alias("counted"),
        F.avg("v").alias("avg_employees"))


EMPLOYEES_BY_INDUSTRY_SQL = """
WITH o AS (SELECT DISTINCT org_key, industry, employees FROM organizations),
p AS (SELECT industry, regexp_replace(employees, '[^0-9-]', '', 'g') AS d FROM o)
SELECT industry, count(*) AS organizations,
       count(CASE WHEN regexp_full_match(d, '-?[0-9]+') THEN TRY_CAST(d AS BIGINT) END) AS counted,
       avg(CASE WHEN regexp_full_match(d, '-?[0-9]+') THEN TRY_CAST(d AS BIGINT) END) AS avg_employees
FROM p GROUP BY industry
"""


def cast_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Average employees per industry with a strict cast: any non-number fails the query."""
    orgs = read_table(spark, base, "organizations")
    return orgs.groupBy("industry").agg(F.avg(strict_double("employees")).alias("avg_employees"))


def convert_integer(spark: SparkSession, base: str) -> DataFrame:
    """Head-count text parsed to integers, with a flag for values that cannot parse."""
    orgs = keep_one_copy(read_table(spark, base, "organizations").select("org_key", "employees"), "org_key")
    return orgs.select("org_key", F.col("employees").alias("raw"),
                       parse_digits_integer("employees").alias("value"),
                       integer_parse_failed("employees").alias("failed"))


CONVERT_INTEGER_SQL = """
WITH o AS (SELECT DISTINCT org_key, employees FROM organizations),
p AS (SELECT org_key, employees, regexp_replace(employees, '[^0-9-]', '', 'g') AS d FROM o)
SELECT org_key, employees AS raw,
       CASE WHEN regexp_full_match(d, '-?[0-9]+') THEN TRY_CAST(d AS BIGINT) END AS value,
       employees IS NOT NULL AND (NOT regexp_full_match(d, '-?[0-9]+') OR TRY_CAST(d AS BIGINT) IS NULL) AS failed
FROM p
"""


def head_rows(spark: SparkSession, base: str) -> DataFrame:
    """The first five organizations in storage order."""
    orgs = read_in_stored_order(spark, base, "organizations")
    return query.head_rows(orgs, stored_order(), 5).select(
        F.col("n").cast("int"), "org_key", "index_no", "organization_id", "name", "country")


def column_samples(spark: SparkSession, base: str) -> DataFrame:
    """The first three non-null values of every organizations column, in storage order."""
    orgs = read_in_stored_order(spark, base, "organizations")
    samples = profile.column_samples(orgs, data_columns(orgs), stored_order(), 3)
    return samples.select("column", F.col("n").cast("int"), "value")


def schema_context(spark: SparkSession, base: str) -> DataFrame:
    """Prompt text describing each stored table with types and two example values."""
    parts = []
    for name in ["organizations", "movies", "products", "order_lines"]:
        df = read_in_stored_order(spark, base, name)
        parts.append(profile.schema_context(df, name, stored_order(), 2))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _organization_cells(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Text cells of organizations in long form, and null counts of its typed columns."""
    orgs = read_in_stored_order(spark, base, "organizations")
    fields = [f for f in orgs.schema.fields if f.name in data_columns(orgs)]
    text = [(i + 1, f.name) for i, f in enumerate(fields) if profile.type_name(f.dataType) == "string"]
    typed = [(i + 1, f.name, profile.type_name(f.dataType)) for i, f in enumerate(fields)
             if profile.type_name(f.dataType) != "string"]
    cells = orgs.select(
        "_stored_file", "_stored_row",
        F.explode(F.array(*[F.struct(F.lit(p).alias("position"), F.lit(n).alias("column"),
                                     F.col(f"`{n}`").alias("value")) for p, n in text])).alias("c"),
    ).select("c.*", "_stored_file", "_stored_row")
    typed_nulls = None
    if typed:
        wide = orgs.agg(*[F.count_if(F.col(f"`{n}`").isNull()).alias(f"n{p}") for p, n, _ in typed])
        typed_nulls = wide.select(F.explode(F.array(*[
            F.struct(F.lit(p).alias("position"), F.lit(n).alias("column"), F.lit(t).alias("source_type"),
                     F.col(f"n{p}").alias("nulls")) for p, n, t in typed])).alias("c")).select("c.*")
    return cells, typed_nulls


def detect_types(spark: SparkSession, base: str) -> DataFrame:
    """The type each text column of organizations would be cleaned to."""
    cells, _ = _organization_cells(spark, base)
    decided = detect(cells, [], ["_stored_file", "_stored_row"])
    return decided.select("column", "detected", "sample_size", "matched")


def cleaning_report(spark: SparkSession, base: str) -> DataFrame:
    """The cleaner's log for organizations: conversions and fills in column order."""
    cells, typed_nulls = _organization_cells(spark, base)
    decided = detect(cells, [], ["_stored_file", "_stored_row"])
    return build_report(decided, [], typed_nulls)

# ---------------------------------------------------------------- sales lines


def _lines(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Sales lines with one copy per ``line_id``, projected to ``columns``."""
    cols = list(dict.fromkeys(["line_id", *columns]))
    return keep_one_copy(read_table(spark, base, "order_lines").select(*cols), "line_id")


def convert_float(spark: SparkSession, base: str) -> DataFrame:
    """Money text of every sales line parsed to numbers."""
    lines = _lines(spark, base, "unit_price", "revenue", "cost")
    return lines.select("line_id", parse_money("unit_price").alias("unit_price_value"),
                        parse_money("revenue").alias("revenue_value"), parse_money("cost").alias("cost_value"))


def fill_numeric_nulls(spark: SparkSession, base: str) -> DataFrame:
    """Sales lines with numeric nulls filled with zero, and how many were filled per line."""
    lines = _lines(spark, base, "quantity", "unit_price", "revenue", "cost")
    parsed = lines.select("line_id", F.col("quantity"), parse_money("unit_price").alias("u"),
                          parse_money("revenue").alias("r"), parse_money("cost").alias("c"))
    filled = sum((F.col(c).isNull().cast("int") for c in ["quantity", "u", "r", "c"]), F.lit(0))
    return parsed.select(
        "line_id", F.coalesce("quantity", F.lit(0).cast("long")).alias("quantity"),
        F.coalesce("u", F.lit(0.0)).alias("unit_price"), F.coalesce("r", F.lit(0.0)).alias("revenue"),
        F.coalesce("c", F.lit(0.0)).alias("cost"), filled.cast("int").alias("filled"))


def total_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Total revenue over sales lines, re-sent lines counted once."""
    parsed = _lines(spark, base, "revenue").select(parse_money("revenue").alias("v"))
    return parsed.agg(money_sum("v").alias("total_revenue"), F.count("v").alias("lines_counted"),
                      F.count_if(F.col("v").isNull()).alias("lines_skipped"))


def average_unit_price(spark: SparkSession, base: str) -> DataFrame:
    """Mean of the parsed unit prices; unparsed prices are left out, not zeroed."""
    parsed = _lines(spark, base, "unit_price").select(parse_money("unit_price").alias("v"))
    return parsed.agg(F.avg("v").alias("avg_unit_price"), F.count("v").alias("priced_lines"))


def revenue_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per normalised category, ranked: which category sells the most."""
    lines = _lines(spark, base, "category", "revenue").where(F.col("category").isNotNull())
    parsed = lines.select(F.lower(strip_ws("category")).alias("category"), parse_money("revenue").alias("v"))
    per = parsed.groupBy("category").agg(money_sum("v").alias("revenue"), F.count("v").alias("lines"))
    # One row per category: the ranking window runs over a result bounded by the category list.
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc())
    return per.withColumn("rank", F.row_number().over(w))


def revenue_by_product(spark: SparkSession, base: str) -> DataFrame:
    """Lines, units and revenue per product with the catalog name.

    Aggregation happens before the catalog join, so the join sees one row per
    product; the catalog is a fixed-size dimension that the planner broadcasts
    when its measured size is under the broadcast threshold.
    """
    lines = _lines(spark, base, "product_id", "quantity", "revenue").where(F.col("product_id").isNotNull())
    parsed = lines.select("product_id", "quantity", parse_money("revenue").alias("v"))
    per = parsed.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), money_sum("v").alias("revenue"))
    catalog = read_table(spark, base, "products").select("product_id", "product")
    return per.join(catalog, "product_id", "left").select("product_id", "product", "lines", "units", "revenue")


def derived_ratio_frame(spark: SparkSession, base: str) -> DataFrame:
    lines = _lines(spark, base, "product_id", "revenue", "cost").where(F.col("product_id").isNotNull())
    parsed = lines.select("product_id", parse_money("revenue").alias("r"), parse_money("cost").alias("c")).where(
        F.col("r").isNotNull() & F.col("c").isNotNull())
    per = parsed.groupBy("product_id").agg(money_sum("r").alias("revenue"), money_sum("c").alias("cost"))
    return per.withColumn("margin", F.when(F.col("revenue") != 0,
                                           (F.col("revenue") - F.col("cost")) / F.col("revenue")))


def derived_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Profit margin per product from revenue and cost text, ranked from the highest."""
    per = derived_ratio_frame(spark, base)
    # One row per product: the ranking window runs over a result bounded by the catalog.
    w = Window.orderBy(F.col("margin").desc_nulls_last(), F.col("product_id").asc())
    return per.withColumn("rank", F.row_number().over(w))


def top_products_by_margin(spark: SparkSession, base: str) -> DataFrame:
    """The ten products with the best profit margin, with catalog names."""
    per = derived_ratio_frame(spark, base).where(F.col("margin").isNotNull())
    top = query.top_n(per, "margin", 10, descending=True, tie_key="product_id")
    catalog = read_table(spark, base, "products").select("product_id", "product")
    return top.join(catalog, "product_id", "left").select(
        F.col("rank").cast("int"), "product_id", "product", "margin")


def equi_join(spark: SparkSession, base: str) -> DataFrame:
    """Sales lines joined to the catalog: sold unit price beside the list price."""
    lines = _lines(spark, base, "product_id", "unit_price").where(F.col("product_id").isNotNull())
    catalog = read_table(spark, base, "products").select(
        "product_id", F.col("product").alias("catalog_product"),
        F.col("category").alias("catalog_category"), F.col("price").alias("list_price"))
    return lines.join(catalog, "product_id", "inner").select(
        "line_id", "product_id", "catalog_product", "catalog_category", "list_price",
        parse_money("unit_price").alias("unit_price_value"))


def count_distinct(spark: SparkSession, base: str) -> DataFrame:
    """How many different products were sold: by id and by normalised name."""
    lines = read_table(spark, base, "order_lines")
    return lines.agg(F.count_distinct("product_id").alias("by_id"),
                     F.count_distinct(F.lower(strip_ws("product"))).alias("by_name"))


def approx_distinct_products(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct products per region (HyperLogLog++, 1% relative standard error)."""
    lines = read_table(spark, base, "order_lines")
    return lines.groupBy("region").agg(F.approx_count_distinct("product_id", rsd=0.01).alias("estimate"))


QUANTILES = [0.25, 0.5, 0.75, 0.99]


def approx_unit_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles and 99th percentile of parsed unit prices (rank error at most 1/10,000)."""
    prices = _lines(spark, base, "unit_price").select(parse_money("unit_price").alias("v")).where(
        F.col("v").isNotNull())
    qs = prices.agg(F.percentile_approx("v", QUANTILES, 10000).alias("vals"))
    return qs.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"),
                                            F.col("vals").alias("value"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def result_preview(spark: SparkSession, base: str) -> DataFrame:
    """The first 20 North-region lines by id, with the result's total and omitted rows."""
    north = read_table(spark, base, "order_lines").where(F.col("region") == "North").select(
        "line_id", "product", "revenue")
    return query.result_preview(north, [F.col("line_id").asc()], 20)


def table_info(spark: SparkSession, base: str) -> DataFrame:
    """Columns, types and row count of the sales table, for a prompt."""
    return profile.table_info(read_table(spark, base, "order_lines"))


def missing_values(spark: SparkSession, base: str) -> DataFrame:
    """Missing cells per column of the sales table, and in total."""
    return profile.missing_values(read_table(spark, base, "order_lines"))


def duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the sales table that repeat an earlier row in every column."""
    return profile.duplicate_rows(read_table(spark, base, "order_lines"))


def order_counts_cube(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Estimated orders and products per region, category and month, with every total.

    Counts come from stored sketches, one per combination.  The last month's
    arrivals are added to the store after the others, as they would be each month.
    """
    store = store or new_run_dir(spark, "order_counts_cube")
    lines = read_table(spark, base, "order_lines")
    levels = {"region": F.col("region"), "category": F.lower(strip_ws("category")),
              "month": F.trunc("sold_at", "month")}
    counted = {"orders": F.col("order_no"), "products": F.col("product_id")}
    recent = F.col("loaded_at") >= F.lit(lines.agg(F.trunc(F.max("loaded_at"), "month")).first()[0])
    for part in (~recent, recent):
        sketches.add_to_store(lines.where(part), levels, counted, store)
    return sketches.cube_counts(spark, list(levels), list(counted), store)


# ---------------------------------------------------------------- expected results as DuckDB SQL


def _money_sql(col: str) -> str:
    """DuckDB text of ``parse_money`` for one column."""
    s = f"regexp_replace({col}, '[$₹€£¥%,\\s]', '', 'g')"
    body = f"(CASE WHEN {s} LIKE '(%)' THEN substr({s}, 2, length({s}) - 2) ELSE {s} END)"
    return (f"(CASE WHEN regexp_full_match({body}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][-+]?[0-9]+)?') "
            f"THEN TRY_CAST({body} AS DOUBLE) * (CASE WHEN {s} LIKE '(%)' THEN -1 ELSE 1 END) END)")


LINES_ONCE_SQL = "(SELECT DISTINCT * FROM order_lines)"

CONVERT_FLOAT_SQL = f"""
SELECT line_id, {_money_sql('unit_price')} AS unit_price_value, {_money_sql('revenue')} AS revenue_value,
       {_money_sql('cost')} AS cost_value
FROM {LINES_ONCE_SQL}
"""

TOTAL_REVENUE_SQL = f"""
SELECT sum(v) AS total_revenue, count(v) AS lines_counted, count(*) - count(v) AS lines_skipped
FROM (SELECT {_money_sql('revenue')} AS v FROM {LINES_ONCE_SQL})
"""

AVERAGE_UNIT_PRICE_SQL = f"""
SELECT avg(v) AS avg_unit_price, count(v) AS priced_lines
FROM (SELECT {_money_sql('unit_price')} AS v FROM {LINES_ONCE_SQL})
"""

REVENUE_BY_CATEGORY_SQL = f"""
SELECT category, revenue, lines,
       CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, category) AS INTEGER) AS rank
FROM (SELECT lower(trim(category, ' ' || chr(9) || chr(10) || chr(13))) AS category,
             sum({_money_sql('revenue')}) AS revenue, count({_money_sql('revenue')}) AS lines
      FROM {LINES_ONCE_SQL} WHERE category IS NOT NULL GROUP BY 1)
"""

REVENUE_BY_PRODUCT_SQL = f"""
SELECT l.product_id, p.product, l.lines, l.units, l.revenue
FROM (SELECT product_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
             sum({_money_sql('revenue')}) AS revenue
      FROM {LINES_ONCE_SQL} WHERE product_id IS NOT NULL GROUP BY product_id) l
LEFT JOIN products p USING (product_id)
"""

_MARGINS_SQL = f"""
(SELECT product_id, revenue, cost, CASE WHEN revenue <> 0 THEN (revenue - cost) / revenue END AS margin
 FROM (SELECT product_id, sum(r) AS revenue, sum(c) AS cost
       FROM (SELECT product_id, {_money_sql('revenue')} AS r, {_money_sql('cost')} AS c
             FROM {LINES_ONCE_SQL} WHERE product_id IS NOT NULL)
       WHERE r IS NOT NULL AND c IS NOT NULL GROUP BY product_id))
"""

DERIVED_RATIO_SQL = f"""
SELECT product_id, revenue, cost, margin,
       CAST(row_number() OVER (ORDER BY margin DESC NULLS LAST, product_id) AS INTEGER) AS rank
FROM {_MARGINS_SQL}
"""

TOP_PRODUCTS_BY_MARGIN_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, m.product_id, p.product, m.margin
FROM (SELECT product_id, margin, row_number() OVER (ORDER BY margin DESC, product_id) AS rank
      FROM {_MARGINS_SQL} WHERE margin IS NOT NULL) m
LEFT JOIN products p USING (product_id)
WHERE rank <= 10
"""

EQUI_JOIN_SQL = f"""
SELECT l.line_id, l.product_id, p.product AS catalog_product, p.category AS catalog_category,
       p.price AS list_price, {_money_sql('l.unit_price')} AS unit_price_value
FROM {LINES_ONCE_SQL} l JOIN products p ON l.product_id = p.product_id
"""

FILL_NUMERIC_NULLS_SQL = f"""
SELECT line_id, coalesce(quantity, 0) AS quantity, coalesce(u, 0.0) AS unit_price, coalesce(r, 0.0) AS revenue,
       coalesce(c, 0.0) AS cost,
       CAST((quantity IS NULL)::INT + (u IS NULL)::INT + (r IS NULL)::INT + (c IS NULL)::INT AS INTEGER) AS filled
FROM (SELECT line_id, quantity, {_money_sql('unit_price')} AS u, {_money_sql('revenue')} AS r,
             {_money_sql('cost')} AS c FROM {LINES_ONCE_SQL})
"""

COUNT_DISTINCT_SQL = """
SELECT count(DISTINCT product_id) AS by_id,
       count(DISTINCT lower(trim(product, ' ' || chr(9) || chr(10) || chr(13)))) AS by_name
FROM order_lines
"""

DUPLICATE_ROWS_SQL = """
SELECT count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS duplicate_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS distinct_rows
FROM order_lines
"""

RESULT_PREVIEW_SQL = """
SELECT line_id, product, revenue, (SELECT count(*) FROM order_lines WHERE region = 'North') AS total,
       greatest((SELECT count(*) FROM order_lines WHERE region = 'North') - 20, 0) AS omitted
FROM order_lines WHERE region = 'North' ORDER BY line_id LIMIT 20
"""

# Columns of the sales table, in table order.
ORDER_LINES_COLUMNS = ["line_id", "order_no", "product_id", "product", "category", "unit_price", "quantity",
                       "revenue", "cost", "region", "sold_at", "loaded_at"]

MISSING_VALUES_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS \"column\", count(*) - count({c}) AS null_count FROM order_lines" for c in ORDER_LINES_COLUMNS]
    + ["SELECT '*' AS \"column\", " + " + ".join(f"(count(*) - count({c}))" for c in ORDER_LINES_COLUMNS)
       + " AS null_count FROM order_lines"])


def revenue_by_region_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly cleaned revenue per region by sale date; re-sent lines count once.

    Late lines land in the month they were sold, not the month they arrived.
    """
    lines = _lines(spark, base, "region", "sold_at", "revenue")
    parsed = lines.select("region", F.trunc("sold_at", "month").alias("month"), parse_money("revenue").alias("v"))
    return parsed.groupBy("region", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.count("v").alias("priced_lines"), money_sum("v").alias("revenue"))


LATE_AFTER_SECONDS = 86_400


def late_lines_report(spark: SparkSession, base: str) -> DataFrame:
    """Per region and sale month: lines that arrived more than a day after the sale, and their revenue share."""
    lines = _lines(spark, base, "region", "sold_at", "loaded_at", "revenue")
    late = (F.unix_micros(F.col("loaded_at").cast("timestamp"))
            - F.unix_micros(F.col("sold_at").cast("timestamp"))) > LATE_AFTER_SECONDS * 1_000_000
    parsed = lines.select("region", F.trunc("sold_at", "month").alias("month"), late.alias("late"),
                          parse_money("revenue").alias("v"))
    per = parsed.groupBy("region", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("late").alias("late_lines"),
        money_sum(F.when(F.col("late"), F.col("v"))).alias("late_revenue"), money_sum("v").alias("revenue"))
    return per.withColumn("late_share", F.when(F.col("revenue") != 0, F.col("late_revenue") / F.col("revenue")))


REVENUE_BY_REGION_MONTH_SQL = f"""
SELECT region, CAST(date_trunc('month', sold_at) AS DATE) AS month, count(*) AS lines,
       count({_money_sql('revenue')}) AS priced_lines, sum({_money_sql('revenue')}) AS revenue
FROM {LINES_ONCE_SQL} GROUP BY 1, 2
"""

LATE_LINES_REPORT_SQL = f"""
SELECT region, month, lines, late_lines, late_revenue, revenue,
       CASE WHEN revenue <> 0 THEN late_revenue / revenue END AS late_share
FROM (SELECT region, CAST(date_trunc('month', sold_at) AS DATE) AS month, count(*) AS lines,
             count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(sold_at) > CAST({LATE_AFTER_SECONDS} AS BIGINT) * 1000000) AS late_lines,
             sum(CASE WHEN epoch_us(loaded_at) - epoch_us(sold_at) > CAST({LATE_AFTER_SECONDS} AS BIGINT) * 1000000
                      THEN {_money_sql('revenue')} END) AS late_revenue,
             sum({_money_sql('revenue')}) AS revenue
      FROM {LINES_ONCE_SQL} GROUP BY 1, 2)
"""

ORDER_COUNTS_SQL = """
SELECT grouping(region) = 0 AS by_region, grouping(category) = 0 AS by_category, grouping(month) = 0 AS by_month,
       region, category, month, count(DISTINCT order_no) AS orders, count(DISTINCT product_id) AS products
FROM (SELECT region, lower(trim(category)) AS category, CAST(date_trunc('month', sold_at) AS DATE) AS month, order_no, product_id
      FROM order_lines)
GROUP BY CUBE (region, category, month)
"""

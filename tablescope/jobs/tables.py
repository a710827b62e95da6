"""Jobs on the four analysed business tables: charts, profiles, findings and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.datetimes import parse_written_day
from tablescope.operators import charts, findings, profile, quality
from tablescope.sources.tables import ANALYSED_TABLES, read_table


def _bookings(spark, d):
    return read_table(spark, d, "bookings")


def _sessions(spark, d):
    return read_table(spark, d, "shop_sessions")


def _passengers(spark, d):
    return read_table(spark, d, "passengers")


def _subscriptions(spark, d):
    return read_table(spark, d, "subscriptions")


# ---- charts -------------------------------------------------------------------------------

def adr_by_market_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median, sum and count of the average daily rate per market segment."""
    return charts.group_aggregate(_bookings(spark, tables_dir), "market_segment", "adr")


def adr_by_arrival_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean average daily rate per arrival month, whichever way the date is written."""
    day = parse_written_day(F.col("arrival_date"))
    rows = _bookings(spark, tables_dir).where("adr is not null and not isnan(adr)").select(F.trunc(day, "month").alias("arrival_month"), "adr")
    return rows.where("arrival_month is not null").groupBy("arrival_month").agg(F.avg("adr").alias("mean_adr"), F.count(F.lit(1)).alias("n_rows"))


def top_booking_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent guest countries."""
    return charts.bar_counts(_bookings(spark, tables_dir), "country", 20)


def price_by_product_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean session price for the first twenty product categories."""
    return charts.bar_aggregate(_sessions(spark, tables_dir), "product_category", "price", "mean", 20)


def device_type_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of sessions per device type among the eight most frequent."""
    return charts.pie_shares(_sessions(spark, tables_dir), "device_type", 8)


def lead_time_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of booking lead times with round integer bin widths."""
    return charts.histogram_integer(_bookings(spark, tables_dir), "lead_time")


def adr_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width histogram of the average daily rate."""
    return charts.histogram_float(_bookings(spark, tables_dir), "adr")


def monthly_charges_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-number summary of subscription monthly charges."""
    return charts.box_summary(_subscriptions(spark, tables_dir), "monthly_charges")


def adr_box_by_market_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-number summary of adr for the first twelve market segments."""
    return charts.box_by_group(_bookings(spark, tables_dir), "market_segment", "adr", 12)


def age_fare_scatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible sample of at most 200 (age, fare) points."""
    return charts.scatter_sample(_passengers(spark, tables_dir), "passenger_id", "age", "fare", 200)


def segment_by_hotel_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-occurrence of market segment and hotel for the first eight segments."""
    return charts.crosstab_heatmap(_bookings(spark, tables_dir), "market_segment", "hotel", 8)


def daily_session_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean session price by order date, first fifty days."""
    return charts.time_series(_sessions(spark, tables_dir), "order_date", "price", "mean", 50)


def category_by_device_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session counts by product category and device type, first ten categories."""
    return charts.grouped_bar(_sessions(spark, tables_dir), "product_category", "device_type", 10)


def sessions_category_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top counts and shares of the first text column of the sessions table."""
    return charts.category_overview(_sessions(spark, tables_dir))


def approx_price_box_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based price quartiles per product category, for very large session tables."""
    return charts.approx_box_by_group(_sessions(spark, tables_dir), "product_category", "price")


def bookings_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation matrix of the first six numeric bookings columns."""
    return charts.correlation_matrix(_bookings(spark, tables_dir), k=6)


def passengers_correlation_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper-triangle correlations among the first four numeric passengers columns."""
    return charts.correlation_pairs(_passengers(spark, tables_dir), k=4)


def fare_head_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First twenty fares in passenger order."""
    return charts.head_series(_passengers(spark, tables_dir), "fare", "passenger_id", 20)


# ---- findings -----------------------------------------------------------------------------

def sessions_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key measure of the sessions table and its mean."""
    return findings.kpi_summary(_sessions(spark, tables_dir))


def subscriptions_top_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to three strong correlations between non-ID subscription measures."""
    return findings.top_correlations(_subscriptions(spark, tables_dir))


def bookings_segment_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest and lowest mean-KPI segments of bookings."""
    return findings.segment_extremes(_bookings(spark, tables_dir))


def bookings_binary_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majority class and share of the first two two-valued bookings columns."""
    return findings.binary_skew(_bookings(spark, tables_dir))


def passengers_notable_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to six notable correlations in passengers, graded."""
    return findings.notable_correlations(_passengers(spark, tables_dir))


def subscriptions_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three rule-based insights with recommendations for subscriptions."""
    return findings.insights(_subscriptions(spark, tables_dir))


def segment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment extremes and binary skews of all four analysed tables in one result."""
    out = None
    for name in ANALYSED_TABLES:
        df = read_table(spark, tables_dir, name)
        cards = findings.column_cardinalities(df)
        seg = findings.segment_extremes(df, cards).select(
            F.lit(name).alias("table_name"), "column_name", F.col("extreme").alias("fact"), "group_value",
            F.col("mean_kpi").alias("value"), "group_rows",
        )
        skew = findings.binary_skew(df, cards).select(
            F.lit(name).alias("table_name"), "column_name", F.lit("majority").alias("fact"),
            F.col("majority_value").alias("group_value"), F.col("share_pct").alias("value"), F.lit(None).cast("bigint").alias("group_rows"),
        )
        part = seg.unionByName(skew)
        out = part if out is None else out.unionByName(part)
    return out


# ---- profiles -----------------------------------------------------------------------------

def passengers_column_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First values and first distinct values of every passengers column."""
    return profile.column_samples(_passengers(spark, tables_dir), "passenger_id")


def subscriptions_column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charting role of every subscriptions column."""
    return profile.column_roles(_subscriptions(spark, tables_dir)).drop("ordinal")


def bookings_datetime_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which time-named bookings columns really hold datetimes."""
    return profile.detect_datetime(_bookings(spark, tables_dir))


def bookings_numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric profile of every numeric bookings column."""
    return profile.numeric_profile(_bookings(spark, tables_dir))


def bookings_categorical_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, distinct and mode of every string bookings column."""
    return profile.categorical_profile(_bookings(spark, tables_dir))


def subscriptions_top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to eight most frequent values of every string subscriptions column."""
    return profile.top_values(_subscriptions(spark, tables_dir), k=8)


def profile_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column profiles of the four analysed tables in one result."""
    out = None
    for name in ANALYSED_TABLES:
        p = profile.profile(read_table(spark, tables_dir, name)).select(F.lit(name).alias("table_name"), "*")
        out = p if out is None else out.unionByName(p)
    return out


def sessions_approx_numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass approximate profile of the numeric sessions columns."""
    return profile.approx_numeric_profile(_sessions(spark, tables_dir))


def sessions_approx_column_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct and exact missing counts per sessions column."""
    return profile.approx_column_catalog(_sessions(spark, tables_dir))


def bookings_column_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column catalog of bookings."""
    return profile.column_catalog(_bookings(spark, tables_dir))


# ---- quality ------------------------------------------------------------------------------

def bookings_dataset_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, missing cells and column lists of bookings."""
    return quality.dataset_stats(_bookings(spark, tables_dir))


def bookings_missing_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells per bookings column."""
    return quality.missing_by_column(_bookings(spark, tables_dir))


def bookings_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicate rows in bookings."""
    return quality.duplicate_rows(_bookings(spark, tables_dir))


def bookings_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality record of bookings."""
    return quality.quality_record(_bookings(spark, tables_dir))


def quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality record of each analysed table side by side."""
    out = None
    for name in ANALYSED_TABLES:
        q = quality.quality_record(read_table(spark, tables_dir, name)).select(
            F.lit(name).alias("table_name"), "n_rows", "n_columns", "missing_cells", "duplicate_rows", "quality_score", "report_band"
        )
        out = q if out is None else out.unionByName(q)
    return out


# ---- reference SQL (DuckDB dialect, tables registered as views under their names) ------------

ADR_BY_MARKET_SEGMENT_SQL = """
SELECT market_segment AS category,
       round(avg(a), 3) AS mean, round(quantile_cont(a, 0.5), 3) AS median,
       round(sum(a), 3) AS sum, count(a)::BIGINT AS count
FROM (SELECT market_segment, CASE WHEN (lower(adr::VARCHAR) = 'nan') THEN NULL ELSE adr END AS a FROM bookings)
WHERE market_segment IS NOT NULL
GROUP BY market_segment
"""

TOP_BOOKING_COUNTRIES_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, country))::INT AS rank, country AS category, count(*)::BIGINT AS value
FROM bookings WHERE country IS NOT NULL
GROUP BY country
ORDER BY rank LIMIT 20
"""

PRICE_BY_PRODUCT_CATEGORY_SQL = """
SELECT product_category AS category, round(avg(price), 3) AS value
FROM shop_sessions
WHERE product_category IS NOT NULL AND price IS NOT NULL AND NOT (lower(price::VARCHAR) = 'nan')
GROUP BY product_category
ORDER BY product_category LIMIT 20
"""

DEVICE_TYPE_SHARES_SQL = """
WITH top AS (
  SELECT device_type, count(*) AS c FROM shop_sessions WHERE device_type IS NOT NULL
  GROUP BY device_type ORDER BY c DESC, device_type LIMIT 8)
SELECT device_type AS name, round(100.0 * c / sum(c) OVER (), 1) AS value, c::BIGINT AS count FROM top
"""

MONTHLY_CHARGES_BOX_SQL = """
SELECT round(min(m), 3) AS min, round(quantile_cont(m, 0.25), 3) AS q1, round(quantile_cont(m, 0.5), 3) AS median,
       round(quantile_cont(m, 0.75), 3) AS q3, round(max(m), 3) AS max
FROM (SELECT monthly_charges AS m FROM subscriptions WHERE monthly_charges IS NOT NULL AND NOT (lower(monthly_charges::VARCHAR) = 'nan'))
"""

ADR_BOX_BY_MARKET_SEGMENT_SQL = """
WITH keys AS (SELECT DISTINCT market_segment FROM bookings WHERE market_segment IS NOT NULL ORDER BY 1 LIMIT 12)
SELECT market_segment AS category, round(min(adr), 3) AS min, round(quantile_cont(adr, 0.25), 3) AS q1,
       round(quantile_cont(adr, 0.5), 3) AS median, round(quantile_cont(adr, 0.75), 3) AS q3, round(max(adr), 3) AS max
FROM bookings JOIN keys USING (market_segment)
WHERE adr IS NOT NULL AND NOT (lower(adr::VARCHAR) = 'nan')
GROUP BY market_segment
"""

AGE_FARE_SCATTER_SQL = """
SELECT passenger_id, age AS x, fare AS y
FROM passengers
WHERE age IS NOT NULL AND NOT (lower(age::VARCHAR) = 'nan') AND fare IS NOT NULL AND NOT (lower(fare::VARCHAR) = 'nan')
ORDER BY md5('42:' || passenger_id::VARCHAR) LIMIT 200
"""

SEGMENT_BY_HOTEL_HEATMAP_SQL = """
WITH r AS (SELECT market_segment AS x, hotel AS y FROM bookings WHERE market_segment IS NOT NULL AND hotel IS NOT NULL),
xs AS (SELECT DISTINCT x FROM r ORDER BY x LIMIT 8),
ys AS (SELECT DISTINCT y FROM r)
SELECT xs.x, ys.y, (SELECT count(*) FROM r WHERE r.x = xs.x AND r.y = ys.y)::BIGINT AS count
FROM xs, ys
"""

CATEGORY_BY_DEVICE_BARS_SQL = """
WITH r AS (SELECT product_category AS x, device_type AS s FROM shop_sessions
           WHERE product_category IS NOT NULL AND device_type IS NOT NULL),
xs AS (SELECT DISTINCT x FROM r ORDER BY x LIMIT 10),
ss AS (SELECT DISTINCT s FROM r)
SELECT xs.x, ss.s AS series, (SELECT count(*) FROM r WHERE r.x = xs.x AND r.s = ss.s)::BIGINT AS count
FROM xs, ss
"""

DAILY_SESSION_PRICE_SQL = """
WITH d AS (
  SELECT coalesce(
           CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(order_date, '%Y-%m-%d') END,
           CASE WHEN regexp_matches(order_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN try_strptime(order_date, '%m/%d/%Y') END
         )::DATE AS day, price
  FROM shop_sessions WHERE price IS NOT NULL AND NOT (lower(price::VARCHAR) = 'nan'))
SELECT strftime(day, '%Y-%m-%d') AS date, round(avg(price), 3) AS value
FROM d WHERE day IS NOT NULL GROUP BY day ORDER BY day LIMIT 50
"""

SESSIONS_KPI_SQL = """
SELECT 'price' AS kpi_column, round(avg(price), 2) AS kpi_mean FROM shop_sessions WHERE NOT (lower(price::VARCHAR) = 'nan')
"""

FARE_HEAD_SERIES_SQL = """
SELECT (row_number() OVER (ORDER BY passenger_id))::INT AS index, round(fare, 2) AS value
FROM (SELECT passenger_id, fare FROM passengers WHERE fare IS NOT NULL AND NOT (lower(fare::VARCHAR) = 'nan') ORDER BY passenger_id LIMIT 20)
"""

BOOKINGS_DUPLICATE_ROWS_SQL = """
SELECT (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bookings)))::BIGINT AS duplicate_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM bookings))::BIGINT AS n_distinct_rows
FROM bookings
"""

SUBSCRIPTIONS_TOP_VALUES_SQL = """
WITH cells AS (
  SELECT 'plan_tier' AS column_name, plan_tier AS value FROM subscriptions UNION ALL
  SELECT 'contract_duration', contract_duration FROM subscriptions UNION ALL
  SELECT 'total_charges', total_charges FROM subscriptions UNION ALL
  SELECT 'region', region FROM subscriptions UNION ALL
  SELECT 'signup_date', signup_date FROM subscriptions UNION ALL
  SELECT 'churn', churn FROM subscriptions),
counts AS (SELECT column_name, value, count(*) AS c FROM cells WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY c DESC, value))::INT AS rank, value, c::BIGINT AS count FROM counts)
SELECT * FROM ranked WHERE rank <= 8
"""

PASSENGERS_CORRELATION_PAIRS_SQL = """
WITH p AS (SELECT passenger_id::DOUBLE AS a, survived::DOUBLE AS b, pclass::DOUBLE AS c,
                  CASE WHEN (lower(age::VARCHAR) = 'nan') THEN NULL ELSE age END AS d FROM passengers),
r AS (
  SELECT 'passenger_id' AS x, 'survived' AS y, corr(a, b) AS v FROM p UNION ALL
  SELECT 'passenger_id', 'pclass', corr(a, c) FROM p UNION ALL
  SELECT 'passenger_id', 'age', corr(a, d) FROM p UNION ALL
  SELECT 'survived', 'pclass', corr(b, c) FROM p UNION ALL
  SELECT 'survived', 'age', corr(b, d) FROM p UNION ALL
  SELECT 'pclass', 'age', corr(c, d) FROM p)
SELECT x, y, round(v, 2) AS value FROM r WHERE v IS NOT NULL AND NOT (lower(v::VARCHAR) = 'nan')
"""

"""Jobs whose result SQL can state, checked against DuckDB at sf0.01."""

import pytest

from tablescope.jobs import tables as T
from tests.oracle import assert_same, duck, rows_of_spark, rows_of_sql

CASES = [
    (T.adr_by_market_segment, T.ADR_BY_MARKET_SEGMENT_SQL),
    (T.top_booking_countries, T.TOP_BOOKING_COUNTRIES_SQL),
    (T.price_by_product_category, T.PRICE_BY_PRODUCT_CATEGORY_SQL),
    (T.device_type_shares, T.DEVICE_TYPE_SHARES_SQL),
    (T.monthly_charges_box, T.MONTHLY_CHARGES_BOX_SQL),
    (T.adr_box_by_market_segment, T.ADR_BOX_BY_MARKET_SEGMENT_SQL),
    (T.age_fare_scatter, T.AGE_FARE_SCATTER_SQL),
    (T.segment_by_hotel_heatmap, T.SEGMENT_BY_HOTEL_HEATMAP_SQL),
    (T.category_by_device_bars, T.CATEGORY_BY_DEVICE_BARS_SQL),
    (T.daily_session_price, T.DAILY_SESSION_PRICE_SQL),
    (T.sessions_kpi, T.SESSIONS_KPI_SQL),
    (T.fare_head_series, T.FARE_HEAD_SERIES_SQL),
    (T.bookings_duplicate_rows, T.BOOKINGS_DUPLICATE_ROWS_SQL),
    (T.subscriptions_top_values, T.SUBSCRIPTIONS_TOP_VALUES_SQL),
    (T.passengers_correlation_pairs, T.PASSENGERS_CORRELATION_PAIRS_SQL),
]


@pytest.fixture(scope="module")
def con(mid_dir):
    return duck(mid_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, mid_dir, con, job, sql):
    assert_same(rows_of_spark(job(spark, mid_dir)), rows_of_sql(con, sql), tol=1e-9)

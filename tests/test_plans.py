"""Plans read only the columns they need and push filters into the scan."""

import re

from tablescope.jobs import models, tables


def scan_schemas(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan)), plan


def test_group_aggregate_prunes_and_pushes(spark, mid_dir):
    schemas, plan = scan_schemas(tables.adr_by_market_segment(spark, mid_dir))
    assert schemas == {"struct<market_segment:string,adr:double>"}
    assert "IsNotNull(market_segment)" in plan


def test_two_column_jobs_read_two_columns(spark, mid_dir):
    for job, cols in [
        (tables.price_by_product_category, {"product_category", "price"}),
        (tables.daily_session_price, {"order_date", "price"}),
        (models.sessions_rule_metrics, {"checkout_seconds", "converted"}),
    ]:
        schemas, _ = scan_schemas(job(spark, mid_dir))
        read = {f.split(":")[0] for s in schemas for f in s[len("struct<"):-1].split(",")}
        assert read == cols, (job.__name__, schemas)

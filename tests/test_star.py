import pytest

from hamper.plans import star
from tests.oracle import assert_same_rows, duck

ORDERED = {"latest_monthly_sales", "top_products"}
# Jobs that read the monthly summary, which refuses a group without orders.
SUMMARY_BASED = {"monthly_sales_summary", "latest_monthly_sales", "product_revenue_trend",
                 "revenue_ytd", "reconcile_monthly"}

CASES = {
    "stg_orders": star.STAGED_ORDERS_SQL,
    "stg_order_items": star.STAGED_ORDER_ITEMS_SQL,
    "stg_order_item_refunds": star.STAGED_REFUNDS_SQL,
    "stg_products": star.STAGED_PRODUCTS_SQL,
    "stg_users": star.STAGED_USERS_SQL,
    "stg_website_sessions": star.STAGED_SESSIONS_SQL,
    "stg_website_pageviews": star.STAGED_PAGEVIEWS_SQL,
    "stg_employees": star.STAGED_EMPLOYEES_SQL,
    "int_order_items_with_refunds": star.LINES_WITH_REFUNDS_SQL,
    "dim_product": star.DIM_PRODUCT_SQL,
    "fct_order_items": star.FACT_SQL,
    "monthly_sales_summary": star.MONTHLY_SUMMARY_SQL,
    "star_join": star.STAR_JOIN_SQL,
    "monthly_sales_from_star": star.MONTHLY_FROM_STAR_SQL,
    "reconcile_monthly": star.RECONCILE_MONTHLY_SQL,
    "latest_monthly_sales": star.LATEST_MONTHLY_SALES_SQL,
    "product_revenue_trend": star.PRODUCT_REVENUE_TREND_SQL,
    "revenue_ytd": star.REVENUE_YTD_SQL,
    "weekday_sales_profile": star.WEEKDAY_SALES_PROFILE_SQL,
    "top_products": star.TOP_PRODUCTS_SQL,
    "refund_coverage": star.REFUND_COVERAGE_SQL,
    "measure_totals": star.MEASURE_TOTALS_SQL,
    "product_performance": star.PRODUCT_PERFORMANCE_SQL,
    "product_pairs": star.PRODUCT_PAIRS_SQL,
    "cross_sell": star.CROSS_SELL_SQL,
    "product_margins": star.PRODUCT_MARGINS_SQL,
    "basket_size_distribution": star.BASKET_SIZE_DISTRIBUTION_SQL,
    "refund_lag_by_product": star.REFUND_LAG_BY_PRODUCT_SQL,
    "refund_rate_by_channel": star.REFUND_RATE_BY_CHANNEL_SQL,
    "monthly_refunds": star.MONTHLY_REFUNDS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    df = getattr(star, name)(spark, root)
    if folder == "odd" and name in SUMMARY_BASED:
        with pytest.raises(Exception, match="without any order_id"):
            df.collect()
        return
    assert_same_rows(df, duck(root), CASES[name], ordered=name in ORDERED)


def test_summary_refuses_group_without_orders(spark, odd_dir):
    con = duck(odd_dir)
    zero = con.execute(
        "SELECT count(*) FROM (SELECT date_trunc('month', l.created_at), p.product_name "
        "FROM order_items l JOIN products p USING (product_id) GROUP BY 1, 2 "
        "HAVING count(DISTINCT order_id) = 0)").fetchall()[0][0]
    assert zero > 0

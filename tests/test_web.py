import math

import pytest

from hamper.operators import customers, graph
from hamper.plans import web
from tests.oracle import assert_same_rows, duck

CASES = {
    "session_summary": web.SESSION_SUMMARY_SQL,
    "landing_page_bounce": web.LANDING_PAGE_BOUNCE_SQL,
    "landing_page_conversion": web.LANDING_PAGE_CONVERSION_SQL,
    "session_length_distribution": web.SESSION_LENGTH_DISTRIBUTION_SQL,
    "conversion_funnel": web.CONVERSION_FUNNEL_SQL,
    "page_transition_counts": web.PAGE_TRANSITION_COUNTS_SQL,
    "channel_conversion": web.CHANNEL_CONVERSION_SQL,
    "first_touch_attribution": web.FIRST_TOUCH_ATTRIBUTION_SQL,
    "customer_cohorts": web.CUSTOMER_COHORTS_SQL,
    "repeat_customers": web.REPEAT_CUSTOMERS_SQL,
    "customer_lifetime_value": web.CUSTOMER_LIFETIME_VALUE_SQL,
    "duplicate_accounts_by_email": web.DUPLICATE_ACCOUNTS_BY_EMAIL_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    df = getattr(web, name)(spark, root)
    assert_same_rows(df, duck(root), CASES[name])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_visitor_estimates_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    exact = dict(((m, (s, u)) for m, s, u in duck(root).execute(
        "SELECT CAST(date_trunc('month', created_at) AS DATE), COUNT(DISTINCT website_session_id),"
        " COUNT(DISTINCT user_id) FROM website_sessions GROUP BY 1").fetchall()))
    rows = web.approx_monthly_visitors(spark, root).collect()
    assert {r.month for r in rows} == set(exact)
    for r in rows:
        s, u = exact[r.month]
        assert abs(r.sessions_est - s) <= 0.05 * s
        assert abs(r.users_est - u) <= 0.05 * u


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    con = duck(root)
    values = {}
    for m, v in con.execute("SELECT CAST(date_trunc('month', created_at) AS DATE), price_usd "
                            "FROM (SELECT DISTINCT * FROM shop_orders)").fetchall():
        values.setdefault(m, []).append(v)
    for r in web.approx_order_value_quantiles(spark, root).collect():
        vs = values[r.month]
        n = len(vs)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            assert sum(x < v for x in vs) <= (q + 0.01) * n
            assert sum(x <= v for x in vs) >= (q - 0.01) * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_pages_within_error(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    con = duck(root)
    exact = dict(con.execute(f"SELECT {web.PATH_SQL} AS p, COUNT(*) FROM website_pageviews "
                             "GROUP BY 1").fetchall())
    n = sum(exact.values())
    rows = web.approx_top_pages(spark, root).collect()
    assert len(rows) == min(10, len(exact))
    tenth = sorted(exact.values(), reverse=True)[len(rows) - 1]
    listed = {r.path for r in rows}
    for r in rows:
        assert abs(r.pageviews_est - exact[r.path]) <= 0.001 * n
    for p, c in exact.items():
        if c > tenth + 0.002 * n:
            assert p in listed


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_sample_rate_per_month(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    con = duck(root)
    per_month = dict(con.execute("SELECT CAST(date_trunc('month', created_at) AS DATE), "
                                 "COUNT(DISTINCT order_id) FROM shop_orders GROUP BY 1").fetchall())
    sample = web.sample_orders_by_month(spark, root)
    rows = sample.collect()
    assert len({r.order_id for r in rows}) == len(rows)
    kept: dict = {}
    for r in rows:
        m = r.created_at.date().replace(day=1)
        kept[m] = kept.get(m, 0) + 1
    for m, n in per_month.items():
        assert abs(kept.get(m, 0) - 0.01 * n) <= 3 * math.sqrt(0.0099 * n) + 1
    total = sum(per_month.values())
    assert abs(len(rows) - 0.01 * total) <= 3 * math.sqrt(0.0099 * total) + 1
    assert sorted(r.order_id for r in sample.collect()) == sorted(r.order_id for r in rows)
    assert sample.columns == ["order_id", "created_at", "website_session_id", "user_id",
                              "primary_product_id", "items_purchased", "price_usd", "cogs_usd"]


def test_email_key_lowers_letters_one_by_one(spark):
    df = spark.createDataFrame([(1, " İda@x.example"), (2, "ida@x.example"), (3, "ΟΣ"), (4, "οσ")],
                               "user_id long, email string")
    found = customers.duplicate_accounts_by_email(df).collect()
    assert sorted(r.user_ids for r in found) == [[1, 2], [3, 4]]


def test_page_rank_reports_that_it_has_not_settled(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0), ("c", "a", 1.0)], "src string, dst string, weight double")
    with pytest.raises(RuntimeError):
        graph.page_rank(nodes, edges, max_iter=1, steps_per_check=1)

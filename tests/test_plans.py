"""Plan shape: no cross products, no Python row evaluation, pruned scans."""

import inspect

import pytest

from hamper.plans import checks, star, web

def _jobs():
    """Every (spark, root) job of the star, check and web modules that only reads."""
    skip = {"contract_conform", "page_rank_site_graph"}
    out = []
    for module in (star, checks, web):
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and fn.__module__ == module.__name__
                    and list(inspect.signature(fn).parameters) == ["spark", "root"]
                    and name not in skip):
                out.append(fn)
    return out


JOBS = _jobs()

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cross_product_or_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in FORBIDDEN:
        assert bad not in plan, bad


def test_staging_reads_only_needed_columns(spark, sf001):
    df = star.stg_order_items(spark, sf001).select("order_item_id", "price_usd")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_item_id:bigint,price_usd:double>" in plan or \
        "struct<order_item_id:bigint,price_usd:double>" in plan


def test_trailing_window_reaches_the_scan(spark, sf001):
    plan = _plan(star.top_products(spark, sf001))
    assert "GreaterThanOrEqual(created_at" in plan

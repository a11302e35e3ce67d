import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hamper.operators import marts
from hamper.plans import loads
from hamper.plans.shop import Shop


def _same_table(a, b):
    assert [(f.name, f.dataType) for f in a.schema] == [(f.name, f.dataType) for f in b.schema]
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_build_star_schema_publishes_only_clean_marts(spark, sf001):
    rows = {r.relation_name: r for r in loads.build_star_schema(spark, sf001).collect()}
    assert len(rows) == 13
    assert rows["dim_date"].published and rows["dim_date"].row_count == marts.CALENDAR_DAYS
    assert rows["stg_orders"].published and rows["stg_orders"].materialization == "view"
    assert not rows["fct_order_items"].published
    assert rows["int_order_items_with_refunds"].failed_tests > 0


def test_replica_parity_all_match(spark, sf001):
    rows = loads.replica_parity(spark, sf001).collect()
    assert len(rows) == 24 and all(r.matches for r in rows)


def test_reload_and_summarize_on_clean_sources(spark, sf001, tmp_path):
    shop = Shop(spark, sf001)
    root = str(tmp_path / "clean")
    clean = {
        "shop_orders": shop.raw("shop_orders").dropDuplicates(["order_id"]).where(
            "price_usd < 9999 and cogs_usd < 9999"),
        "order_items": shop.raw("order_items").dropDuplicates(["order_item_id"]).dropna(
            subset=["order_id", "is_primary_item", "price_usd", "cogs_usd"]).where(
            "price_usd < 9999 and cogs_usd < 9999"),
        "products": shop.raw("products").where(F.char_length("product_name") <= 50),
    }
    for name, df in clean.items():
        df.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    first = loads.reload_and_summarize(spark, root)
    types = {f.name: f.dataType.simpleString() for f in first.schema}
    assert types == loads.SUMMARY_STORED_TYPES
    rows = sorted(tuple(r)[:-1] for r in first.collect())
    assert rows and len({(r[0], r[1]) for r in rows}) == len(rows)
    again = loads.reload_and_summarize(spark, root)
    assert sorted(tuple(r)[:-1] for r in again.collect()) == rows


def test_build_star_schema_leaves_out_only_a_refused_summary(spark, odd_dir, monkeypatch):
    rows = {r.relation_name: r for r in loads.build_star_schema(spark, odd_dir).collect()}
    assert not rows["monthly_sales_summary"].published

    def full_disk(*args):
        raise PySparkException("No space left on device")

    monkeypatch.setattr(loads.Warehouse, "write_version", full_disk)
    with pytest.raises(PySparkException, match="No space left"):
        loads.build_star_schema(spark, odd_dir)

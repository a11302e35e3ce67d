import pytest
from pyspark.sql import functions as F

from hamper.operators import incremental
from hamper.plans import incremental as jobs
from hamper.plans.shop import Shop
from hamper.plans.star import FACT_SQL
from tests.oracle import assert_same_rows, duck

CASES = {
    "merge_order_lines": jobs.MERGE_ORDER_LINES_SQL,
    "quarantine_bad_lines": jobs.QUARANTINE_BAD_LINES_SQL,
    "incremental_fact_refresh": FACT_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, root), duck(root), CASES[name])


def test_upsert_replaces_and_quarantines(spark, tmp_path):
    # Made-up lines: id 1 replaced by the second increment, id 2 conflicts in it.
    schema = "order_item_id long, price_usd double"
    first = spark.createDataFrame([(1, 10.0), (2, 20.0), (2, 20.0)], schema)
    second = spark.createDataFrame([(1, 11.0), (2, 21.0), (2, 22.0), (3, 30.0)], schema)
    target, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    incremental.apply_increment(first, "order_item_id", target, quarantine, "A")
    for _ in range(2):
        incremental.apply_increment(second, "order_item_id", target, quarantine, "B")
    rows = sorted(tuple(r) for r in incremental.merged_rows(spark, target, first.schema, "order_item_id").collect())
    assert rows == [(1, 11.0), (2, 20.0), (3, 30.0)]
    q = spark.read.parquet(quarantine).where(F.col("_batch") == "B").collect()
    assert sorted(r.price_usd for r in q) == [21.0, 22.0]


def test_refresh_takes_in_rows_that_landed_later(spark, sf001, tmp_path):
    shop = Shop(spark, sf001)
    lines, refunds, orders = (shop.raw(t) for t in ("order_items", "order_item_refunds", "shop_orders"))
    state = incremental.FactState(spark, str(tmp_path / "fact"))
    assert incremental.refresh_fact(state, lines.where("order_item_id % 3 > 0"), refunds, orders)
    more = lines.unionByName(lines.where("order_item_id % 50 = 7"))  # new rows, and repeats of old ones
    assert incremental.refresh_fact(state, more, refunds, orders)
    assert not incremental.refresh_fact(state, more, refunds, orders)
    full = incremental.fact_rows(more, refunds, orders)
    assert state.fact().exceptAll(full).isEmpty() and full.exceptAll(state.fact()).isEmpty()


def test_refresh_follows_changed_and_removed_rows(spark, sf001, tmp_path):
    shop = Shop(spark, sf001)
    tables = [shop.raw(t) for t in ("order_items", "order_item_refunds", "shop_orders")]
    state = incremental.FactState(spark, str(tmp_path / "fact"))
    assert incremental.refresh_fact(state, *tables)
    a, b, c = [r.order_item_id for r in incremental.fact_rows(*tables).orderBy("order_item_id").select("order_item_id").distinct().take(3)]
    lines, refunds, orders = tables
    lines = lines.where(F.col("order_item_id") != a).withColumn("price_usd", F.when(F.col("order_item_id") == b, 1.25).otherwise(F.col("price_usd")))
    order = lines.where(F.col("order_item_id") == c).first().order_id
    orders = orders.withColumn("user_id", F.when(F.col("order_id") == order, 4242).otherwise(F.col("user_id")))
    refunds = refunds.where("order_item_refund_id % 10 > 0")
    for table in ((lines, *tables[1:]), (lines, refunds, orders)):
        assert incremental.refresh_fact(state, *table)
        full = incremental.fact_rows(*table)
        assert state.fact().exceptAll(full).isEmpty() and full.exceptAll(state.fact()).isEmpty()
    assert not incremental.refresh_fact(state, lines, refunds, orders)
    assert spark.read.parquet(state.path("lines")).where("_batch = 1").count() < lines.count() / 10

import pytest

from hamper.plans import checks
from hamper.sources.raw import SchemaDriftError
from tests.oracle import assert_same_rows, duck

CASES = {
    "check_unique": checks.CHECK_UNIQUE_SQL,
    "check_not_null": checks.CHECK_NOT_NULL_SQL,
    "check_relationships": checks.CHECK_RELATIONSHIPS_SQL,
    "check_accepted_values": checks.CHECK_ACCEPTED_VALUES_SQL,
    "check_refund_not_negative": checks.CHECK_REFUND_NOT_NEGATIVE_SQL,
    "check_refund_within_price": checks.CHECK_REFUND_WITHIN_PRICE_SQL,
    "check_one_primary_item": checks.CHECK_ONE_PRIMARY_ITEM_SQL,
    "check_row_count": checks.CHECK_ROW_COUNT_SQL,
    "check_order_totals": checks.CHECK_ORDER_TOTALS_SQL,
    "check_raw_orphans": checks.CHECK_RAW_ORPHANS_SQL,
    "contract_violations": checks.CONTRACT_VIOLATIONS_SQL,
    "quality_report": checks.QUALITY_REPORT_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    df = getattr(checks, name)(spark, root)
    assert_same_rows(df, duck(root), CASES[name])


def test_quality_report_has_58_tests(spark, sf001):
    rows = checks.quality_report(spark, sf001).collect()
    assert len(rows) == 58
    assert len({(r.table_name, r.check_name, r.column_name) for r in rows}) == 58


def test_accepted_values_clean_on_models(spark, sf001):
    assert checks.check_accepted_values(spark, sf001).count() == 0


def test_drift_gate(spark, sf001):
    assert checks.schema_drift_gate(spark, sf001).count() == 0
    from hamper.sources.raw import require_columns
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet").select("order_id")
    with pytest.raises(SchemaDriftError, match="Missing columns.*shop_orders.*created_at"):
        require_columns({"shop_orders": orders},
                        {"shop_orders": ["order_id", "created_at"]})

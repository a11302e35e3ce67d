"""The shop's raw tables: names, keys, reading and the schema-drift gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The eight operational tables and their primary-key columns.
PRIMARY_KEYS = {
    "shop_orders": "order_id",
    "order_items": "order_item_id",
    "order_item_refunds": "order_item_refund_id",
    "products": "product_id",
    "shop_users": "user_id",
    "website_sessions": "website_session_id",
    "website_pageviews": "website_pageview_id",
    "employees": "employee_id",
}
RAW_TABLES = tuple(PRIMARY_KEYS)

# Columns the validated reload requires of each source table (exact names).
REQUIRED_COLUMNS = {
    "shop_orders": ["order_id", "created_at", "website_session_id", "user_id",
                    "primary_product_id", "items_purchased", "price_usd", "cogs_usd"],
    "order_items": ["order_item_id", "created_at", "order_id", "product_id",
                    "is_primary_item", "price_usd", "cogs_usd"],
    "products": ["product_id", "created_at", "product_name", "description"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows and columns of one stored table, with its own schema."""
    return spark.read.parquet(table_path(root, name))


class SchemaDriftError(ValueError):
    """A source table lacks columns the load needs."""


def missing_columns(tables: dict[str, DataFrame],
                    required: dict[str, list[str]] | None = None) -> list[tuple[str, str]]:
    """(table, column) pairs a table lacks; names compared case-sensitively.

    Only the schemas are inspected, so no data is read.
    """
    required = REQUIRED_COLUMNS if required is None else required
    out = []
    for name, cols in required.items():
        present = set(tables[name].columns)
        out.extend((name, c) for c in cols if c not in present)
    return out


def require_columns(tables: dict[str, DataFrame],
                    required: dict[str, list[str]] | None = None) -> None:
    """Raise SchemaDriftError naming each table and its missing columns."""
    missing = missing_columns(tables, required)
    if missing:
        by_table: dict[str, list[str]] = {}
        for t, c in missing:
            by_table.setdefault(t, []).append(c)
        detail = "; ".join(f"{t}: {', '.join(cs)}" for t, cs in by_table.items())
        raise SchemaDriftError(f"Missing columns in source tables - {detail}")


def drift_report(spark: SparkSession, tables: dict[str, DataFrame],
                 required: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per (table_name, missing_column); empty when the gate passes."""
    rows = missing_columns(tables, required)
    return spark.createDataFrame(rows, "table_name string, missing_column string")


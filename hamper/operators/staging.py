"""Staging: typed, renamed projections of the raw tables.

Staging never filters, joins or de-duplicates, so rows out equal rows in.
Money becomes DECIMAL(12,2) and 0/1 flags become booleans. Every function is
an allow-list select, so a column added at the source (a new credential, say)
never leaks into the staged relation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamper.functions.money import to_flag, to_money


def stg_orders(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_id", "user_id", "website_session_id", "primary_product_id",
        "items_purchased",
        to_money("price_usd").alias("price_usd"),
        to_money("cogs_usd").alias("cogs_usd"),
        "created_at",
    )


def stg_order_items(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_item_id", "order_id", "product_id",
        to_flag("is_primary_item").alias("is_primary_item"),
        to_money("price_usd").alias("price_usd"),
        to_money("cogs_usd").alias("cogs_usd"),
        "created_at",
    )


def stg_order_item_refunds(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_item_refund_id", "order_item_id",
        to_money("refund_amount_usd").alias("refund_amount_usd"),
        "created_at",
    )


def stg_products(raw: DataFrame) -> DataFrame:
    return raw.select(
        "product_id", "product_name",
        F.col("description").alias("product_description"),
        "created_at",
    )


def stg_users(raw: DataFrame) -> DataFrame:
    """Customer accounts without password salt and hash.

    The source spells one column shipping_street_ddress; it is renamed.
    """
    return raw.select(
        "user_id", "first_name", "last_name", "email",
        "billing_street_address", "billing_city", "billing_state",
        "billing_postal_code", "billing_country",
        F.col("shipping_street_ddress").alias("shipping_street_address"),
        "shipping_city", "shipping_state", "shipping_postal_code", "shipping_country",
        "created_at",
    )


def stg_website_sessions(raw: DataFrame) -> DataFrame:
    return raw.select(
        "website_session_id", "user_id",
        to_flag("is_repeat_session").alias("is_repeat_session"),
        "utm_source", "utm_campaign", "utm_content", "device_type", "http_referer",
        "created_at",
    )


def stg_website_pageviews(raw: DataFrame) -> DataFrame:
    return raw.select("website_pageview_id", "website_session_id", "pageview_url", "created_at")


def stg_employees(raw: DataFrame) -> DataFrame:
    return raw.select(
        "employee_id", "first_name", "last_name", "department",
        to_money("salary").alias("salary"), "email",
    )


STAGERS = {
    "shop_orders": stg_orders,
    "order_items": stg_order_items,
    "order_item_refunds": stg_order_item_refunds,
    "products": stg_products,
    "shop_users": stg_users,
    "website_sessions": stg_website_sessions,
    "website_pageviews": stg_website_pageviews,
    "employees": stg_employees,
}

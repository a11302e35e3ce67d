"""The shop's relations over one folder of raw tables, built lazily.

`Shop(spark, root)` reads each raw table once per session object and derives
the staged relations, the refund view, the dimensions, the fact and the
monthly summary as lazy DataFrames. Nothing is collected; every relation is
a logical plan that Catalyst optimises together with the query that uses it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hamper.operators import marts, staging
from hamper.sources.raw import read_table

# Fixed audit stamp for summary rows built by the registered jobs, so that
# re-runs give identical rows.
SUMMARY_LOADED_AT = "2026-03-01 00:00:00"
# Reference date for trailing-window reports.
AS_OF = "2026-03-01"


class Shop:
    def __init__(self, spark: SparkSession, root: str, loaded_at: str = SUMMARY_LOADED_AT):
        self.spark = spark
        self.root = root
        self.loaded_at = loaded_at
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.root, name)
        return self._raw[name]

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw("shop_orders"))

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw("order_items"))

    @cached_property
    def stg_order_item_refunds(self) -> DataFrame:
        return staging.stg_order_item_refunds(self.raw("order_item_refunds"))

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw("products"))

    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.stg_users(self.raw("shop_users"))

    @cached_property
    def stg_website_sessions(self) -> DataFrame:
        return staging.stg_website_sessions(self.raw("website_sessions"))

    @cached_property
    def stg_website_pageviews(self) -> DataFrame:
        return staging.stg_website_pageviews(self.raw("website_pageviews"))

    @cached_property
    def stg_employees(self) -> DataFrame:
        return staging.stg_employees(self.raw("employees"))

    @cached_property
    def lines_with_refunds(self) -> DataFrame:
        return marts.order_items_with_refunds(self.stg_order_items, self.stg_order_item_refunds)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.spark)

    @cached_property
    def dim_product(self) -> DataFrame:
        return marts.dim_product(self.stg_products)

    @cached_property
    def fact(self) -> DataFrame:
        return marts.fct_order_items(self.lines_with_refunds, self.stg_orders)

    @cached_property
    def summary(self) -> DataFrame:
        return marts.monthly_sales_summary(self.stg_order_items, self.stg_products,
                                           self.loaded_at)

    @cached_property
    def star_rows(self) -> DataFrame:
        return marts.star_rows(self.fact, self.dim_product, self.dim_date)

    @cached_property
    def monthly_from_star(self) -> DataFrame:
        return marts.monthly_sales_from_star(self.fact, self.dim_product)

    def relation(self, name: str) -> DataFrame:
        """A model or staged relation by its published name."""
        names = {
            "int_order_items_with_refunds": "lines_with_refunds",
            "fct_order_items": "fact",
            "monthly_sales_summary": "summary",
        }
        return getattr(self, names.get(name, name))

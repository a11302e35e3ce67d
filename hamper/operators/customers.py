"""Customer analytics over orders and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamper.functions.money import MONEY, month_start, money_ratio, ratio


def customer_orders(orders: DataFrame) -> DataFrame:
    """One row per order of a signed-in customer, with its month.

    Rows sharing an order_id are whole-row copies, so one row per id is the
    distinct row set; the de-duplication is a shuffle by order_id.
    """
    return (
        orders.where(F.col("user_id").isNotNull()).dropDuplicates(["order_id"])
        .select("order_id", "user_id", "created_at", "price_usd",
                month_start("created_at").alias("month"))
    )


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Customers active in each month after their first-order month.

    Orders are first reduced to distinct (user, month) pairs, so a customer
    with a tenth of all orders costs one row per active month.
    """
    active = customer_orders(orders).select("user_id", "month").distinct()
    cohort = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    j = active.join(cohort, "user_id")
    months = (F.year("month") * 12 + F.month("month")
              - F.year("cohort_month") * 12 - F.month("cohort_month")).cast("int")
    per = j.groupBy("cohort_month", months.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_users"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        per.join(sizes, "cohort_month")
        .select("cohort_month", "months_since", "cohort_size", "active_users",
                ratio("active_users", "cohort_size").alias("retention"))
    )


def repeat_customers(orders: DataFrame) -> DataFrame:
    """Per month: orders, customers, new and returning customers, guest orders."""
    co = customer_orders(orders)
    new = (co.groupBy("user_id").agg(F.min("month").alias("month"))
           .groupBy("month").agg(F.count(F.lit(1)).alias("_new")))
    g = co.groupBy("month").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("customers"),
    ).join(new, "month", "left").withColumn("new_customers", F.coalesce("_new", F.lit(0)))
    guests = (
        orders.where(F.col("user_id").isNull())
        .groupBy(month_start("created_at").alias("month"))
        .agg(F.count_distinct("order_id").alias("guest_orders"))
    )
    return g.join(guests, "month", "left").select(
        "month", "orders", "customers", "new_customers",
        (F.col("customers") - F.col("new_customers")).alias("returning_customers"),
        F.coalesce(F.col("guest_orders"), F.lit(0)).alias("guest_orders"),
    )


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    co = customer_orders(orders)
    g = co.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        F.sum(F.col("price_usd").cast(MONEY)).cast("decimal(22,2)").alias("revenue"),
    )
    return g.withColumn("avg_order_value", money_ratio("revenue", "orders"))


def email_key(email) -> F.Column:
    """Email with surrounding white space removed and letters lower-cased one by one.

    Lower-casing whole text would make two characters of a dotted capital I
    and choose a sigma by its place in the word.
    """
    return F.lower(F.translate(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""), "\u0130\u03a3", "i\u03c3"))


def duplicate_accounts_by_email(users: DataFrame) -> DataFrame:
    """Email keys held by two or more accounts, with the account ids ascending.

    Keys are counted first (a map-side combined count); only keys held more
    than once collect their ids, and that list is the answer itself.
    """
    keyed = users.select("user_id", email_key(F.col("email")).alias("email_key")).where(
        F.col("email_key").isNotNull() & (F.col("email_key") != ""))
    shared = keyed.groupBy("email_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return (
        keyed.join(shared, "email_key", "left_semi")
        .groupBy("email_key")
        .agg(F.array_sort(F.collect_list("user_id")).alias("user_ids"),
             F.count(F.lit(1)).alias("n"))
    )


def last_activity(accounts: DataFrame, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """(user_id, last_active_at) of each account: its latest session or order, or else its creation."""
    own = accounts.select("user_id", "created_at", F.lit(True).alias("_own"))
    for table in (sessions, orders):
        own = own.unionByName(table.where(F.col("user_id").isNotNull()).select("user_id", "created_at", F.lit(False).alias("_own")))
    seen = own.groupBy("user_id").agg(F.max("created_at").alias("last_active_at"), F.max("_own").alias("_own"))
    return seen.where("_own").drop("_own")


def without_personal_data(accounts: DataFrame, erased: DataFrame) -> DataFrame:
    """Accounts with every column but user_id and created_at emptied for those whose user_id is in `erased`."""
    marked = accounts.join(erased.select("user_id", F.lit(True).alias("_gone")), "user_id", "left")
    kept = {"user_id", "created_at"}
    return marked.select(*[F.col(c) if c in kept else F.when(F.col("_gone").isNull(), F.col(c)).alias(c) for c in accounts.columns])

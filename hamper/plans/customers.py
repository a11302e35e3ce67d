"""Customer accounts over time: their dated history, and erasure of those long inactive."""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.operators import customers
from hamper.operators.history import DatedHistory
from hamper.plans.shop import AS_OF, Shop
from hamper.session import state_dir, work_dir
from hamper.sources.warehouse import Warehouse

ACCOUNTS_NS = "customers"
INACTIVE_MONTHS = 24


def _tag(root: str) -> str:
    return hashlib.sha1(root.encode()).hexdigest()[:10]


def account_history(spark: SparkSession, root: str) -> DatedHistory:
    """The stored history of the accounts of one folder of tables."""
    return DatedHistory(spark, f"{state_dir(spark)}/account_history-{_tag(root)}", "user_id")


def load_account_history(spark: SparkSession, root: str, load_date: str = AS_OF) -> DataFrame:
    """Take the accounts as they are now into their history, dated load_date; return all versions.

    Staged accounts hold no credentials, so the history stores none.
    """
    history = account_history(spark, root)
    history.apply(Shop(spark, root).stg_users, dt.date.fromisoformat(load_date))
    return history.versions()


def erase_inactive_customers(spark: SparkSession, root: str, as_of: str = AS_OF, months: int = INACTIVE_MONTHS) -> DataFrame:
    """Erase the personal data of customers without any activity in the last months from the stored accounts.

    The table is replaced whole, and readers see the old or the new version.
    The version that this run loaded the accounts into still holds the erased
    data and is removed. Versions that earlier runs published are not this
    run's to remove; they are named in a warning, for whoever may do so.
    """
    shop, wh, table = Shop(spark, root), Warehouse(spark), f"accounts_{_tag(root)}"
    loaded = wh.write_version(shop.stg_users, ACCOUNTS_NS, table)
    accounts = wh.read_version(loaded)
    activity = customers.last_activity(accounts, shop.raw("website_sessions"), shop.raw("shop_orders"))
    cutoff = F.add_months(F.lit(as_of).cast("date"), -months).cast("timestamp_ntz")
    work_dir(spark)
    judged = activity.withColumn("erased", F.col("last_active_at") < cutoff).checkpoint()
    wh.replace(customers.without_personal_data(accounts, judged.where("erased")), ACCOUNTS_NS, table)
    left = wh.remove_superseded(ACCOUNTS_NS, table)
    if left:
        logging.getLogger(__name__).warning("older versions may still hold erased data: %s", ", ".join(left))
    return wh.read(ACCOUNTS_NS, table).join(judged, "user_id").select(
        "user_id", "created_at", "email", "last_name", "billing_postal_code", "last_active_at", "erased")


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables.

ERASE_INACTIVE_CUSTOMERS_SQL = """
WITH a AS (SELECT user_id, MAX(created_at) AS last_active_at FROM (
             SELECT user_id, created_at FROM shop_users
             UNION ALL SELECT user_id, created_at FROM website_sessions
             UNION ALL SELECT user_id, created_at FROM shop_orders) GROUP BY user_id),
     u AS (SELECT u.*, a.last_active_at, a.last_active_at < TIMESTAMP '2024-03-01' AS erased
           FROM shop_users u JOIN a ON u.user_id = a.user_id)
SELECT user_id, created_at, CASE WHEN NOT erased THEN email END AS email,
       CASE WHEN NOT erased THEN last_name END AS last_name,
       CASE WHEN NOT erased THEN billing_postal_code END AS billing_postal_code, last_active_at, erased
FROM u"""

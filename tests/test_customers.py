"""Dated histories and erasure, on made-up accounts and on the tables."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from hamper.operators.history import DatedHistory
from hamper.plans import customers
from hamper.plans.shop import Shop
from tests.oracle import assert_same_rows, duck

SCHEMA = "user_id long, city string, at timestamp_ntz"
DAYS = [dt.date(2025, m, 1) for m in range(1, 5)]


def accounts(spark, *rows):
    return spark.createDataFrame([(i, city, None) for i, city in rows], SCHEMA)


def versions(history):
    """(user_id, city, month from, month to) of each version, in text order."""
    found = [(r.user_id, r.city, r.valid_from.month, r.valid_to and r.valid_to.month) for r in history.versions().collect()]
    return sorted(found, key=str)


def test_versions_open_and_close(spark, tmp_path):
    history = DatedHistory(spark, str(tmp_path), "user_id")
    history.apply(accounts(spark, (1, "a"), (2, None), (3, "c"), (4, "d")), DAYS[0])
    history.apply(accounts(spark, (1, "a"), (2, None), (3, "C"), (None, "x")), DAYS[1])
    history.apply(accounts(spark, (1, "b"), (2, None), (3, "C"), (4, "d"), (4, "d")), DAYS[2])
    want = [(1, "a", 1, 3), (1, "b", 3, None), (2, None, 1, None), (3, "C", 2, None), (3, "c", 1, 2), (4, "d", 1, 2), (4, "d", 3, None)]
    assert versions(history) == sorted(want, key=str)


def test_latest_load_replaces_itself_and_failed_loads_leave_no_trace(spark, tmp_path):
    history = DatedHistory(spark, str(tmp_path), "user_id")
    with pytest.raises(LookupError):
        history.versions()
    history.apply(accounts(spark, (1, "a")), DAYS[0])
    history.apply(accounts(spark, (1, "b"), (2, "c")), DAYS[1])
    before = versions(history)
    fails = accounts(spark, (1, "z")).withColumn("city", F.raise_error(F.lit("the source went away")).cast("string"))
    for day in (DAYS[1], DAYS[2]):
        with pytest.raises(Exception, match="went away"):
            history.apply(fails, day)
    with pytest.raises(ValueError):
        history.apply(accounts(spark, (1, "a")), DAYS[0])
    history = DatedHistory(spark, str(tmp_path), "user_id")
    history.apply(accounts(spark, (1, "b"), (2, "c")), DAYS[1])
    assert versions(history) == before
    history.apply(accounts(spark, (1, "a")), DAYS[1])
    assert versions(history) == [(1, "a", 1, None)]


def test_only_changes_are_stored(spark, tmp_path):
    history = DatedHistory(spark, str(tmp_path), "user_id")
    rows = [(i, "x") for i in range(50)]
    history.apply(accounts(spark, *rows), DAYS[0])
    history.apply(accounts(spark, *rows[:-1], (49, "y")), DAYS[1])
    assert spark.read.parquet(f"{tmp_path}/changes-*").count() == 51


def test_account_history_holds_no_credentials(spark, sf001):
    got = customers.load_account_history(spark, sf001, "2026-03-01")
    assert not [c for c in got.columns if "password" in c] and got.count() == Shop(spark, sf001).stg_users.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_erasure_matches_sql_and_can_be_repeated(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    for _ in range(2):
        assert_same_rows(customers.erase_inactive_customers(spark, root), duck(root), customers.ERASE_INACTIVE_CUSTOMERS_SQL)

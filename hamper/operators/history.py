"""A dated history of a table that is delivered whole, again and again.

Each load is compared with the rows that are open, and only what changed is
stored: rows that are new or differ, and the keys of those that are gone. A
row's version ends when the next change of its key was loaded. So a load
costs one join and writes as much as has changed, however long the history is.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hamper.sources import storage

RECORD = "_applied-"


class DatedHistory:
    """Versions of the rows of one table, kept under a folder that later applications find again.

    A load counts once its record is written, which is its last step: one
    that fails before leaves the history as it was. Loads must come in order
    of their dates. The latest may be applied again, and then replaces itself.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.key = key

    def _changes(self) -> dict[dt.date, str]:
        """Folder with the changes that each load brought."""
        out = {}
        for name in storage.names(self.spark, self.folder):
            if name.startswith(RECORD):
                _, day, changes = name.split(".")
                out[dt.date.fromisoformat(day)] = f"{self.folder}/{changes}"
        return out

    def latest_load(self) -> dt.date | None:
        return max(self._changes(), default=None)

    def _open(self, paths: list[str], schema: str) -> DataFrame:
        """The last state of each key that is not gone, as (key, row)."""
        if not paths:
            return self.spark.createDataFrame([], schema).select(self.key, "row")
        last = self.spark.read.parquet(*paths).groupBy(self.key).agg(F.max_by(F.struct("row", "gone"), "loaded").alias("last"))
        return last.where("NOT last.gone").select(self.key, "last.row")

    def apply(self, load: DataFrame, day: dt.date) -> None:
        """Take in the table as it was on a day. Rows without a key are passed over.

        Nulls equal each other, and text is compared exactly. Of several rows
        with one key the least counts.
        """
        known = self._changes()
        if any(d > day for d in known):
            raise ValueError(f"a load of {max(known)} is already part of the history, so one of {day} comes too late")
        row = F.struct(*[c for c in load.columns if c != self.key])
        new = load.where(F.col(self.key).isNotNull()).groupBy(self.key).agg(F.min(row).alias("row"))
        old = self._open([p for d, p in known.items() if d < day], new.schema).withColumnRenamed("row", "old")
        both = new.join(old, self.key, "full")
        changed = both.where(~F.col("row").eqNullSafe(F.col("old")))
        path = f"changes-{uuid.uuid4().hex}"
        changed.select(self.key, "row", F.col("row").isNull().alias("gone"), F.lit(day).alias("loaded")).write.parquet(
            f"{self.folder}/{path}")
        number = len([n for n in storage.names(self.spark, self.folder) if n.startswith(RECORD)])
        storage.touch(self.spark, f"{self.folder}/{RECORD}{number:09d}.{day}.{path}")

    def versions(self) -> DataFrame:
        """Every version with all its columns, and the days it was valid from and to; valid_to is null while it is open."""
        paths = list(self._changes().values())
        if not paths:
            raise LookupError(f"no load has been applied to {self.folder}")
        # A key has at most one change for each load.
        after: Column = F.lead("loaded").over(Window.partitionBy(self.key).orderBy("loaded"))
        dated = self.spark.read.parquet(*paths).withColumn("valid_to", after).where("NOT gone")
        return dated.select(self.key, F.col("loaded").alias("valid_from"), "valid_to", "row.*")

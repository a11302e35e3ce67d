"""Deliveries of table files, each under a name of its own.

Spark's file source knows a file by its path and never reads it again. A shop
that replaces `orders.parquet` by a newer one would thus go unnoticed. So
files are told apart by path, time of change and size, and those not seen
before are copied, as Spark tables, into a folder that the stream follows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from hamper.sources import storage


def land(spark: SparkSession, table: str, landing: str) -> str:
    """Copy what has been delivered at `table`, a file or a folder of them, since the last call; return the glob to stream from.

    A delivery counts once the list of its files is written, after the copy.
    One that failed before is copied anew. It may then be streamed twice,
    which the jobs here allow, as repeated rows count once.
    """
    lists = [f"{landing}/seen/{n}" for n in storage.names(spark, f"{landing}/seen")]
    seen = {r.value for r in spark.read.text(lists).collect()} if lists else set()
    found = {hashlib.sha256(repr(f).encode()).hexdigest(): f[0] for f in storage.files(spark, table)}
    new = {tag: path for tag, path in found.items() if tag not in seen}
    if new:
        number = f"{len(lists):09d}"
        spark.read.parquet(*new.values()).write.mode("overwrite").parquet(f"{landing}/files/{number}")
        spark.createDataFrame([(tag,) for tag in new], "value string").coalesce(1).write.text(f"{landing}/seen/{number}")
    return f"{landing}/files/*"

"""Listing and marking folders on whatever file system the cluster uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names in a folder; none if it does not exist."""
    fs, folder = _locate(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, which is there in full or not at all."""
    fs, file = _locate(spark, path)
    fs.create(file, False).close()


def files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, time of change, size) of a file, or of all files below a folder but hidden ones."""
    fs, found = _locate(spark, path)
    listed, out = fs.listFiles(found, True), []
    while listed.hasNext():
        status = listed.next()
        inner = status.getPath().toString().removeprefix(fs.getFileStatus(found).getPath().toString())
        if not any(part.startswith(("_", ".")) for part in inner.split("/")):
            out.append((status.getPath().toString(), status.getModificationTime(), status.getLen()))
    return sorted(out)


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder and all below it. Callers pass only what they made themselves in the same run."""
    fs, folder = _locate(spark, path)
    fs.delete(folder, True)

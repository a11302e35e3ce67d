"""SparkSession settings the library is tuned for."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "hamper") -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time.

    Adaptive query execution coalesces small shuffle partitions, turns joins
    against small sides into broadcast joins only after measuring them, and
    splits skewed join partitions. The web UI stays off. shuffle_partitions is
    for small local runs; without it Spark's own number holds.
    """
    builder = SparkSession.builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = (
        builder
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and tables that only this application reads.

    It lies in the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="hamper-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def state_dir(spark: SparkSession) -> str:
    """Shared folder for published tables and stream state, which later applications find again.

    It is ``spark.checkpoint.dir`` itself, below which Spark gives each
    application a checkpoint folder with a new name.
    """
    own = work_dir(spark)
    return (spark.sparkContext.getConf().get("spark.checkpoint.dir") or own.rpartition("/")[0]).rstrip("/")

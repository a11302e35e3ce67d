"""What one Spark application leaves behind, the next one finds."""

import subprocess
import sys

FIRST = """
wh.replace(spark.range(5), "kept", "Numbers")
wh.write_version(spark.range(9), "kept", "Numbers")
spark.range(3).coalesce(1).write.mode("append").parquet(incoming)
"""

SECOND = """
assert wh.tables("kept") == ["Numbers"] and wh.read("kept", "Numbers").count() == 5
spark.range(3, 5).coalesce(1).write.mode("append").parquet(incoming)
"""

STREAM = """
rows = jobs.ingest_order_lines(spark, incoming, spark.range(1).schema, jobs.StreamPaths(state_dir(spark) + "/stream"))
assert rows.count() == {}, rows.count()
"""

SETUP = """
import sys
from pyspark.sql import SparkSession
from hamper.session import state_dir
from hamper.sources.warehouse import Warehouse
from hamper.streaming import jobs
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config(
    "spark.checkpoint.dir", sys.argv[1] + "/shared").getOrCreate()
incoming = sys.argv[1] + "/incoming"
wh = Warehouse(spark)
"""


def test_tables_and_streams_outlive_an_application(tmp_path):
    for step in (FIRST + STREAM.format(3), SECOND + STREAM.format(5)):
        done = subprocess.run([sys.executable, "-c", SETUP + step, str(tmp_path)], capture_output=True, text=True)
        assert done.returncode == 0, done.stderr[-2000:]
        for file in (tmp_path / "incoming").glob("*.parquet"):
            file.unlink()  # what has been read may go

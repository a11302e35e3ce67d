import pytest

from hamper import cli


def test_every_job_is_listed():
    names = set(cli.jobs())
    assert {"monthly_sales_summary", "quality_report", "stream_daily_revenue",
            "incremental_fact_refresh", "reload_and_summarize"} <= names
    assert len(names) >= 87


def test_run_writes_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "summary")
    assert cli.main(["run", "monthly_sales_summary", sf001, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == cli.jobs()["monthly_sales_summary"](spark, sf001).count()


def test_parameters_reach_the_job(spark, sf001, tmp_path):
    out = str(tmp_path / "top")
    assert cli.main(["run", "top_products", sf001, "--set", "as_of=2024-06-01", "--set", "k=3", "--out", out]) == 0
    written = spark.read.parquet(out).collect()
    assert len(written) == 3
    assert sorted(written) == sorted(cli.jobs()["top_products"](spark, sf001, as_of="2024-06-01", k=3).collect())
    assert sorted(written) != sorted(cli.jobs()["top_products"](spark, sf001, k=3).collect())


def test_unknown_parameter_is_refused(sf001):
    with pytest.raises(SystemExit):
        cli.main(["run", "top_products", sf001, "--set", "colour=red"])

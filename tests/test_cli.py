"""The command line runs a job by name and writes its result."""

from convene.__main__ import _value, jobs, main


def test_every_job_is_listed():
    names = jobs()
    assert "ticket_holders_without_survey" in names and "order_ingest_upsert" in names and len(names) >= 70


def test_parameter_values():
    assert _value("3", 5) == 3 and _value("0.5", 0.1) == 0.5 and _value("1,3", (1, 3)) == [1, 3] and _value("abc", None) == "abc"
    assert _value("415e092127", "c41f0a9e27") == "415e092127"
    assert _value("Trust, Safety Night", "x") == "Trust, Safety Night"


def test_run_writes_parquet(spark, sf0001, scratch):
    assert main(["event_company_count", sf0001, "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0

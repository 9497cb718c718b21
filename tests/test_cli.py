"""The command-line runner lists the queries and writes a result."""

from meterflow import __main__ as cli


def test_cli_writes_result(spark, sf0001, scratch):
    cli.main(["position_counts", sf0001, "--out", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() > 0

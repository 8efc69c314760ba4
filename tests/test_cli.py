"""The command line runs a job by name and writes or prints its result."""

import os
import tempfile

from inflow.__main__ import main


def test_run_and_write(spark, small, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="inflow-test-"), "counts")
    assert main(["lake_daily_counts", small, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == spark.read.parquet(os.path.join(small, "lake_orders.parquet")).select("date").distinct().count()
    assert main(["list"]) == 0
    assert "lake_daily_counts" in capsys.readouterr().out

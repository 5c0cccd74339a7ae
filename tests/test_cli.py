"""The command-line runner lists every job and writes a job's result."""

import os

from ledgerlens.__main__ import main
from ledgerlens.operators import commerce
from ledgerlens.plans.catalog import JOBS
from ledgerlens.sources.tables import read_table


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_run_writes_the_result(spark, sf001, workdir):
    out = os.path.join(workdir, "top")
    assert main(["run", "top_countries", sf001, "--write", out]) == 0
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    want = sorted(map(tuple, commerce.top_countries(read_table(spark, sf001, "shop_users")).collect()))
    assert got == want


def test_run_prints_to_the_console(spark, sf001, capsys):
    assert main(["run", "weekly_aov_growth", sf001, "--show", "3"]) == 0
    assert "week_num" in capsys.readouterr().out

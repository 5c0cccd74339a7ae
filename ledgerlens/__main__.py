"""Command-line runner.

    python -m ledgerlens list
    python -m ledgerlens run JOB EXPORT_FOLDER [--show N] [--write PATH [--format parquet|csv]]
                             [--master local[8]]

``run`` computes one job over an export folder.  Without ``--write`` the
result is printed to the console (``--show`` rows, untruncated); with it,
the result is written to PATH.  Under spark-submit the session comes from
the submitting configuration; ``--master local[N]`` runs a local trial.
Jobs that keep tables or stream state use ``spark.checkpoint.dir``, which on
a cluster must name a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerlens.plans.catalog import JOBS


def _session(master: str | None) -> SparkSession:
    """The submitting configuration's session, or a local one with the web
    UI off when ``--master local[...]`` is given for a trial run."""
    if master and master.startswith("local"):
        from ledgerlens.session import local_session
        cores = master[len("local["):-1] if master.startswith("local[") else "1"
        return local_session(cores=8 if cores == "*" else int(cores))
    b = SparkSession.builder.appName("ledgerlens")
    if master:
        b = b.master(master)
    return b.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="python -m ledgerlens")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    r = sub.add_parser("run", help="run one job over an export folder")
    r.add_argument("job", choices=sorted(JOBS))
    r.add_argument("folder", help="folder holding the exported Parquet tables")
    r.add_argument("--show", type=int, default=50, help="rows to print (default 50)")
    r.add_argument("--write", help="write the result here instead of printing it")
    r.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    r.add_argument("--master", help="Spark master, e.g. local[8] for a trial run")
    a = p.parse_args(argv)
    if a.cmd == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = _session(a.master)
    df = JOBS[a.job](spark, a.folder)
    if a.write:
        w = df.write.mode("overwrite")
        if a.format == "csv":
            w.option("header", "true").csv(a.write)
        else:
            w.parquet(a.write)
    else:
        df.show(a.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

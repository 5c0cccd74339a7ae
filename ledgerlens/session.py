"""Session helpers: where jobs may write, and a local session for trials."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


#: Version of the layout of stored tables and stream state; a new layout
#: gets a new folder instead of reading state written by an older one.
STORE_LAYOUT = "layout-2"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  On a local master without one, a
    fresh folder is created and set as the checkpoint folder, as tests do;
    a cluster session must name its own shared folder."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir() or d
    return d.rstrip("/")


def input_key(path: str) -> str:
    """A short stable name for an input location, so outputs computed from
    different inputs never share a folder."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under :func:`shared_dir` for one job's outputs."""
    return "/".join([shared_dir(spark), "ledgerlens", STORE_LAYOUT, *parts])


def job_dir(spark: SparkSession, job: str, input_folder: str, *parts: str) -> str:
    """The output folder of ``job`` run over ``input_folder``: one per job
    and input, so runs over different exports never overwrite each other's
    tables, and a rerun over the same export replaces its own."""
    return output_dir(spark, job, input_key(input_folder), *parts)


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """Like :func:`output_dir` but unique per call."""
    return output_dir(spark, *parts, uuid.uuid4().hex)


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution and the UI off."""
    b = (SparkSession.builder.master(f"local[{cores}]")
         .appName("ledgerlens")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.driver.memory", os.environ.get("LEDGERLENS_DRIVER_MEMORY", "8g")))
    return b.getOrCreate()

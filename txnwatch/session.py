"""Session settings and the shared folder jobs write their tables to.

Jobs that write (warehouse, sinks, reports, stream checkpoints) put their
output under the cluster's checkpoint folder, ``spark.checkpoint.dir``, so
that every executor sees it and a lost executor loses nothing. Only a local
session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def pin_utc(spark: SparkSession) -> None:
    """All instants are UTC; render and parse them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the folder set on the context). A local
    session without one gets a new temporary folder; a cluster session without
    one is an error, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="txnwatch-")
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark).rstrip('/')}/txnwatch-runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"

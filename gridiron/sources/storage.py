"""Where jobs keep the tables they write.

Jobs write under one shared folder that every executor can reach: the folder
named by `spark.gridiron.warehouse`, else a subfolder of the cluster's
`spark.checkpoint.dir`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.gridiron.warehouse"


def warehouse_root(spark: SparkSession) -> str:
    """The shared folder this package writes its tables under."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoints = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoints:
        return checkpoints.rstrip("/") + "/gridiron"
    raise RuntimeError(
        f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a folder every executor can reach"
    )


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for the tables of one run of a job, so that no run meets another's rows."""
    return f"{warehouse_root(spark)}/{job}/{uuid.uuid4().hex}"

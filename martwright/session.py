"""Session helpers: the settings the warehouse jobs expect, and where they may write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for these jobs at any scale: adaptive execution re-plans
# joins and shuffle sizes at runtime and splits skewed join partitions; UTC keeps
# date arithmetic independent of the machine.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = "local[*]", app_name: str = "martwright", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``.
    With ``master=None`` the master comes from the launcher (``spark-submit``)."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder this session may write intermediate tables to.

    It is ``spark.checkpoint.dir`` as configured for the cluster. Only a local
    session without that setting gets a fresh private folder; a cluster session
    without it is refused, because a machine-local folder is not visible to
    other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running warehouse jobs")
    folder = tempfile.mkdtemp(prefix="martwright-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of ``purpose``."""
    return f"{checkpoint_root(spark)}/martwright/{purpose}/{uuid.uuid4().hex}"

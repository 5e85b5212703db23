"""Session helpers: the settings every sluice job relies on.

Jobs need two things from the session:

* the session time zone set to UTC, so that naive timestamps and rendered
  timestamp text mean UTC everywhere;
* a shared, fault-tolerant folder for checkpoints and job outputs, taken from
  ``spark.checkpoint.dir``.  On a cluster that folder must be configured by
  the operator; only a local session gets a private temporary folder when
  the setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "sluice",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way sluice jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Put an existing session into the state sluice jobs assume."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    checkpoint_root(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the folder already registered with the SparkContext, else the
    ``spark.checkpoint.dir`` setting.  A local session without either gets a
    fresh temporary folder; a cluster session without one is an error,
    because a machine-local folder would not survive an executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; sluice needs a shared folder "
                "for checkpoints and job outputs on a cluster")
        configured = tempfile.mkdtemp(prefix="sluice-checkpoints-")
    sc.setCheckpointDir(configured)
    registered = sc.getCheckpointDir() or configured
    return registered.rstrip("/")


def run_folder(spark: SparkSession, job_name: str) -> str:
    """A fresh output folder for one run of ``job_name`` under the shared root."""
    return f"{checkpoint_root(spark)}/sluice-runs/{job_name}-{uuid.uuid4().hex[:12]}"

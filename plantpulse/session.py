"""Session settings and the shared work folder.

Jobs that store tables or cut lineage write under the folder the cluster names
in ``spark.checkpoint.dir`` (shared storage on a cluster).  Only when that is
unset, as in a local run, is a fresh local folder taken and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "plantpulse", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with the settings the operators assume (UTC, AQE on)."""
    b = SparkSession.builder.master(master).appName(app)
    for k, v in {**DEFAULTS, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The folder named in ``spark.checkpoint.dir`` wins.  A local-mode session
    with no folder set gets a fresh local one; any other session must name
    shared storage, because a machine-local folder does not survive the loss of
    the executor that wrote it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        if not current:
            sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running plantpulse jobs on a cluster")
    local = tempfile.mkdtemp(prefix="plantpulse-ckpt-")
    sc.setCheckpointDir(local)
    return local


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/plantpulse/{purpose}-{uuid.uuid4().hex[:12]}"

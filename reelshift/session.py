"""Spark session defaults and the shared working folder.

Jobs that write tables, checkpoints or streaming progress place them under the folder
the cluster names in ``spark.checkpoint.dir``. That folder must be shared by all
executors (HDFS, S3, a network mount). Only a local-mode session may fall back to a
private temporary folder, because there every task runs on the same machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(
    app_name: str = "reelshift", cores: str = "*", shuffle_partitions: int = 8, memory: str = "8g"
) -> SparkSession:
    """A local-mode session with the settings the package is tuned for.

    On a cluster, build the session with the cluster's own launcher instead and keep
    AQE on: it coalesces small shuffle partitions, splits skewed ones and turns a
    sort-merge join into a broadcast join when a side proves small at run time. In local
    mode the driver JVM runs every task, so ``memory`` sizes the whole engine.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir`` or the context's checkpoint dir.

    When neither is set, a local-mode session gets a fresh temporary folder (and it is
    made the checkpoint dir); any other session raises, since a machine-local folder
    is not visible to the executors of a cluster.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="reelshift-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/reelshift/{purpose}-{uuid.uuid4().hex}"

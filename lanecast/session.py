"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "lanecast.output.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "lanecast") -> SparkSession:
    """A local session tuned for small tables: few shuffle partitions, AQE on, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the running context or `spark.checkpoint.dir`. Only a local
    session without one gets a fresh folder of its own; a cluster must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="lanecast-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_root(spark: SparkSession) -> str:
    """The shared folder for what jobs write: `lanecast.output.dir`, else one in the checkpoint folder."""
    checkpoints = checkpoint_dir(spark)
    return (spark.conf.get(OUTPUT_DIR_CONF, None) or f"{checkpoints}/lanecast-output").rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` under the work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"

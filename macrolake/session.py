"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared by all
executors (HDFS, object store, NFS), so written tables survive the loss of an
executor. Only a local session without that setting gets a fresh temporary
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "macrolake") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a temporary one only for local sessions."""
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for its tables"
        )
    folder = tempfile.mkdtemp(prefix="macrolake-checkpoints-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, job: str) -> str:
    """The path of a fresh folder, which its first writer creates, under the shared checkpoint folder for one run of a job."""
    return f"{ensure_checkpoint_dir(spark)}/macrolake/{job}/{uuid.uuid4().hex}"

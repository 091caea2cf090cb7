"""Session helpers: where jobs keep their intermediate and stored tables.

Jobs that write tables (feature tables, id maps, model artefacts, streaming
checkpoints) put them in a shared folder that every executor can reach. That
folder is the one the cluster names in ``spark.checkpoint.dir``. It is read
from the session and never replaced. Only a local-mode session without one
(a laptop or a test) gets a fresh private folder, because a machine-local
folder is meaningless on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WORK_DIR_CONF = "spark.gemrec.workDir"


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    On a local-mode session where none is configured, a private folder is
    created and registered, so ALS and ``DataFrame.checkpoint`` work in tests.
    On a cluster a missing setting is an error.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if configured:
        _ensure_context_checkpoint(spark, configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="gemrec-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    _ensure_context_checkpoint(spark, folder)
    return folder


def _ensure_context_checkpoint(spark: SparkSession, folder: str) -> None:
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)


def work_dir(spark: SparkSession) -> str:
    """Folder for stored job outputs: ``spark.gemrec.workDir`` or a subfolder of the checkpoint dir."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        checkpoint_dir(spark)
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/gemrec"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder below the work dir for one run of ``job``."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def local_session(app_name: str = "gemrec", cores: int | str = "*", partitions: int = 8) -> SparkSession:
    """A local session configured the way the package expects (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )

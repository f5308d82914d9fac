"""Spark session setup. The library works with any session that has a shared checkpoint folder."""

import atexit
import tempfile
import threading
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SETUP_LOCK = threading.Lock()


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("personmonth")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_CONFIG, **(config or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every machine can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. It then gets a temporary folder, which
    is removed when the program ends.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not sc.getCheckpointDir():
            checkpoint_dir = checkpoint_dir or _get_local_temp_folder(sc.master)
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _get_local_temp_folder(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="personmonth-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name

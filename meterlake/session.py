"""Spark session configuration and the shared scratch directory for intermediate job data."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Cluster and caller settings take precedence over these defaults.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Reference counts: one entry per setting held by each active ``session_settings`` context.
_active_setting_refs: list[tuple[SparkSession, str]] = []
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, defer to ``spark-submit``."""
    builder = SparkSession.builder.appName("meterlake").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_where_unset(spark, _SQL_DEFAULTS)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="meterlake-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. Paths are grouped by application so they can expire together."""
    return f"{get_shared_folder(spark)}/meterlake-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings that are not already set on the session.

    Concurrent steps share the session, so a setting is unset only when the last context using it exits.
    """
    with _settings_lock:
        applied_keys = _set_where_unset(spark, settings)
        acquired_keys = [
            key
            for key in settings
            if key in applied_keys or (spark, key) in _active_setting_refs
        ]
        _active_setting_refs.extend((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _settings_lock:
            for key in acquired_keys:
                _active_setting_refs.remove((spark, key))
                if (spark, key) not in _active_setting_refs:
                    spark.conf.unset(key)


def _set_where_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys

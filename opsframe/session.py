"""Spark session setup for the CLI and tests, and temporary config defaults that work in any session."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Logs and JSON compress well and are costly to parse, so even a small shuffle partition is worth a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streaming queries reuse the same few hundred generated classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let Spark clean up checkpoints from completed steps while a stream is still running.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class _SettingRefCounts(dict):
    """Reference counts of the threads using each temporary default, keyed by session and setting."""

    def __init__(self):
        super().__init__()
        self.lock = threading.Lock()

    def __reduce__(self):
        """Pickle as an empty instance.

        The library is serialized to tasks by value, but locks cannot be pickled. The counts only apply to this process.
        """
        return type(self), ()


_setting_ref_counts = _SettingRefCounts()


def build_session(
    app_name: str = "opsframe",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings; `settings` adds to them or overrides them.

    Results do not depend on these settings, so the jobs also run in a user-provided session.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def by_default(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a config value unless the session already sets it. The last thread to exit unsets it."""
    key = spark._jsparkSession.sessionUUID(), name
    with _setting_ref_counts.lock:
        if (
            is_managed := key in _setting_ref_counts
            or spark.conf.get(name, None) is None
        ):
            spark.conf.set(name, value)
            _setting_ref_counts[key] = _setting_ref_counts.get(key, 0) + 1
    try:
        yield
    finally:
        with _setting_ref_counts.lock:
            if is_managed and (remaining_refs := _setting_ref_counts.pop(key) - 1):
                _setting_ref_counts[key] = remaining_refs
            elif is_managed:
                spark.conf.unset(name)

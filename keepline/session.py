"""SparkSession helpers and default settings tuned for the jobs."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
_MAX_COMPILED_BYTES = 8000

_lock = threading.Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_previous_limits: dict[SparkSession, str] = {}


def build_session(
    app_name: str = "keepline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session. Master, memory and ``spark.checkpoint.dir`` are left to the cluster."""
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def child_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the parent's SQL configuration plus ``settings``. Temporary views are not inherited."""
    child = spark.newSession()
    inherited_settings = {
        key: value
        for key, value in spark.conf.getAll.items()
        if child.conf.isModifiable(key)
    }
    for key, value in {**inherited_settings, **settings}.items():
        child.conf.set(key, value)
    return child


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Limit codegen method size so the JVM can JIT-compile queries over many columns. Results are unaffected.

    With concurrent use, the last thread to exit restores the session's original setting.
    """
    with _lock:
        _previous_limits.setdefault(spark, spark.conf.get(_METHOD_LIMIT_SETTING))
        _active_context_counts[spark] += 1
        spark.conf.set(_METHOD_LIMIT_SETTING, _MAX_COMPILED_BYTES)
    try:
        yield
    finally:
        with _lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                spark.conf.set(_METHOD_LIMIT_SETTING, _previous_limits.pop(spark))

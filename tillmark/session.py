"""SparkSession setup with configuration tuned for these jobs. The library also works with any other session."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_STARTUP_CONFS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A build or report runs hundreds of stages; the default cache size of 100 would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply only if neither the cluster nor the caller has set a value.
_RUNTIME_CONFS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}

_OVERRIDDEN_CONFS: dict[tuple[SparkSession, str], list[str]] = {}
_CONF_OVERRIDE_LOCK = Lock()


def start_session(
    master: str | None = None, extra_confs: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("tillmark").config(
        map={**_STARTUP_CONFS, **(extra_confs or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in _RUNTIME_CONFS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Return a size config value, such as `64m`, in bytes."""
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value. If threads overlap, the last to exit restores the original."""
    with _CONF_OVERRIDE_LOCK:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
        _OVERRIDDEN_CONFS.setdefault((spark, name), []).append(previous_value)
    try:
        yield
    finally:
        with _CONF_OVERRIDE_LOCK:
            spark.conf.set(name, _OVERRIDDEN_CONFS[spark, name].pop())
            if not _OVERRIDDEN_CONFS[spark, name]:
                del _OVERRIDDEN_CONFS[spark, name]

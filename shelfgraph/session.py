"""SparkSession setup with defaults tuned for these jobs; any other session also works."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.app.name": "shelfgraph",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A rating takes about eight bytes on disk, so Spark's default minimum splits would hold too many rows.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The jobs repeat the same stages, so avoid evicting their generated code from the cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession; ``settings`` override the library defaults."""
    conf = SparkConf().setAll(list((_DEFAULT_SPARK_CONF | (settings or {})).items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override the session config with ``settings`` for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key in settings if original_conf[key] != settings[key]]
    try:
        for key in changed_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in changed_keys:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which shuffle files are deleted when each query ends, not at garbage collection."""
    return overriding(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )

"""Session configuration. The library works with any session and never overrides user settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

HOT_KEY_SETTING = "spark.tallyflow.hotKeyRows"


def get_spark_session(app_name: str = "tallyflow") -> SparkSession:
    """Return the session configured by `spark-submit`, or a local one, with the UI disabled."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    for key, value in _filter_unset_settings(spark, local_defaults(spark)).items():
        spark.conf.set(key, value)
    return spark


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_SETTING, "100000"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return local mode defaults: one shuffle partition per core instead of Spark's 200."""
    if not is_local(spark):
        return {}
    return {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for any settings the user has not configured."""
    unset_defaults = _filter_unset_settings(spark, defaults)
    for key, value in unset_defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in unset_defaults:
            spark.conf.unset(key)


def _filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }

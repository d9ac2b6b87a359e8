"""Helpers for temporarily overriding Spark session configuration in tests."""

from contextlib import contextmanager

from pyspark.sql import functions as F

# Disable automatic broadcast joins and AQE, so joins shuffle and partitions are neither coalesced nor split.
PLAIN_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_max_rows_per_task(df):
    """Return the maximum number of rows produced by any task in the DataFrame's final stage."""
    return (
        df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .task.value_counts()
        .max()
    )

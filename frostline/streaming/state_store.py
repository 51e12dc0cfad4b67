"""Settings for stateful streaming queries that use Spark's built-in state store."""

from pyspark.sql import SparkSession

# Store state on disk instead of the heap, and checkpoint only each micro-batch's changes.
ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_state_store_settings(
    spark: SparkSession, has_timers: bool
) -> dict[str, object]:
    """Return session settings with defaults applied. Timers require RocksDB and no-data batches."""
    defaults = dict(ROCKSDB_SETTINGS)
    # Spark cannot repartition state, so use one partition per core on a fixed-size cluster.
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") != "true":
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    settings = {name: spark.conf.get(name, value) for name, value in defaults.items()}
    required = ROCKSDB_SETTINGS if has_timers else {}
    return (
        settings
        | required
        | {"spark.sql.streaming.noDataMicroBatches.enabled": has_timers}
    )

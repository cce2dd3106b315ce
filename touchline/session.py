"""Spark session setup and the configuration values the library reads."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

MAX_GROUP_ROWS_CONF = "spark.touchline.maxGroupRows"
MAX_BROADCAST_ROWS_CONF = "spark.touchline.maxBroadcastRows"
MAX_BROADCAST_BYTES_CONF = "spark.touchline.maxBroadcastBytes"
MAX_LISTED_FOLDERS_CONF = "spark.touchline.maxListedFolders"
CLEAN_CHECKPOINTS_CONF = "spark.cleaner.referenceTracking.cleanCheckpoints"

_DEFAULT_LIMITS = {
    MAX_GROUP_ROWS_CONF: 500_000,
    MAX_BROADCAST_ROWS_CONF: 1_000_000,
    MAX_BROADCAST_BYTES_CONF: 64 * 2**20,
    MAX_LISTED_FOLDERS_CONF: 100,
}

_RUNTIME_DEFAULTS = {
    # JSON objects may contain duplicate keys; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Bodies can reach 1 MB, so Spark's default of 4096 rows per batch would overflow a column buffer.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Late updates are never dropped, so streaming state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    CLEAN_CHECKPOINTS_CONF: "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches repeat many plans. A shared class loader and a larger codegen cache
    # let their generated code be compiled only once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session for the library's jobs. `master` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("touchline")
    if master:
        builder = builder.master(master)
    return apply_runtime_defaults(
        builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults the jobs rely on, without overriding the caller's settings."""
    defaults = dict(_RUNTIME_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(get_parallelism(spark))
        defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(
            get_parallelism(spark)
        )
        # Fixture data compresses so well that Spark's default minimum would leave most cores idle.
        defaults["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "256k"
    else:
        # Start high: AQE coalesces excess shuffle partitions but won't add more if there are too few.
        defaults["spark.sql.shuffle.partitions"] = str(
            max(200, 4 * get_parallelism(spark))
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task. Larger groups are split."""
    return _get_limit(spark, MAX_GROUP_ROWS_CONF)


def get_max_listed_folders(spark: SparkSession) -> int:
    """Return the number of leagues or seasons above which file listing is distributed."""
    return _get_limit(spark, MAX_LISTED_FOLDERS_CONF)


def fits_broadcast(spark: SparkSession, row_count: int, size_bytes: int) -> bool:
    """Return whether a table's measured row count and size are within the broadcast limits."""
    return row_count <= _get_limit(
        spark, MAX_BROADCAST_ROWS_CONF
    ) and size_bytes <= _get_limit(spark, MAX_BROADCAST_BYTES_CONF)


def _get_limit(spark: SparkSession, conf_key: str) -> int:
    return int(spark.conf.get(conf_key, str(_DEFAULT_LIMITS[conf_key])))

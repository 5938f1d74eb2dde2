"""SparkSession factories for the CLI and local mode."""

from pyspark.sql import SparkSession

_STATE_STORE = "spark.sql.streaming.stateStore"
_OFF_HEAP_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}

# These settings never affect results. They split skewed join partitions, avoid underestimating the
# size of highly compressed tables, and keep streaming state off-heap.
RECOMMENDED_SETTINGS = _OFF_HEAP_STATE_SETTINGS | {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.fileCompressionFactor": "4",
}


def enable_rocksdb_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store for new streaming queries, unless configured otherwise."""
    for key, value in _OFF_HEAP_STATE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_submit_session(web_ui: bool = False) -> SparkSession:
    """Get or create the CLI session. Submit-time settings override the recommended ones."""
    if spark := SparkSession.getActiveSession():
        return spark
    spark = (
        SparkSession.builder.appName("cotally")
        .config("spark.ui.enabled", web_ui)
        .getOrCreate()
    )
    sc = spark.sparkContext
    settings = dict(RECOMMENDED_SETTINGS)
    if sc.master.startswith("local["):
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    for key, value in settings.items():
        if not sc.getConf().contains(key):
            spark.conf.set(key, value)
    return spark


def get_local_session(
    cores: int | str = "*", partitions: int = 8, memory: str = "8g"
) -> SparkSession:
    """Get or create a local session with recommended settings, minimal logging and no web UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("cotally")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark

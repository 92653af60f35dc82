"""SparkSession configuration. Jobs run in any session; ``build_session`` applies the recommended defaults."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
_MAX_JIT_METHOD_BYTES = 8000

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``conf`` overrides ``DEFAULT_SPARK_CONF``."""
    builder = SparkSession.builder.appName("stayrisk").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    configure_codegen_method_limit(spark)
    return spark


def configure_codegen_method_limit(spark: SparkSession) -> None:
    """Cap the whole-stage codegen method size at the JVM's JIT compilation limit, unless already configured.

    Stages over the fifty stay columns exceed that limit and run four to ten times slower when interpreted.
    """
    if spark.conf.get(_HUGE_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(_HUGE_METHOD_LIMIT_KEY, _MAX_JIT_METHOD_BYTES)


def configure_rocksdb_state_store(spark: SparkSession) -> None:
    """Use RocksDB instead of the on-heap state store for new streaming queries, unless already configured."""
    for key, value in _ROCKSDB_STATE_STORE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)

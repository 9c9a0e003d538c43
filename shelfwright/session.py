"""Build a Spark session tuned for the catalog jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide key skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording a Python call site for every column takes longer than planning most of these queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One import compiles several hundred classes, and the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    local_cores: int | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is set and otherwise on the ``spark-submit`` master."""
    conf = dict(SETTINGS)
    if local_cores:
        conf["spark.master"] = f"local[{local_cores}]"
        conf["spark.sql.shuffle.partitions"] = str(local_cores)
        # Opening a local file is cheap, so even a table of a few megabytes benefits from several tasks.
        conf["spark.sql.files.openCostInBytes"] = "1m"
        # Every sort and broadcast allocates at least one memory page, which defaults to 64 MB on a large heap.
        conf["spark.buffer.pageSize"] = "2m"
        # With artifact isolation, compiling generated code makes a remote call for every class lookup.
        conf["spark.sql.artifact.isolation.enabled"] = "false"
    else:
        conf["spark.sql.streaming.stateStore.providerClass"] = _ROCKSDB_STATE_STORE
    conf.update(overrides or {})
    return SparkSession.builder.appName("shelfwright").config(map=conf).getOrCreate()

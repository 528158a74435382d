"""Run streaming queries incrementally with the ``availableNow`` trigger."""

import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskfold.sources.outputs import OutputFolder

# Use RocksDB for queries that never evict keys, because their state can outgrow the JVM heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = threading.Lock()


def run_available_now(
    writer: DataStreamWriter, output: OutputFolder, conf: dict[str, str] | None = None
) -> None:
    """Process all currently available input, then stop.

    The checkpoint is stored in the output folder, so a later call with the same folder resumes from it.
    ``conf`` applies only to this query and does not override values already set on the session.
    """
    writer = writer.option("checkpointLocation", f"{output.path}/progress").trigger(
        availableNow=True
    )
    query = _start_query(writer, output.spark, conf or {})
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _start_query(
    writer: DataStreamWriter, spark: SparkSession, conf: dict[str, str]
) -> StreamingQuery:
    """Start the query with ``conf`` as temporary defaults; a query copies the session config when it starts."""
    with _QUERY_START_LOCK:
        unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, conf[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)

"""SparkSession setup and concurrent execution of independent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

SPARK_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, these timestamps carry statistics, so expiry filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The row counts of a write arrive as a listener event, which a full queue would drop.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Streaming state retains every key seen, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs exceed the default codegen cache of 100 classes, so streams would recompile in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site costs a millisecond per expression, and the text rules have hundreds.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `SPARK_OPTIONS` as defaults, overridden by `options` and spark-submit.

    The defaults only tune the jobs: results are the same in any session.
    """
    overrides = list((options or {}).items())
    # The spark-submit configuration is only readable once the JVM gateway is initialized.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for option, value in SPARK_OPTIONS.items():
        conf.setIfMissing(option, value)
    builder = SparkSession.builder.config(conf=conf).appName("postings-mart")
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently[T](
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent actions concurrently, so a small one does not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}

"""Spark session setup, shared scratch storage and job execution helpers."""

import math
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SEED = 42
MAX_CONCURRENT_JOBS = 8
MIN_TASK_ROWS, MAX_TASK_ROWS = 4_000, 500_000

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Materialises a DataFrame in the shared directory and returns a DataFrame that reads it back.
Store = Callable[[DataFrame], DataFrame]


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also work with any other session."""
    builder = SparkSession.builder.appName("riskfold").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Without that setting it is a folder in the warehouse, unless that is on one machine and the executors are not.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            checkpoint_dir = (
                f"{spark.conf.get('spark.sql.warehouse.dir')}/riskfold_scratch"
            )
            if checkpoint_dir.startswith("file:") and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach"
                )
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, name: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, truncating the lineage. The result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in executor memory or on disk, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def overridden(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Override a session setting, restoring it when the last context that overrides it, in any thread, exits."""
    # Store the state on the session: this module is shipped to executors, and locks cannot be pickled.
    lock, overrides = vars(spark).setdefault(
        "_riskfold_overrides", (threading.Lock(), {})
    )
    with lock:
        ref_count, original_value = overrides.get(setting, (0, spark.conf.get(setting)))
        spark.conf.set(setting, value)
        overrides[setting] = ref_count + 1, original_value
    try:
        yield
    finally:
        with lock:
            ref_count, original_value = overrides.pop(setting)
            if ref_count > 1:
                overrides[setting] = ref_count - 1, original_value
            else:
                spark.conf.set(setting, original_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Clean up shuffle files as each query in the context finishes, instead of waiting for garbage collection."""
    return overridden(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's default parallelism and its shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def choose_task_count(
    spark: SparkSession, n_rows: int, max_task_rows: int | None = None
) -> int:
    """Choose a task count for ``n_rows`` rows: one per core, unless tasks would be too small or too large.

    Counts above one per core are rounded up to a multiple of the core count to avoid idle cores in the last wave.
    """
    cores = spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(n_rows / (max_task_rows or MAX_TASK_ROWS) / cores)
    return (
        cores * tasks_per_core
        if tasks_per_core > 1
        else max(min(n_rows // MIN_TASK_ROWS, cores), 1)
    )


def ensure_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by a unique ``key`` only if it has too few partitions to keep the cores busy.

    Spark sizes scan partitions by bytes, which is too coarse when per-row processing is expensive.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, key)
        if 2 * rows.rdd.getNumPartitions() <= cores
        else rows
    )


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``rows`` to the driver, raising ``ValueError`` instead of truncating if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"More than {limit} {description}")
    return collected


def materialise_locally(rows: DataFrame, limit: int, description: str) -> DataFrame:
    """Materialise a small DataFrame on the driver for reuse, raising if it has more than ``limit`` rows."""
    return create_local_frame(
        rows.sparkSession, collect_at_most(rows, limit, description), rows.schema
    ).coalesce(1)


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted parameters, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

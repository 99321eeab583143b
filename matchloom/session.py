"""Spark session setup and helpers for persisting intermediate results that tolerate executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from matchloom.sources.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These settings only affect performance and cleanup; results do not depend on them.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of small cached results, reducing the number of output files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let streaming queries and their micro-batches share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Parquet options for data that is read back immediately: small row groups let a few files be split across all cores.
SMALL_ROW_GROUPS = {"parquet.block.size": str(4 << 20)}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scratch_removals: ContextVar[ExitStack | None] = ContextVar(
    "scratch_removals", default=None
)


def build_session(
    app_name: str = "matchloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="matchloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/matchloom/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a reliable checkpoint to avoid recomputation in plans that read them more than once."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write `rows` to the shared directory as Parquet and read them back.

    Loops use this instead of a checkpoint: files give the optimizer accurate size statistics, whereas a checkpoint
    inherits an estimate that each join multiplies. Write parallelism is capped at the larger of the input split count
    and the core count. The directory is deleted when the enclosing `scratch` block exits, or else on application exit.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.coalesce(_input_splits(rows)).write.partitionBy(*partition_by).parquet(path)
    if cleanup_stack := _scratch_removals.get():
        cleanup_stack.callback(FileSystem(spark, path).remove, path)
    else:
        FileSystem(spark, path).remove_at_exit(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def unsorted_writes(spark: SparkSession, folders: int) -> AbstractContextManager[None]:
    """Temporarily let each task write to `folders` partition directories concurrently, avoiding a sort and spill."""
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(folders + 1))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Reclaim disk space within a block by deleting shuffle files after each action and staged tables on exit."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(
            _scratch_removals.reset, _scratch_removals.set(cleanup_stack)
        )
        cleanup_stack.enter_context(setting(spark, _SHUFFLE_CLEANUP, "true"))
        yield


def staged_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to run in a `scratch` block, retaining only its result as a staged table."""

    @wraps(operator)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        df = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        )
        outer_context = copy_context()
        with scratch(df.sparkSession):
            return outer_context.run(stage, operator(*args, **kwargs))

    return wrapper


def _input_splits(rows: DataFrame) -> int:
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(index).computeStats().sizeInBytes()))
        for index in range(leaves.size())
    )
    # Splits are rarely full, so there can be up to twice as many as the input size suggests.
    num_splits = -(
        -2
        * input_bytes
        // spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return min(max(num_splits, spark.sparkContext.defaultParallelism), 2**31 - 1)


@contextmanager
def cached(rows: DataFrame, on_disk: bool = False) -> Iterator[DataFrame]:
    """Cache `rows` for a block that writes multiple outputs from them. Lost partitions are recomputed.

    Use `on_disk` for full documents: Spark caches them uncompressed, in arrays that can take twice their size on heap.
    """
    rows.persist(
        StorageLevel.DISK_ONLY if on_disk else StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def staged(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Stage `rows` as temporary Parquet files for the duration of a block, so that readers can prune columns."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "staged")
    try:
        rows.write.options(**SMALL_ROW_GROUPS).partitionBy(*partition_by).parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        FileSystem(spark, path).remove(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        for future in futures:
            future.result()

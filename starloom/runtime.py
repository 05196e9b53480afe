"""Spark runtime utilities: shared scratch storage, lineage truncation and concurrency."""

from __future__ import annotations

import gc
import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.sources.files import HadoopFileSystem

T = TypeVar("T")
R = TypeVar("R")

MAX_CONCURRENT_JOBS = 5
MAX_BROADCAST_ROWS = 200_000
GC_FREEZE_THRESHOLD = 10_000
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_scope: ContextVar[list[ScratchTable] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if provided, otherwise a unique path for ``job_name`` in the shared folder."""
    return (
        output
        or f"{get_shared_folder(spark)}/starloom-outputs/{job_name}-{uuid.uuid4().hex}"
    )


class ScratchTable:
    """Checkpoints the latest state of an iterative job as a Parquet table in the shared folder.

    A written table truncates the lineage, survives executor loss and gives the optimizer accurate
    size statistics. Each write deletes the previous one; the last is deleted on application exit.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._path: str | None = None
        if (scope := _scratch_scope.get()) is not None:
            scope.append(self)

    def write(
        self, df: DataFrame, read_session: SparkSession | None = None
    ) -> DataFrame:
        """Write ``df`` and read it back, using ``read_session`` if provided."""
        path = f"{get_shared_folder(self._spark)}/starloom-scratch/{uuid.uuid4().hex}"
        df.write.option("parquet.enable.dictionary", False).parquet(path)
        HadoopFileSystem(self._spark, path).remove_on_exit(path)
        self.clear()
        self._path = path
        return (read_session or self._spark).read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        if self._path:
            HadoopFileSystem(self._spark, self._path).remove(self._path)
            self._path = None


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in this block on exit. Long-running jobs need this to free disk."""
    tables: list[ScratchTable] = []
    token = _scratch_scope.set(tables)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for table in tables:
            table.clear()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table so that downstream steps can reuse it without recomputation."""
    return ScratchTable(df.sparkSession).write(df)


def keeps_only_result(steps: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and delete its intermediate files.

    Shuffle files are deleted after each step, and scratch tables once the result is written. Shuffle
    cleanup is a session-level setting, so concurrent queries from other threads in the same session
    also lose their shuffle files on completion and must recompute them if rerun.
    """

    @wraps(steps)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        result_table = ScratchTable(spark)
        previous_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
        try:
            with scratch_scope():
                return result_table.write(steps(df, *args, **kwargs))
        finally:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_setting)

    return wrapper


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows. Expects a narrow, materialized table."""
    return df.hint("broadcast") if df.count() <= max_rows else df


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as tuning results. Reading it launches no tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` and apply ``settings`` to the clone, leaving the caller's other jobs unaffected."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value and (
            spark.conf.isModifiable(key) or not key.startswith("spark.")
        ):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind ``df`` to a session from :func:`clone_session` so that downstream queries use ``settings``."""
    session = clone_session(df.sparkSession, settings)
    return session.createDataFrame([], df.schema).limit(0).union(df)


def create_non_adaptive_session(spark: SparkSession) -> SparkSession:
    """Clone the session with adaptive query execution (AQE) off, for long chains of fixed-partition shuffles.

    AQE has nothing to optimize in such a chain, and replanning after each stage is slow. The rows
    are few and large, so they do not benefit from whole-stage codegen or cache compression. Shuffle
    files are deleted as soon as a query ends, instead of at a later GC.
    """
    disabled_confs = (
        "adaptive.enabled",
        "codegen.wholeStage",
        "exchange.reuse",
        "inMemoryColumnarStorage.compressed",
    )
    settings = {f"spark.sql.{name}": "false" for name in disabled_confs}
    return clone_session(
        spark,
        settings | {SHUFFLE_CLEANUP_KEY: "true", "spark.sql.ui.explainMode": "simple"},
    )


def broadcast_with_code(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a small object from this package with its class definitions, for use in tasks only.

    A plain broadcast pickles classes by reference. A closure pickles them by value, but is serialized
    for every step and deserialized for every task, whereas a broadcast is cached on the worker.
    """
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


def freeze_worker_gc() -> None:
    """Exclude a Python worker's imports from the full garbage collection that Spark runs after each task.

    That collection can take as long as a short task. Freezing happens only once per worker, so
    frozen objects do not accumulate.
    """
    if gc.get_freeze_count() < GC_FREEZE_THRESHOLD:
        gc.freeze()


class _PickledPayload(bytes):
    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for explicitly repartitioning CPU-bound steps.

    Adaptive query execution would otherwise coalesce their small inputs into too few tasks.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_memory_per_task(spark: SparkSession) -> int:
    """Return the executor memory per core, in bytes."""
    sc = spark.sparkContext
    size = sc.getConf().get("spark.executor.memory", "1g").lower().removesuffix("b")
    memory_bytes = (
        int(size[:-1]) << 10 * ("kmgt".index(size[-1]) + 1)
        if size[-1].isalpha()
        else int(size) << 20
    )
    return memory_bytes // int(sc.getConf().get("spark.executor.cores", "1"))


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``action`` to each item concurrently, inheriting the caller's job group, tags and scratch scope."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps with :func:`map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)

"""Helpers for running Arrow functions in Spark tasks on blocks of bounded size.

Spark reuses Python workers across tasks. Each task releases its unused memory so that workers in a long job do not
accumulate allocations from every stage they have run.
"""

from __future__ import annotations

import ctypes
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

# Above this limit, shuffle overhead outweighs the extra parallelism, so each task processes several groups instead.
MAX_TASKS = 100_000

_PACKAGE = Path(__file__).resolve().parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_worker_cache: dict[str, object] = {}
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)
_last_function_key: list[str] = []


def repartition_by_group_id(df: DataFrame, key: str, n_groups: int) -> DataFrame:
    """Repartition evenly by zero-based group id. Hashing would give some tasks several groups and others none."""
    return df.repartitionById(min(n_groups, MAX_TASKS), key)


def map_batches(
    df: DataFrame, work: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Stream each partition through ``work``."""

    def run(batches: Batches) -> Batches:
        with _manage_worker_memory(work):
            yield from work(batches)

    ship_package(df)
    return df.mapInArrow(run, schema)


def map_values(
    df: DataFrame,
    column: Column,
    work: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``work`` to ``column`` as an Arrow UDF. The other columns of ``df`` never leave the JVM."""

    def run(batch: pa.Array) -> pa.Array:
        with _manage_worker_memory(work):
            return work(batch)

    ship_package(df)
    return F.arrow_udf(run, return_type)(column)


def map_groups(
    df: DataFrame, key: str, work: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``work`` to each group as a single table. The caller must ensure that group sizes are bounded."""

    def run(group: pa.Table) -> pa.Table:
        with _manage_worker_memory(work):
            return work(group)

    ship_package(df)
    return df.groupBy(key).applyInArrow(run, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by ``key`` and apply ``work`` to each pair. The caller must ensure that group sizes are bounded."""

    def run(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        with _manage_worker_memory(work):
            return work(left_group, right_group)

    ship_package(left)
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(run, schema)


def get_or_build_cached[T](key: str, build: Callable[[], T]) -> T:
    """Return an expensive object from the worker's cache, building it on a miss.

    The object is evicted when the worker runs a different function or a different key is requested.
    """
    if key not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[key] = build()
    return _worker_cache[key]


@contextmanager
def _manage_worker_memory(work: Callable) -> Iterator[None]:
    if _last_function_key != [work.__qualname__]:
        _last_function_key[:] = [work.__qualname__]
        _worker_cache.clear()
    try:
        yield
    finally:
        pa.default_memory_pool().release_unused()
        if _malloc_trim:
            _malloc_trim(0)


def ship_package(df: DataFrame) -> None:
    """Ship the package source to the executors once per SparkContext, so it does not need to be installed there."""
    context = df.sparkSession.sparkContext
    if context in _contexts_with_package or not _PACKAGE.is_dir():
        return
    name = f"{_PACKAGE.name}-{uuid.uuid4().hex}"
    archive = Path(SparkFiles.getRootDirectory(), name, f"{name}.zip")
    archive.parent.mkdir()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in _PACKAGE.rglob("*.py"):
            zip_file.writestr(
                str(source.relative_to(_PACKAGE.parent)), source.read_bytes()
            )
    context.addPyFile(str(archive))
    _contexts_with_package.add(context)

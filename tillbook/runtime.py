"""Helpers for scratch storage, checkpointing and concurrent jobs that tolerate executor loss."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillbook.storage import Folder

_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def resolve_shared_location(spark: SparkSession, location: str) -> str:
    """Normalise a path or URI so that Spark and every task resolve it to the same location."""
    if urlsplit(location).scheme:
        return location.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"On a cluster, give {location} with its scheme, such as hdfs://."
        )
    return os.path.abspath(location)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in the scratch storage shared by all executors."""
    return f"{_temporary_root.get() or _checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so streams do not accumulate them."""
    with Folder(spark, _checkpoint_root(spark)).temporary_subfolder() as root:
        token = _temporary_root.set(root)
        try:
            yield
        finally:
            _temporary_root.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, preserving its partitioning."""
    _checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and return a scan of it.

    Unlike a checkpoint, the scan supports column pruning and gives the optimizer accurate sizes.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether ``df`` has at most half as many partitions as there are task slots."""
    return df.rdd.getNumPartitions() * 2 <= get_task_slots(df.sparkSession)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition an underpartitioned scan to increase parallelism for expensive per-row work.

    Large inputs already have enough partitions and are not shuffled.
    """
    return (
        df.repartition(get_task_slots(df.sparkSession))
        if is_underpartitioned(df)
        else df
    )


@contextmanager
def setting_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not set in the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def with_isolated_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Return ``df`` in a cloned session, with ``defaults`` applied for unset config keys.

    Unlike :func:`setting_defaults`, this does not affect concurrent jobs.
    """
    spark = df.sparkSession
    view_name = f"frame_{uuid.uuid4().hex}"
    df.createTempView(view_name)
    try:
        cloned_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        for key, value in defaults.items():
            cloned_session.conf.set(key, spark.conf.get(key, value))
        return cloned_session.table(view_name)
    finally:
        spark.catalog.dropTempView(view_name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so none keeps running in the background.
    """
    # Each action needs its own copy of the caller's local properties, since Spark mutates them.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def _checkpoint_root(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()

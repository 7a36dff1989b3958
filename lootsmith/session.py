"""Spark session settings, the shared scratch directory, and caching and checkpointing helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lootsmith.errors import InvalidInput

# Whole-stage codegen on the wide item table emits methods that the JIT compiles late or never.
_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
_METHOD_BYTES = "4000"

_GROUPED_ROWS_PER_TASK = 500_000

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    _METHOD_LIMIT: _METHOD_BYTES,
    # Recording a Python call site for each expression triples the time to plan a wide table.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings. The jobs also run in any other session."""
    conf = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("lootsmith").config(map=conf).getOrCreate()


@contextmanager
def compilable_code(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the size of generated methods, unless the session already sets a limit.

    Without a limit, variant generation runs in the JVM interpreter at about a third of the speed.
    """
    if spark.conf.get(_METHOD_LIMIT, None) is not None:
        yield
        return
    spark.conf.set(_METHOD_LIMIT, _METHOD_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_METHOD_LIMIT)


def get_parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``; for a stored table, its total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def choose_num_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count, capped at one per core if ``df`` is small."""
    spark = df.sparkSession
    max_partitions = get_parallelism(spark)
    return (
        min(max_partitions, spark.sparkContext.defaultParallelism)
        if is_small(df)
        else max_partitions
    )


def repartition_for_grouping(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys``, running a count to bound the rows each task aggregates.

    Spark sizes tasks by input bytes, which is a poor guide after a fan-out join. No single group
    may be large, as there is no partial aggregation before the shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(num_cores, df.count() // _GROUPED_ROWS_PER_TASK + 1), *keys
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, from ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise InvalidInput(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lootsmith-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def get_run_folder(spark: SparkSession) -> str:
    """Return this application's scratch directory, which should be cleaned up after it exits."""
    return f"{get_shared_folder(spark)}/lootsmith/{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch directory."""
    return f"{get_run_folder(spark)}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def write_scratch(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Slower up front than ``materialize``, but downstream steps get column pruning, and Spark plans
    them with the actual size rather than an estimate propagated from upstream joins.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet unless its estimated size is within the broadcast threshold.

    Spark estimates a selective filter on a large table at about the full table size, and would
    shuffle the other side of a join before discovering that it could have broadcast the result.
    """
    return df if is_small(df) else write_scratch(df)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within a block and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

"""Run streams into the table store with exactly-once semantics.

The jobs must count arbitrarily late rows, which rules out watermarks, and without watermarks
Spark's streaming state would grow unbounded. The stored tables therefore serve as the state. Each
micro-batch rewrites the affected day or key-bucket partitions, so every table is up to date after
every batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lootsmith.errors import PublishConflictError
from lootsmith.schemas import declared_schema
from lootsmith.sources.game import GameTables
from lootsmith.sources.store import Partitioning, TableStore
from lootsmith.sources.tables import stream_table, table_location

BY_ROTATION_DAY = Partitioning("day", "rotation_day")

_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class StreamConfig:
    """Trigger, batch size and partitioning settings for a stream.

    ``every`` is the trigger interval, such as ``"1 minute"``. If it is unset, the stream processes
    all available data and stops.

    A keyed table is partitioned when a stream first writes it: ranges of ``bucket_keys`` consecutive
    keys are assigned round-robin to at most ``buckets`` partitions. A change rewrites the partition
    that contains its key.
    """

    files_per_batch: int = 1000
    every: str | None = None
    bucket_keys: int = 50_000
    buckets: int = 1024

    def by_key(self, key: str) -> Partitioning:
        """Return the partitioning for a table keyed by the integer column ``key``."""
        return Partitioning(
            "bucket", f"pmod({key} div {self.bucket_keys}, {self.buckets})"
        )


def consume_feed(
    tables: GameTables,
    feed: str,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    pacing: StreamConfig,
    schema: StructType | None = None,
) -> None:
    """Pass each micro-batch of the ``feed`` table and its ID to ``batch_handler`` at least once."""
    location = table_location(tables.source, feed)
    read_schema = declared_schema(feed) if schema is None else schema
    trigger = (
        {"processingTime": pacing.every} if pacing.every else {"availableNow": True}
    )
    query = (
        stream_table(tables.spark, location, read_schema, pacing.files_per_batch)
        .writeStream.foreachBatch(batch_handler)
        .option("checkpointLocation", checkpoint_location)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_stream(
    tables: GameTables,
    job_name: str,
    feed: str,
    process_batch: Callable[[DataFrame], None],
    pacing: StreamConfig,
    schema: StructType | None = None,
    *,
    follows_others: bool = False,
) -> None:
    """Pass each micro-batch of ``feed`` to ``process_batch``, resuming from the job's checkpoint.

    A batch's writes and its ID are committed together in one release. On restart, Spark replays the
    last batch, which is skipped if it was already committed. With ``follows_others``, the job picks
    up other writers' releases at the start of each batch and retries the batch on a write conflict.
    """
    store = tables.store
    progress_key = f"{job_name}_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.mark(progress_key, -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise PublishConflictError(
                f"{job_name} is at batch {batch_id}, but its tables are at batch {last_batch_id}"
            )
        if batch_id > last_batch_id:
            with store.release():
                process_batch(batch_df)
                store.set_mark(progress_key, batch_id)

    def commit_batch_with_retry(batch_df: DataFrame, batch_id: int) -> None:
        for retries_left in reversed(range(_MAX_ATTEMPTS)):
            store.reopen()
            try:
                return commit_batch(batch_df, batch_id)
            except PublishConflictError:
                if not retries_left:
                    raise

    batch_handler = commit_batch_with_retry if follows_others else commit_batch
    consume_feed(
        tables, feed, batch_handler, f"{store.root}/_streams/{job_name}", pacing, schema
    )


def deduplicate_drops(
    store: TableStore, ledger_tables: Sequence[str], drops: DataFrame
) -> DataFrame:
    """Deduplicate ``drops`` and exclude any whose ``drop_id`` is already in ``ledger_tables``.

    Duplicates are exact copies, so only the ledger partitions for the days in ``drops`` are read.
    """
    days = BY_ROTATION_DAY.touched_by(drops)
    for ledger_table in ledger_tables:
        drops = drops.join(
            store.read(ledger_table, days).select("drop_id"), "drop_id", "anti"
        )
    return drops.distinct()


def merge_into(
    store: TableStore,
    table: str,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the partitions affected by ``changes`` by applying ``merge_fn`` to their current rows."""
    affected_partitions = store.partitioning(table).touched_by(changes)
    if affected_partitions:
        store.replace_partitions(
            table, merge_fn(store.read(table, affected_partitions)), affected_partitions
        )

"""Sessionize events by inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lootsmith.functions.periods import period_index

_EPOCH = datetime(1970, 1, 1)


def merge_spans(
    spans: DataFrame, key: str, gap: timedelta, sum_columns: Sequence[str]
) -> DataFrame:
    """Merge each key's ``(started_at, ended_at)`` spans that are at most ``gap`` apart.

    A span may be a single event or an existing session; ``sum_columns`` are summed. Spans starting
    in the same time bucket of length ``gap`` always share a session, so they are pre-aggregated
    before the shuffle. Even for a hot key, the window then holds only one row per bucket.
    """

    def aggregate_spans(df: DataFrame, group_id: Column) -> DataFrame:
        bounds = F.min("started_at").alias("started_at"), F.max("ended_at").alias(
            "ended_at"
        )
        totals = (F.sum(name).alias(name) for name in sum_columns)
        return (
            df.withColumn("_part", group_id)
            .groupBy(key, "_part")
            .agg(*bounds, *totals)
            .drop("_part")
        )

    buckets = aggregate_spans(spans, period_index("started_at", _EPOCH, gap))
    window = Window.partitionBy(key).orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "_opens", F.col("started_at") > previous_end + F.lit(gap)
    )
    return aggregate_spans(flagged, F.count_if("_opens").over(window))

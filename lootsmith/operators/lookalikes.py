"""Find rows that could be jittered copies of one another when no lineage is available.

The possible jittered values of a source form a bounding box, so the problem is to count the boxes
that contain each row. Row pairs are never materialized. Spark groups rows into families with equal
identity columns, buckets them into grid cells, and splits oversized cells by value into slices.
The bounds of a row slice and a source slice show whether none or all of their pairs match. Only
the remaining slice pairs become tiles, which each task keeps splitting in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lootsmith.functions import boxes
from lootsmith.functions.rolls import ROUNDING_TOLERANCE
from lootsmith.operators.joins import lookup_join
from lootsmith.operators.selection import union_all_by_name
from lootsmith.profiles import Jitter
from lootsmith.session import get_parallelism, choose_num_partitions, write_scratch

_TILE_ROWS, _LARGEST_TILE_ROWS = 65_536, 250_000
_BOXES_AT_ONCE = 2048
_MEDIAN_ACCURACY = 200

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(boxes)


def _cell_index_sql(magnitude: str, jitter: Jitter) -> str:
    """Build SQL for a log-scale cell index. Cells are about twice as wide as the jitter range."""
    # The constant shift keeps cells near zero wider than the rounding tolerance.
    shift = 4
    width = 2 * math.log(jitter.high / jitter.low)
    return f"coalesce(floor(ln({magnitude} + {shift}) / {width!r}D), -1)"


def _assign_grid_cells(
    rows: DataFrame, axes: Sequence[str], jitter: Jitter
) -> DataFrame:
    """Assign each row to a ``cell`` of its family, and as a source to every cell its box overlaps.

    Measures are cast to double. Nulls become infinity, so they match only other nulls.
    """
    exploded = rows.selectExpr("*", "explode(array(false, true)) AS is_source")
    for axis in axes:
        magnitude = f"abs(double({axis}))"
        first = _cell_index_sql(
            f"{jitter.low!r}D * {magnitude} - {ROUNDING_TOLERANCE}D", jitter
        )
        last = _cell_index_sql(
            f"{jitter.high!r}D * {magnitude} + {ROUNDING_TOLERANCE}D", jitter
        )
        indices = f"IF(is_source, sequence({first}, {last}), array({_cell_index_sql(magnitude, jitter)}))"
        exploded = exploded.withColumn(f"step_{axis}", F.explode(F.expr(indices)))
    cell = F.concat_ws(",", "family", *(f"step_{axis}" for axis in axes)).alias("cell")
    measures = [
        F.coalesce(name, F.lit(math.inf)).alias(name) for name in jitter.columns
    ]
    return exploded.select(cell, "is_source", "entry", *measures)


def _find_oversized_cells(cell_rows: DataFrame) -> DataFrame:
    """Return the cells that are too large for one tile, with their slice capacity in ``room``.

    A row is replicated once per slice it is compared with, so each cell gets only about enough
    slices to keep all tasks busy. Beyond that, slices grow until a tile has ``_LARGEST_TILE_ROWS``.
    A cell that contains only sources needs no search, and its capacity is null.
    """
    # Target number of slices for the larger side, with a margin for uneven splits.
    target_slices = 0.75 * math.isqrt(2 * get_parallelism(cell_rows.sparkSession))
    rows_per_slice = (
        f"greatest(count_if(is_source), count_if(NOT is_source)) / {target_slices}"
    )
    capacity = f"least(greatest({rows_per_slice}, {_TILE_ROWS // 2}), {_LARGEST_TILE_ROWS // 2})"
    cell_sizes = cell_rows.groupBy("cell").agg(
        F.expr(f"IF(every(is_source), NULL, {capacity}) AS room"),
        F.expr(f"count(*) > {_TILE_ROWS} AS is_crowded"),
    )
    return write_scratch(cell_sizes.where("is_crowded").drop("is_crowded"))


def _range_match_sql(rows: str, sources: str, jitter: Jitter, *, always: bool) -> str:
    """Build a SQL predicate for whether two value ranges may match, or ``always`` do, under jitter.

    Both bounds of a box increase with the source value, so checking range endpoints is enough.
    """
    bound, opposite_bound = ("least", "most") if always else ("most", "least")

    def scaled_bounds(field: str) -> str:
        return (
            f"{jitter.low!r}D * {sources}.{field}, {jitter.high!r}D * {sources}.{field}"
        )

    return (
        f"{rows}.{bound} >= least({scaled_bounds(opposite_bound)}) - {ROUNDING_TOLERANCE}D"
        f" AND {rows}.{opposite_bound} <= greatest({scaled_bounds(bound)}) + {ROUNDING_TOLERANCE}D"
    )


def _keep_discriminating_measures(dense_rows: DataFrame, jitter: Jitter) -> Jitter:
    """Return ``jitter`` without the measures on which all rows within each cell match."""
    bounds = [
        f"struct(min({x}) AS least, max({x}) AS most) AS {x}" for x in jitter.columns
    ]
    cells = dense_rows.groupBy("cell").agg(F.count("*"), *map(F.expr, bounds))
    checks = [
        f"every({_range_match_sql(x, x, jitter, always=True)}) AS {x}"
        for x in jitter.columns
    ]
    all_match = cells.selectExpr("count(*)", *checks).first()
    return replace(jitter, columns=tuple(x for x in jitter.columns if not all_match[x]))


def _compute_split_points(slices: DataFrame, level: int, jitter: Jitter) -> DataFrame:
    """Compute the split point ``cut`` of each oversized slice. The split axis cycles through the
    key and measures, skipping those that are constant in the slice or match across its whole cell.
    """
    split_options = []
    cell_window = Window.partitionBy("cell")
    cell_bounds = {
        f"cell_{name}": F.struct(
            F.min(f"{name}.least").over(cell_window).alias("least"),
            F.max(f"{name}.most").over(cell_window).alias("most"),
        )
        for name in jitter.columns
    }
    for axis, name in enumerate(["entry", *jitter.columns]):
        is_splittable = f"{name}.least < {name}.most"
        if axis:
            all_match = _range_match_sql(
                f"cell_{name}", f"cell_{name}", jitter, always=True
            )
            is_splittable += f" AND NOT ({all_match})"
        split_options.append(
            f"IF({is_splittable}, struct({axis} AS axis, {name} AS span), NULL)"
        )
    with_options = slices.withColumns(cell_bounds).selectExpr(
        "*", f"array_compact(array({', '.join(split_options)})) AS options"
    )
    oversized = with_options.where("size > room AND size(options) > 0")
    return write_scratch(
        oversized.selectExpr("slice", f"options[{level} % size(options)] AS cut")
    )


def _split_into_slices(
    dense_rows: DataFrame, jitter: Jitter
) -> tuple[DataFrame, DataFrame]:
    """Split each cell's rows and sources at medians until every ``slice`` is within capacity.

    Returns the slice members, and per-slice statistics: ``size``, the ``first`` and ``last`` key,
    and the bounds of every measure.
    """
    columns = ["entry", *jitter.columns]
    aggregates = ["count(*) AS size", "min(entry) AS first", "max(entry) AS last"] + [
        f"struct(double(min({name})) AS least, double(max({name})) AS most,"
        f" approx_percentile(double({name}), 0.5, {_MEDIAN_ACCURACY}) AS median) AS {name}"
        for name in columns
    ]
    value = f"array({', '.join(f'double({name})' for name in columns)})[cut.axis]"
    is_upper = f"{value} > cut.span.median OR {value} = cut.span.most"
    child_slice = f"concat_ws('', slice, string(int({is_upper})))"
    root_slice = "concat(cell, IF(is_source, 's', 'r')) AS slice"
    members = dense_rows.selectExpr("cell", "is_source", "room", root_slice, *columns)
    for level in count():
        grouped = members.groupBy("cell", "is_source", "room", "slice")
        slices = write_scratch(grouped.agg(*map(F.expr, aggregates)))
        split_points = _compute_split_points(slices, level, jitter)
        if split_points.isEmpty():
            return members.drop("cell", "room"), slices
        reassigned = lookup_join(members, split_points, "slice").withColumn(
            "slice", F.expr(child_slice)
        )
        members = write_scratch(reassigned.drop("cut"))


def _assign_tiles(dense_rows: DataFrame, jitter: Jitter) -> tuple[DataFrame, DataFrame]:
    """Return the rows of oversized cells assigned to each ``tile`` that needs searching, and the
    matches that can be resolved from slice bounds alone.
    """
    members, slices = _split_into_slices(dense_rows, jitter)

    def match_sql(always: bool) -> str:
        key_order = (
            "sources.last < rows.first" if always else "sources.first < rows.last"
        )
        bounds = [(f"rows.{name}", f"sources.{name}") for name in jitter.columns]
        return " AND ".join(
            [
                key_order,
                *(_range_match_sql(*pair, jitter, always=always) for pair in bounds),
            ]
        )

    rows = slices.where("NOT is_source").selectExpr("cell", "struct(*) AS rows")
    sources = slices.where("is_source").selectExpr("cell", "struct(*) AS sources")
    candidate_pairs = lookup_join(rows, sources, "cell", "inner").where(
        match_sql(always=False)
    )
    tiles = write_scratch(
        candidate_pairs.selectExpr(
            "rows.slice",
            "sources.slice AS other",
            "sources.first",
            "sources.size",
            f"{match_sql(always=True)} AS is_whole",
        )
    )
    tile_assignments = tiles.where("NOT is_whole").selectExpr(
        "explode(array(slice, other)) AS slice", "concat_ws('/', slice, other) AS tile"
    )
    full_matches = (
        tiles.where("is_whole")
        .groupBy("slice")
        .agg(F.min("first").alias("source_entry"), F.sum("size").alias("n_sources"))
    )
    tiled = lookup_join(members, tile_assignments, "slice", "inner")
    resolved = lookup_join(
        members.select("slice", "entry"), full_matches, "slice", "inner"
    )
    return tiled.drop("slice"), resolved.drop("slice")


def _count_matches_in_tiles(tiled: DataFrame, jitter: Jitter) -> DataFrame:
    """Count matches in each ``batch``: one tile of an oversized cell, or many small cells."""
    measures = list(jitter.columns)
    factors = (jitter.low, jitter.high)
    tolerance = ROUNDING_TOLERANCE

    def count_batch_matches(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.assign(tile=pd.factorize(batch["tile"])[0]).sort_values("entry")
        rows = batch[~batch["is_source"]]
        sources = batch[batch["is_source"]]
        row_keys = rows["entry"].to_numpy()
        source_keys = sources["entry"].to_numpy()
        bounds = np.multiply.outer(factors, sources[measures].to_numpy(float).T)
        counts, first_idx = boxes.count_earlier_boxes(
            np.vstack([sources["tile"], bounds.min(axis=0) - tolerance]),
            np.vstack([sources["tile"], bounds.max(axis=0) + tolerance]),
            rows[["tile", *measures]].to_numpy(float).T,
            source_keys.searchsorted(row_keys),
            _BOXES_AT_ONCE,
        )
        matched = counts > 0
        return pd.DataFrame(
            np.column_stack(
                [row_keys[matched], source_keys[first_idx[matched]], counts[matched]]
            )
        )

    schema = "entry bigint, source_entry bigint, n_sources bigint"
    return tiled.groupBy("batch").applyInPandas(count_batch_matches, schema)


def find_possible_sources(
    items: DataFrame,
    identity_columns: Sequence[str],
    jitter: Jitter,
    axes: Sequence[str],
) -> DataFrame:
    """Return the lowest source key and the source count for each row that has possible sources.

    A possible source has a lower ``entry``, null-safe equal ``identity_columns``, and values that
    can be jittered to the row's. The measures in ``axes`` define the grid and affect only
    performance.
    """
    identity = F.struct(*identity_columns).alias("identity")
    size = F.count("*").alias("size")
    keyed = items.select(F.expr("bigint(entry) AS entry"), identity, *jitter.columns)
    families = keyed.groupBy("identity").agg(F.min("entry").alias("family"), size)
    candidates = lookup_join(keyed, families.where("size > 1"), "identity", "inner")
    rows = write_scratch(candidates.select("entry", "family", *jitter.columns))
    cell_rows = _assign_grid_cells(rows, axes, jitter)

    num_batches = max(
        choose_num_partitions(rows), rows.count() * (1 + len(axes)) // _TILE_ROWS
    )
    batched = cell_rows.withColumn(
        "batch", F.expr(f"string(pmod(hash(cell), {num_batches}))")
    )
    oversized = _find_oversized_cells(cell_rows)
    if oversized.isEmpty():
        return _count_matches_in_tiles(
            batched.withColumnRenamed("cell", "tile"), jitter
        )
    sparse_rows = lookup_join(batched, oversized, "cell", "anti").withColumnRenamed(
        "cell", "tile"
    )
    dense_rows = write_scratch(
        lookup_join(cell_rows, oversized.dropna(), "cell", "inner")
    )
    pruned_jitter = _keep_discriminating_measures(dense_rows, jitter)
    tiled, resolved = _assign_tiles(dense_rows, pruned_jitter)
    tile_matches = _count_matches_in_tiles(
        tiled.withColumn("batch", F.col("tile")), pruned_jitter
    )
    matches = union_all_by_name(
        _count_matches_in_tiles(sparse_rows, jitter), tile_matches, resolved
    )
    return matches.groupBy("entry").agg(
        F.min("source_entry").alias("source_entry"),
        F.sum("n_sources").alias("n_sources"),
    )

"""Count the boxes that contain each point, locally within a task.

Points are recursively partitioned at the median. Boxes that do not overlap a partition are pruned,
and boxes that fully cover it are counted in bulk (Zomorodian and Edelsbrunner, "Fast Software for
Box Intersections", 2002). Only small leaf partitions are compared directly, using bitsets: sorting
the boxes along an axis gives the set on one side of any value in a single lookup, and intersecting
those sets tests 64 boxes per machine word.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_WORD_BITS = 64


def _boxes_below(bounds: np.ndarray, values: np.ndarray, inclusive: bool) -> np.ndarray:
    """Return, for each value, a bitset of the boxes whose bound on this axis is below it."""
    order = np.argsort(bounds)
    word, bit = np.divmod(order, _WORD_BITS)
    masks = np.zeros((len(bounds) + 1, -(-len(bounds) // _WORD_BITS)), np.uint64)
    masks[np.arange(1, len(bounds) + 1), word] = np.uint64(1) << bit.astype(np.uint64)
    n_below = np.searchsorted(
        bounds[order], values, side="right" if inclusive else "left"
    )
    return np.bitwise_or.accumulate(masks)[n_below]


def containing_boxes(
    axes: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of boxes containing each point and the index of the first, if any.

    Each axis is a tuple of box lower bounds, upper bounds and point values. Bounds are inclusive.
    """
    matches = None
    for lows, highs, values in axes:
        if (
            matches is not None
            and lows.max() <= values.min()
            and values.max() <= highs.min()
        ):
            continue
        axis_matches = _boxes_below(lows, values, True) & ~_boxes_below(
            highs, values, False
        )
        matches = axis_matches if matches is None else matches & axis_matches
    first_word = (matches != 0).argmax(axis=1)
    bits = matches[np.arange(len(matches)), first_word]
    trailing_zeros = np.bitwise_count(~bits & (bits - np.uint64(1)))
    counts = np.bitwise_count(matches).sum(axis=1, dtype=np.int64)
    return counts, first_word * _WORD_BITS + trailing_zeros


def count_earlier_boxes(
    lows: np.ndarray,
    highs: np.ndarray,
    points: np.ndarray,
    limits: np.ndarray,
    leaf_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``containing_boxes``, but only count boxes with an index below each point's limit.

    The first three arrays have one row per axis. Partitioning stops at ``leaf_size`` points or
    boxes. With ``d`` discriminating axes, the complexity is ``O(n * log(n) ** (d - 1))``, and no
    pair is compared twice.
    """
    n_boxes, n_points = lows.shape[1], len(limits)
    counts = np.zeros(n_points, np.int64)
    first_boxes = np.full(n_points, n_boxes)

    def record_matches(
        ids: np.ndarray, n_matches: np.ndarray, first_box: np.ndarray
    ) -> None:
        counts[ids] += n_matches
        first_boxes[ids] = np.minimum(
            first_boxes[ids], np.where(n_matches > 0, first_box, n_boxes)
        )

    stack = [(np.arange(len(points)), np.arange(n_boxes), np.arange(n_points))]
    while stack:
        axes, box_ids, point_ids = stack.pop()
        box_ids = box_ids[: box_ids.searchsorted(limits[point_ids].max(initial=0))]
        if not len(box_ids):
            continue
        values = points[np.ix_(axes, point_ids)]
        mins = values.min(axis=1, keepdims=True)
        maxs = values.max(axis=1, keepdims=True)
        low = lows[np.ix_(axes, box_ids)]
        high = highs[np.ix_(axes, box_ids)]
        spans = (low <= mins) & (maxs <= high)
        covers_all = spans.all(axis=0)
        if covers_all.any():
            record_matches(
                point_ids,
                box_ids[covers_all].searchsorted(limits[point_ids]),
                box_ids[covers_all.argmax()],
            )
        partial_overlap = ((low <= maxs) & (mins <= high)).all(axis=0) & ~covers_all
        active_axes = ~spans[:, partial_overlap].all(axis=1)
        axes = axes[active_axes]
        values = values[active_axes]
        box_ids = box_ids[partial_overlap]
        if min(len(box_ids), len(point_ids)) <= leaf_size:
            for start in range(0, len(box_ids), leaf_size):
                batch = box_ids[start : start + leaf_size]
                limit_axis = (
                    batch + 1,
                    np.full(len(batch), n_boxes),
                    limits[point_ids],
                )
                bounds = lows[np.ix_(axes, batch)], highs[np.ix_(axes, batch)]
                n_matches, first_box = containing_boxes(
                    [limit_axis, *zip(*bounds, values)]
                )
                record_matches(point_ids, n_matches, batch.take(first_box, mode="clip"))
            continue
        # Boxes that span the split axis only need to be checked on the remaining axes.
        spans_split_axis = spans[active_axes.argmax(), partial_overlap]
        if 2 * spans_split_axis.sum() >= leaf_size:
            stack.append((axes[1:], box_ids[spans_split_axis], point_ids))
            box_ids = box_ids[~spans_split_axis]
        median = np.partition(values[0], len(point_ids) // 2)[len(point_ids) // 2]
        is_upper = (
            values[0] >= median if median > values[0].min() else values[0] > median
        )
        stack += [
            (axes, box_ids, point_ids[is_upper]),
            (axes, box_ids, point_ids[~is_upper]),
        ]
    return counts, first_boxes

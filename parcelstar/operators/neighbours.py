"""Exact geospatial k-nearest-neighbour search, with a per-point cost that is nearly independent of local density.

The search processes all points at once, from coarse grid cells to fine ones. Expanding a cell returns a fixed number
of its candidates, the first in tie-break order. The rest are summarized as one bounding box per subcell, whose distance
and tie-break order are lower bounds for the candidates inside it. Each point keeps the entries ranked up to its k-th
actual candidate and expands any subcells among them in the next iteration. Sparse regions finish in one iteration;
dense regions take a few more, which involve only their own points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.functions.geo import ecef_coordinates, great_circle_m
from parcelstar.operators.ranking import top_n_per_group
from parcelstar.operators.salting import skew_aware_lookup
from parcelstar.scratch import checkpointed, materialize_as_parquet

MAX_CANDIDATES_PER_CELL = 32

_AXES = ("x", "y", "z")
_POINT_COLUMNS = ("point_id", *_AXES)

# Each iteration divides the cell side length by this factor.
_SUBDIVISION_FACTOR = 4

# Number of times the Z-order curve bisects the coarsest cells.
_Z_ORDER_LEVELS = 14


def nearest_neighbours(
    points: DataFrame,
    by: Sequence[str],
    count: int,
    radius_m: int,
    shown_per_cell: int = MAX_CANDIDATES_PER_CELL,
) -> DataFrame:
    """Return the ``count`` nearest neighbours of each ``point_id`` as ``rank``, ``neighbour_id`` and ``distance_m``.

    ``points`` must have a unique ``point_id``, ``latitude``, ``longitude`` and the ``by`` columns, on which neighbours
    must match. Candidates are the other points with a non-NULL ``preference``. Distances are in whole metres; ties are
    broken by lowest preference, then by lowest id.
    """
    cell_size = 2.0 ** math.ceil(math.log2(2 * (radius_m + 1)))
    points = points.withColumns(ecef_coordinates())
    candidates = points.where("preference IS NOT NULL").withColumn(
        "_order", F.struct("preference", "point_id")
    )
    # Among candidates with identical coordinates, only the first count + 1 can be neighbours of any point.
    eligible = top_n_per_group(
        candidates, [*_AXES, *by], ["_order"], count + 1, "_rank"
    )
    candidate_pool = checkpointed(eligible.select(*by, *_AXES, "_order"))
    frontier = checkpointed(
        _cells_within_radius(
            _with_initial_search_radius(points, by, count, radius_m, cell_size),
            by,
            cell_size,
        )
    )
    partial_results, final_results = None, []
    while True:
        cell_entries, candidate_pool = _expand_cells(
            candidate_pool, by, cell_size, shown_per_cell
        )
        matches = _candidates_within_radius(frontier, cell_entries)
        nearest = checkpointed(
            _keep_nearest(
                (
                    matches
                    if partial_results is None
                    else matches.unionByName(partial_results)
                ),
                count,
            )
        )
        final_results.append(nearest.where("NOT _searching"))
        frontier = nearest.where("_smaller_cell IS NOT NULL").selectExpr(
            *_POINT_COLUMNS, "_reach", "_smaller_cell AS _cell"
        )
        if frontier.isEmpty():
            break
        partial_results = nearest.where("_searching AND _smaller_cell IS NULL").select(
            *matches.columns
        )
        cell_size /= _SUBDIVISION_FACTOR
    return reduce(DataFrame.unionByName, final_results).selectExpr(
        "point_id",
        "int(_beaten_by + 1) AS rank",
        "_order.point_id AS neighbour_id",
        "distance_m",
    )


def _cell(by: Sequence[str], cell_size: float) -> Column:
    return F.xxhash64(
        *by, *(F.expr(f"floor({axis} / {cell_size!r}D)") for axis in _AXES)
    )


def _with_initial_search_radius(
    points: DataFrame, by: Sequence[str], count: int, radius_m: int, cell_size: float
) -> DataFrame:
    """Add the search radius ``_reach``, bounded by the k-th nearest of the candidates adjacent to a point in Z-order.

    Any k candidates give a valid upper bound, so this is only an optimization and range boundaries don't affect results.
    """
    interleaved_bits = [
        f"shiftleft(floor({axis} / {cell_size / 2**_Z_ORDER_LEVELS!r}D) >> {level} & 1, {len(_AXES) * level + index})"
        for level in range(_Z_ORDER_LEVELS)
        for index, axis in enumerate(_AXES)
    ]
    order = ["_cell", "_place", "point_id"]
    z_indexed = points.select(
        *by,
        *_POINT_COLUMNS,
        "preference",
        *alias_columns(_cell=_cell(by, cell_size), _place=" | ".join(interleaved_bits)),
    )
    partitioned = z_indexed.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    z_order_window = (
        Window.partitionBy("_cell", "_range")
        .orderBy("_place", "point_id")
        .rowsBetween(-2 * count, 2 * count)
    )
    nearby = F.collect_list(
        F.expr("if(preference IS NULL, NULL, struct(x, y, z))")
    ).over(z_order_window)
    squared_distances = "transform(_nearby, other -> pow(other.x - x, 2) + pow(other.y - y, 2) + pow(other.z - z, 2))"
    # Use index count rather than count - 1, because a candidate's closest match is itself.
    chord = F.sqrt(F.get(F.sort_array(F.expr(squared_distances)), count))
    search_radius = F.least(F.ceil(chord) + 1, F.lit(radius_m))
    return partitioned.withColumn("_nearby", nearby).withColumn("_reach", search_radius)


def _cells_within_radius(
    points: DataFrame, by: Sequence[str], cell_size: float
) -> DataFrame:
    """Return the coarsest cells that cover each point's search radius, at most eight per point."""
    for axis in _AXES:
        indexes = f"sequence(floor(({axis} - _reach - 1) / {cell_size!r}D), floor(({axis} + _reach + 1) / {cell_size!r}D))"
        points = points.withColumn(f"_cell_{axis}", F.explode(F.expr(indexes)))
    return points.select(
        *_POINT_COLUMNS,
        "_reach",
        F.xxhash64(*by, *(f"_cell_{axis}" for axis in _AXES)).alias("_cell"),
    )


def _expand_cells(
    candidate_pool: DataFrame, by: Sequence[str], cell_size: float, shown_per_cell: int
) -> tuple[DataFrame, DataFrame]:
    """Return bounding boxes for each cell's top candidates and subcells, and the candidates left in those subcells."""
    with_cell = candidate_pool.withColumn("_cell", _cell(by, cell_size))
    top_candidates = checkpointed(
        top_n_per_group(with_cell, ["_cell"], ["_order"], shown_per_cell, "_rank")
    )
    cutoffs = top_candidates.where(F.col("_rank") == shown_per_cell).selectExpr(
        "_cell AS _full_cell", "_order AS _last"
    )
    remaining = checkpointed(
        with_cell.join(cutoffs, F.expr("_cell = _full_cell AND _order > _last"), "semi")
    )
    bounds = [(bound, axis) for bound in ("min", "max") for axis in _AXES]
    candidate_boxes = top_candidates.selectExpr(
        "_cell", "_order", *(f"{axis} AS {bound}_{axis}" for bound, axis in bounds)
    )
    subcell_boxes = remaining.groupBy(
        "_cell", _cell(by, cell_size / _SUBDIVISION_FACTOR).alias("_smaller_cell")
    ).agg(
        *alias_columns(
            _order="min(_order)",
            **{f"{bound}_{axis}": f"{bound}({axis})" for bound, axis in bounds},
        )
    )
    return (
        materialize_as_parquet(
            candidate_boxes.unionByName(subcell_boxes, allowMissingColumns=True)
        ),
        remaining,
    )


def _candidates_within_radius(
    frontier: DataFrame, cell_entries: DataFrame
) -> DataFrame:
    axis_distances = [
        f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D)" for axis in _AXES
    ]
    chord = F.sqrt(
        F.expr(" + ".join(f"{distance} * {distance}" for distance in axis_distances))
    )
    pairs = skew_aware_lookup(frontier, cell_entries, ["_cell"], "point_id", "inner")
    pairs = pairs.withColumn("distance_m", great_circle_m(chord))
    non_self_pairs = pairs.where(
        "_smaller_cell IS NOT NULL OR _order.point_id != point_id"
    )
    return non_self_pairs.where("distance_m <= _reach").select(
        *_POINT_COLUMNS, "_reach", "distance_m", "_order", "_smaller_cell"
    )


def _keep_nearest(matches: DataFrame, count: int) -> DataFrame:
    """Keep each point's entries up to its k-th actual candidate, tighten its radius and flag if subcells remain."""
    rank_window = Window.partitionBy("point_id").orderBy("distance_m", "_order")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidate_count = F.count_if(F.col("_smaller_cell").isNull())
    ranked = matches.withColumn(
        "_beaten_by",
        candidate_count.over(rank_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    return ranked.where(F.col("_beaten_by") < count).withColumns(
        {
            "_reach": F.least(
                "_reach",
                F.when(
                    candidate_count.over(unbounded_window) == count,
                    F.max("distance_m").over(unbounded_window),
                ),
            ),
            "_searching": F.count("_smaller_cell").over(unbounded_window) > 0,
        }
    )

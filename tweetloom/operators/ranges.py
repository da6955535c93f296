"""Range join of points to bounding boxes, implemented as an equi-join on grid cells."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    collect_set,
    count,
    explode,
    floor,
    lit,
    log2,
    sequence,
    struct,
)

from tweetloom.operators.skew import fits_broadcast, salted_join
from tweetloom.sources.scratch import stash

# Each grid is 2**3 times coarser than the previous one, so a range covers at most 9 cells.
_BITS_PER_GRID = 3


def range_join(
    points: DataFrame,
    boxes: DataFrame,
    bounds: Mapping[str, tuple[str, str]],
    spread: Sequence[str],
) -> DataFrame:
    """Join each row of `points` to every row of `boxes` that contains it.

    `bounds` maps each point coordinate to the inclusive start and end columns of the boxes. All
    must be bigints, and nulls never match. Each box is indexed on a grid sized to its range on each
    axis, and each point probes one cell per grid in use. A point is therefore compared only with
    boxes that are nearby on every axis, and either input may be large. Points in a hot cell are
    salted by their `spread` columns.
    """
    ranges = list(bounds.values())
    gridded_boxes = boxes.filter(
        _all_of(col(start) <= col(end) for start, end in ranges)
    ).withColumn("_grid", array(*(_grid_level(*range_cols) for range_cols in ranges)))
    cell_cols = [f"_cell_{axis}" for axis in range(len(ranges))]
    box_index = gridded_boxes
    for axis, (start, end) in enumerate(ranges):
        covered_cells = sequence(_cell_index(start, axis), _cell_index(end, axis))
        box_index = box_index.withColumn(cell_cols[axis], explode(covered_cells))
    extents = (struct(F.min(start), F.max(end)) for start, end in ranges)
    index_size, grids, *extents = box_index.agg(
        count("*"), collect_set("_grid"), *extents
    ).first()

    in_bounds = points.filter(
        _all_of(col(name).between(*extent) for name, extent in zip(bounds, extents))
    )
    if fits_broadcast(index_size):
        candidates = _with_grid_cells(in_bounds, list(bounds), grids).join(
            broadcast(box_index), ["_grid", *cell_cols]
        )
    else:
        probes = _with_grid_cells(stash(in_bounds, "points"), list(bounds), grids)
        candidates = salted_join(
            probes, box_index, ["_grid", *cell_cols], spread=spread, fans_out=True
        )
    is_contained = _all_of(
        col(name).between(*map(col, range_cols)) for name, range_cols in bounds.items()
    )
    return candidates.filter(is_contained).drop("_grid", *cell_cols)


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def _grid_level(start: str, end: str) -> Column:
    length = col(end).cast("double") - col(start).cast("double") + 1
    return (floor(log2(length) / _BITS_PER_GRID) * _BITS_PER_GRID).cast("int")


def _cell_index(column: str, axis: int) -> Column:
    return call_function("shiftright", col(column), col("_grid")[axis])


def _with_grid_cells(
    points: DataFrame, coordinates: list[str], grids: list[list[int]]
) -> DataFrame:
    gridded = points.withColumn("_grid", explode(lit(grids).cast("array<array<int>>")))
    cell_cols = {
        f"_cell_{axis}": _cell_index(name, axis)
        for axis, name in enumerate(coordinates)
    }
    return gridded.withColumns(cell_cols)

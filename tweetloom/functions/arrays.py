"""Helpers for array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    get,
    lit,
    sort_array,
    struct,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` so that downstream filters read its result instead of inlining its expression.

    Spark pushes predicates through a projection by duplicating its expressions, but not through a
    generator. Only one generator is allowed per `select`.
    """
    return explode(array(value))


def tally(items: Column) -> Column:
    """Count each distinct item, returning struct(item, occurrences) in ascending item order.

    Uses sorting and run-length encoding to avoid quadratic cost on long arrays.
    """

    def run_length_encode(ordered: Column) -> Column:
        indices = transform(ordered, lambda _, i: i)
        run_ends = F.filter(
            indices, lambda i: ~ordered[i].eqNullSafe(get(ordered, i + 1))
        )
        return let(run_ends, lambda bound: compute_run_lengths(ordered, bound))

    def compute_run_lengths(ordered: Column, run_ends: Column) -> Column:
        return transform(
            run_ends,
            lambda end, i: struct(
                ordered[end].alias("item"),
                (end - coalesce(get(run_ends, i - 1), lit(-1))).alias("occurrences"),
            ),
        )

    return let(sort_array(items), run_length_encode)

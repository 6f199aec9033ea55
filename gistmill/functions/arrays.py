"""Sorting, grouping and run detection on array columns.

Each document is one row, so its tokens can be sorted and grouped within that row, avoiding the
shuffle that a window or ``groupBy`` over token rows would need.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression inside a lambda for every element, and inlines even named
    columns there. Binding the value to a lambda variable first keeps such lookups linear.
    """
    return F.transform(F.array(value), func)[0]


def explode_input(col_name: str) -> Column:
    """Wrap an expensive array column so that ``explode`` or ``inline`` evaluates it only once.

    Given a bare column, Spark infers a filter for empty arrays, which evaluates the column again.
    """
    return F.flatten(F.array(col_name))


def make_struct(**fields: Column) -> Column:
    """Build a struct with the given fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def or_empty(items: Column) -> Column:
    """Replace a null array with an empty one."""
    return F.coalesce(items, F.array())


def size_or_zero(items: Column) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.greatest(F.size(items), F.lit(0))


def total(numbers: Column, data_type: str = "bigint") -> Column:
    """Sum the elements of an array from left to right."""
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def collect_in_order(value_col: str, by: str) -> Column:
    """Aggregate ``value_col`` into an array sorted by the column ``by``. Use only on groups of bounded size."""
    return F.sort_array(F.collect_list(F.struct(by, value_col)))[value_col]


def positions_where(
    items: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the 0-based indices at which ``predicate(element, index)`` is true."""
    return F.array_compact(
        F.transform(items, lambda item, idx: F.when(predicate(item, idx), idx))
    )


def start_offsets(sizes: Column) -> Column:
    """Return the start offsets of consecutive, non-empty segments, given their sizes."""
    segment_positions = F.flatten(
        F.transform(sizes, lambda size: F.sequence(F.lit(1), size))
    )
    return positions_where(segment_positions, lambda position, _: position == 1)


def sort_by(items: Column, key: Callable[[Column], Column]) -> Column:
    """Sort an array in ascending order of ``key(element)``. The sort is stable."""
    return F.sort_array(
        F.transform(
            items, lambda item, idx: F.struct(key(item), idx, item.alias("item"))
        )
    )["item"]


def with_rank(items: Column, field_name: str = "rank") -> Column:
    """Add each struct's 1-based position as a field."""
    return F.transform(items, lambda item, idx: item.withField(field_name, idx + 1))


def split_runs(
    items: Column, is_same_run: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into runs, starting a new one wherever ``is_same_run(previous, current)`` is false."""

    def split_array(items: Column) -> Column:
        def slice_run(starts: Column, start: Column, run_idx: Column) -> Column:
            end = F.coalesce(F.get(starts, run_idx + 1), F.size(items))
            return F.slice(items, start + 1, end - start)

        return bind(
            positions_where(
                items,
                lambda item, idx: (idx == 0)
                | ~is_same_run(F.get(items, idx - 1), item),
            ),
            lambda starts: F.transform(
                starts, lambda start, run_idx: slice_run(starts, start, run_idx)
            ),
        )

    return bind(items, split_array)


def group_by(items: Column, key: Callable[[Column], Column]) -> Column:
    """Group elements into one array per non-null ``key(element)``, preserving their order within each group."""
    return split_runs(
        sort_by(items, key), lambda previous, current: key(previous) == key(current)
    )

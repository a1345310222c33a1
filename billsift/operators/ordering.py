"""Window functions that scale to groups of any size.

A standard window sorts each group in a single task. This module instead range-partitions a hot
group, or a whole table, into ordered blocks. Each block is evaluated independently, then adjusted
by a carry value from the other blocks in its group, which needs only one summary row per block.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from billsift.functions.money import Money
from billsift.operators.skew import Groups, lookup_join
from billsift.operators.staging import stage

_BLOCK = "_block"
_FIRST = "_first_in_block"
_LAST = "_last_in_block"
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing

SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per block and then merged."""

    within: Callable[[WindowSpec], Column]
    """Computes the local value over the given window."""
    summary: Column
    """The per-block aggregate shared with the other blocks."""
    carried: Callable[[Column, WindowSpec], Column]
    """Computes a block's carry value from the block summaries of its group."""
    combine: Callable[[Column, Column], Column]
    """Merges the local value and the carry value into the final result."""


def position() -> WindowMeasure:
    """Return a measure for the 1-based row number within each group."""
    return WindowMeasure(
        within=lambda rows: row_number().over(rows).cast("long"),
        summary=count("*"),
        carried=lambda counts, window: _sum_or_zero(
            counts, window.rowsBetween(_START, -1)
        ),
        combine=lambda local, carry: local + carry,
    )


def group_size() -> WindowMeasure:
    """Return a measure for the row count of each group."""
    return WindowMeasure(
        within=lambda rows: count("*").over(rows.rowsBetween(_START, _END)),
        summary=count("*"),
        carried=lambda counts, window: _sum_or_zero(
            counts, window.rowsBetween(_START, _END)
        ),
        combine=lambda _, total: total,
    )


def running_sum(column: str, money: Money | None = None) -> WindowMeasure:
    """Return a measure for the inclusive cumulative sum of an integer or ``money`` column."""
    sum_fn, add_fn = (money.sum, money.add) if money else (_sum_or_zero, operator.add)
    return WindowMeasure(
        within=lambda rows: sum_fn(column, rows.rowsBetween(_START, 0)),
        summary=sum_fn(column),
        carried=lambda sums, window: sum_fn(sums, window.rowsBetween(_START, -1)),
        combine=add_fn,
    )


def group_sum(column: str, money: Money | None = None) -> WindowMeasure:
    """Return a measure for the group total of an integer or ``money`` column."""
    sum_fn = money.sum if money else _sum_or_zero
    return WindowMeasure(
        within=lambda rows: sum_fn(column, rows.rowsBetween(_START, _END)),
        summary=sum_fn(column),
        carried=lambda sums, window: sum_fn(sums, window.rowsBetween(_START, _END)),
        combine=lambda _, total: total,
    )


def preceding_max(column: str) -> WindowMeasure:
    """Return a measure for the maximum over all preceding rows, or null if none has a value."""
    return WindowMeasure(
        within=lambda rows: F.max(column).over(rows.rowsBetween(_START, -1)),
        summary=F.max(column),
        carried=lambda block_max, window: F.max(block_max).over(
            window.rowsBetween(_START, -1)
        ),
        combine=greatest,
    )


def lag_value(column: str) -> WindowMeasure:
    """Return a measure for the previous row's value, or null for a group's first row."""
    return WindowMeasure(
        within=lambda rows: lag(column).over(rows),
        summary=F.max(when(col(_LAST), col(column))),
        carried=lambda last_value, window: lag(last_value).over(window),
        combine=lambda local, carry: when(col(_FIRST), carry).otherwise(local),
    )


def lead_value(column: str) -> WindowMeasure:
    """Return a measure for the next row's value, or null for a group's last row."""
    return WindowMeasure(
        within=lambda rows: lead(column).over(rows),
        summary=F.max(when(col(_FIRST), col(column))),
        carried=lambda first_value, window: lead(first_value).over(window),
        combine=lambda local, carry: when(col(_LAST), carry).otherwise(local),
    )


def with_group_windows(
    rows: DataFrame, groups: Groups, order: SortOrder, **measures: WindowMeasure
) -> DataFrame:
    """Add a column for each measure, computed within each group in the given order."""
    if not groups.skewed:
        return _apply_window(rows, groups.keys, order, measures)
    regular_df, hot_df = groups.split(stage(rows))
    return _apply_window(regular_df, groups.keys, order, measures).unionByName(
        _apply_blockwise_window(hot_df, groups.keys, order, measures)
    )


def with_global_windows(
    rows: DataFrame, order: SortOrder, **measures: WindowMeasure
) -> DataFrame:
    """Add a column for each measure, computed over all rows in the given order."""
    single_group_df = rows.withColumn("_table", lit(0))
    return _apply_blockwise_window(single_group_df, ["_table"], order, measures).drop(
        "_table"
    )


def top_ranked(rows: DataFrame, order: SortOrder, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows with a leading 1-based rank. Each task emits at most ``n`` rows."""
    top_df = rows.orderBy(*order).limit(n)
    return top_df.select(row_number().over(Window.orderBy(*order)).alias(rank_col), "*")


def _apply_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )


def _apply_blockwise_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    block_keys = [*keys, _BLOCK]
    block_window = Window.partitionBy(*block_keys).orderBy(*order)
    # Range partition boundaries are nondeterministic, so materialize the block assignments.
    blocks_df = stage(
        rows.repartitionByRange(*keys, *order)
        .withColumn(_BLOCK, spark_partition_id())
        .withColumns(
            {
                _FIRST: lag(lit(False), default=True).over(block_window),
                _LAST: lead(lit(False), default=True).over(block_window),
                **{
                    name: measure.within(block_window)
                    for name, measure in measures.items()
                },
            }
        )
    )

    carries = {f"_carry_{name}": measure for name, measure in measures.items()}
    carry_window = Window.partitionBy(*keys).orderBy(_BLOCK)
    carry_df = (
        blocks_df.groupBy(*block_keys)
        .agg(*(measure.summary.alias(name) for name, measure in carries.items()))
        .withColumns(
            {name: m.carried(col(name), carry_window) for name, m in carries.items()}
        )
    )
    return lookup_join(blocks_df, carry_df, block_keys).select(
        *rows.columns,
        *(
            measure.combine(col(name), col(f"_carry_{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )


def _sum_or_zero(values: Column | str, over: WindowSpec | None = None) -> Column:
    return coalesce(F.sum(values) if over is None else F.sum(values).over(over), lit(0))

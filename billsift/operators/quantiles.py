"""Exact order statistics computed from value counts, without collecting any group's values."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from billsift.operators.ordering import group_sum, running_sum, with_group_windows
from billsift.operators.skew import Groups


def medians(df: DataFrame, groups: Groups, value_col: str) -> DataFrame:
    """Return each group's ``size`` and ``median``, given a ``count`` per group and value.

    The median of an even number of values is the mean of the middle two.
    """
    median = (col("lower") + col("upper")) * lit(Decimal("0.5"))
    return middle_values(df, groups, value_col).select(
        *groups.keys, "size", median.alias("median")
    )


def middle_values(df: DataFrame, groups: Groups, value_col: str) -> DataFrame:
    """Return each group's ``size`` and its ``lower`` and ``upper`` medians, which may be equal."""
    twice_cumulative_count = 2 * col("_reached")
    size = col("_size")
    return _group_cumulative_counts(df, groups, value_col).agg(
        F.max(size).alias("size"),
        _min_value_where(value_col, twice_cumulative_count >= size).alias("lower"),
        _min_value_where(value_col, twice_cumulative_count > size).alias("upper"),
    )


def percentiles(
    df: DataFrame, groups: Groups, value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Return each group's ``size`` and named percentiles, given a ``count`` per group and value.

    Uses the nearest-rank method: the value at ascending rank ``ceil(percent / 100 * size)``.
    """
    cumulative_count = col("_reached")
    size = col("_size")
    return _group_cumulative_counts(df, groups, value_col).agg(
        F.max(size).alias("size"),
        *(
            _min_value_where(value_col, 100 * cumulative_count >= percent * size).alias(
                name
            )
            for name, percent in percents.items()
        ),
    )


def _group_cumulative_counts(df: DataFrame, groups: Groups, value_col: str):
    cumulative_df = with_group_windows(
        df, groups, [value_col], _reached=running_sum("count"), _size=group_sum("count")
    )
    return cumulative_df.groupBy(*groups.keys)


def _min_value_where(value_col: str, condition: Column) -> Column:
    return F.min(when(condition, col(value_col)))

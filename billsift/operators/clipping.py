"""Sigma clipping: iteratively remove outliers relative to the mean of the remaining amounts.

The remaining amounts always form an interval, and each pass needs only their count, sum and sum of
squares. Exact arithmetic is used wherever rounding could affect the result, so amounts on a
clipping boundary are classified correctly.
"""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    signum,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from billsift.functions.amounts import (
    last_digit_exponent,
    format_shortest_double,
    significant_digits,
)
from billsift.operators.skew import Groups, null_safe_join
from billsift.operators.staging import stage

# Exact amounts are fixed-point integers, in units of the smallest decimal place a double can have.
_DECIMAL_PLACES = 325
_MAX_FLOAT = np.finfo(float).max.item()
# Fall back to exact arithmetic within this distance of a boundary, relative to the largest amount.
_ROUNDING_TOLERANCE = 1e-9
_SPLIT_BASE = 10**9

_STATS_SCHEMA = "size long, kept long, mean double, passes long"


def clipped_means(counts_df: DataFrame, groups: Groups, sigmas: int = 3) -> DataFrame:
    """Return each group's ``size``, ``kept`` count, clipped ``mean`` and number of ``passes``.

    ``counts_df`` must be materialized, with one ``count`` per group and ``amount`` (a double). Only
    passes that remove outliers are counted. Each regular group is clipped to convergence in one
    task. Hot groups stay distributed, and each pass aggregates only the amounts it removes.
    """
    if not groups.skewed:
        return _clip_in_tasks(counts_df, groups.keys, sigmas)
    # Only the listed hot groups are few enough to collect their statistics on the driver.
    regular_df, hot_df = replace(groups, unlisted_slices=1).split(counts_df)
    hot_stats_df = _clip_hot_groups(stage(hot_df), groups.keys, sigmas)
    return _clip_in_tasks(regular_df, groups.keys, sigmas).unionByName(hot_stats_df)


class _ClippingState:
    """A group's current clipping interval, and the count, sum and sum of squares within it."""

    def __init__(self, count: int, total: int, squares: int):
        self.size, self.passes = count, 0
        self.kept = count
        self.total = total
        self.squares = squares
        self.interval = -_MAX_FLOAT, _MAX_FLOAT

    def narrow(self, sigmas: int) -> tuple[float, float]:
        """Narrow the interval to within ``sigmas`` sample standard deviations of the mean."""
        n, total, (low, high) = self.kept, self.total, self.interval
        scaled_radius = math.isqrt(
            sigmas**2 * n * (n * self.squares - total**2) // max(n - 1, 1)
        )
        low = -_floor_amount((scaled_radius - total) // n, -low)
        self.interval = low, _floor_amount((total + scaled_radius) // n, high)
        return self.interval

    def remove(self, count: int, total: int, squares: int) -> None:
        """Subtract the moments of one pass's outliers and increment the pass count."""
        self.kept -= count
        self.total -= total
        self.squares -= squares
        self.passes += 1

    def figures(self) -> tuple[int, int, float, int]:
        """Return the group's statistics as ``(size, kept, mean, passes)``."""
        return (
            self.size,
            self.kept,
            self.total / (self.kept * 10**_DECIMAL_PLACES),
            self.passes,
        )


def _units(amount: float) -> int:
    return int(Fraction(repr(amount)) * 10**_DECIMAL_PLACES)


def _floor_amount(units: int, limit: float) -> float:
    """Return the largest amount that exceeds neither the fixed-point ``units`` nor ``limit``."""
    nearest = min(units, _units(limit)) / 10**_DECIMAL_PLACES
    return nearest if _units(nearest) <= units else math.nextafter(nearest, -math.inf)


def _clip_in_tasks(counts_df: DataFrame, keys: Sequence[str], sigmas: int) -> DataFrame:
    @arrow_udf(_STATS_SCHEMA)
    def clip_batch(histograms: pa.Array) -> pa.Array:
        amounts, weights = (
            field.to_numpy() for field in histograms.flatten().flatten()
        )
        offsets = histograms.offsets.to_numpy() - histograms.offsets[0].as_py()
        stats, needs_exact = _clip_vectorized(amounts, weights, offsets, sigmas)
        for group_id in np.flatnonzero(needs_exact):
            span = slice(offsets[group_id], offsets[group_id + 1])
            for column, value in zip(
                stats, _clip_exactly(amounts[span], weights[span], sigmas)
            ):
                column[group_id] = value
        return pa.StructArray.from_arrays(stats, ["size", "kept", "mean", "passes"])

    histogram = sort_array(collect_list(struct("amount", "count")))
    stats_df = (
        counts_df.repartition(*keys)
        .groupBy(*keys)
        .agg(clip_batch(histogram).alias("clipped"))
    )
    return stats_df.select(*keys, "clipped.*")


def _clip_vectorized(
    amounts: np.ndarray, counts: np.ndarray, offsets: np.ndarray, sigmas: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Clip a batch of groups in floating point, flagging those that need exact arithmetic."""
    starts = offsets[:-1]
    group_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    sizes = np.add.reduceat(counts, starts)
    passes = np.zeros_like(sizes)
    needs_exact = np.zeros(len(sizes), bool)
    while True:
        is_kept = counts > 0
        n_kept = np.add.reduceat(counts, starts)
        max_abs = np.maximum.reduceat(np.abs(amounts) * is_kept, starts)
        scale = np.where(max_abs > 0, max_abs, 1)
        scaled = amounts * is_kept / scale[group_ids]
        mean = np.add.reduceat(counts * scaled, starts) / n_kept
        deviation = np.abs(scaled - mean[group_ids])
        variance = np.add.reduceat(counts * deviation**2, starts) / np.maximum(
            n_kept - 1, 1
        )
        excess = deviation - sigmas * np.sqrt(variance)[group_ids]
        has_variance = np.add.reduceat(is_kept, starts) > 1
        near_boundary = np.logical_or.reduceat(
            is_kept & (np.abs(excess) < _ROUNDING_TOLERANCE), starts
        )
        has_cancellation = 1e4 * np.abs(mean) * n_kept < np.add.reduceat(
            counts * np.abs(scaled), starts
        )
        needs_exact |= has_variance & (near_boundary | has_cancellation)
        is_outlier = is_kept & (excess > 0) & (has_variance & ~needs_exact)[group_ids]
        if not is_outlier.any():
            return [sizes, n_kept, mean * scale, passes], needs_exact
        passes += np.logical_or.reduceat(is_outlier, starts)
        counts = counts * ~is_outlier


def _clip_exactly(amounts: np.ndarray, counts: np.ndarray, sigmas: int) -> tuple:
    """Clip one group with exact integer arithmetic. ``amounts`` must be sorted ascending."""
    amounts = amounts.tolist()
    moments = [
        (n, n * x, n * x**2) for x, n in zip(map(_units, amounts), counts.tolist())
    ]
    state = _ClippingState(*map(sum, zip(*moments)))
    prev_start = 0
    prev_end = len(amounts)
    while True:
        low, high = state.narrow(sigmas)
        start = bisect_left(amounts, low)
        end = bisect_right(amounts, high)
        outlier_moments = moments[prev_start:start] + moments[end:prev_end]
        if not outlier_moments:
            return state.figures()
        state.remove(*map(sum, zip(*outlier_moments)))
        prev_start, prev_end = start, end


def _clip_hot_groups(df: DataFrame, keys: Sequence[str], sigmas: int) -> DataFrame:
    """Clip hot groups with state on the driver. They are few, and each needs only a few numbers."""

    def create_group_df(ddl: str, rows: list[tuple]) -> DataFrame:
        schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(ddl)])
        return df.sparkSession.createDataFrame(
            pa.table(list(zip(*rows)), schema.names), schema
        )

    states = {
        key: _ClippingState(*moments) for key, moments in _moments(df, keys).items()
    }
    bounds_ddl = ", ".join(
        f"{name} double" for name in ("old_low", "old_high", "low", "high")
    )
    in_old_bounds = col("amount").between(col("old_low"), col("old_high"))
    in_new_bounds = col("amount").between(col("low"), col("high"))
    active = states
    while active:
        bounds = [
            (*key, *state.interval, *state.narrow(sigmas))
            for key, state in active.items()
        ]
        joined_df = null_safe_join(
            df, broadcast(create_group_df(bounds_ddl, bounds)), keys, "inner"
        )
        outlier_moments = _moments(
            joined_df.where(in_old_bounds & ~in_new_bounds), keys
        )
        for key, moments in outlier_moments.items():
            states[key].remove(*moments)
        active = {key: states[key] for key in outlier_moments}
    return create_group_df(
        _STATS_SCHEMA, [(*key, *state.figures()) for key, state in states.items()]
    )


def _moments(counts_df: DataFrame, keys: Sequence[str]) -> dict[tuple, list[int]]:
    """Collect each group's count, sum and sum of squares, in fixed-point units.

    Amounts are summed separately for each last-digit exponent. Squares would still overflow Spark's
    decimal type, so the digits are split into high and low halves whose products fit.
    """
    text = col("text")
    digits = significant_digits(text).try_cast("long") * signum("amount").cast("long")
    low = pmod(digits, lit(_SPLIT_BASE))
    high = call_function("div", digits - low, lit(_SPLIT_BASE))
    terms = (lit(1), digits, high * high, high * low, low * low)
    sums = (
        coalesce(F.sum(t.cast("decimal(18,0)") * col("count")), lit(0)) for t in terms
    )
    by_exponent = counts_df.withColumn(
        "text", format_shortest_double(col("amount"))
    ).groupBy(struct(*keys), last_digit_exponent(text))
    moments = defaultdict(lambda: [0, 0, 0])
    for key, exponent, *term_sums in by_exponent.agg(*sums).collect():
        (count, total, high_sq, cross, low_sq), scale = map(int, term_sums), 10 ** (
            exponent + _DECIMAL_PLACES
        )
        partial = (
            count,
            total * scale,
            ((high_sq * _SPLIT_BASE + 2 * cross) * _SPLIT_BASE + low_sq) * scale**2,
        )
        moments[tuple(key)] = list(map(sum, zip(moments[tuple(key)], partial)))
    return moments

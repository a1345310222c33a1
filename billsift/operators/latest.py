"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return each key's latest row by ``order``, plus ``aggregates`` over all rows of that key.

    Nulls sort lowest. The remaining columns break ties, so the result is independent of row order.
    Map-side aggregation means a key with many versions shuffles only one row per task.
    """
    tiebreak_cols = [name for name in rows.columns if name not in (*keys, *order)]
    latest_df = rows.groupBy(*keys).agg(
        F.max(struct(*order, *tiebreak_cols)).alias("_latest"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    output_cols = (name if name in keys else f"_latest.{name}" for name in rows.columns)
    return latest_df.select(*output_cols, *aggregates)

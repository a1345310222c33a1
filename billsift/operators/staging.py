"""Materialization of intermediate results.

Staged DataFrames are written as Parquet to the shared folder. Unlike caching, this survives
executor loss, truncates the lineage of iterative jobs and gives the optimizer accurate sizes.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from billsift.storage import ScratchFolder

_SCOPED_SCRATCH_FOLDER: ContextVar[ScratchFolder | None] = ContextVar(
    "short_lived_stages", default=None
)


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block when it exits, rather than at application shutdown.

    This keeps a long-running job from filling the shared folder. DataFrames staged in the block
    must not be used after it exits.
    """
    folder = ScratchFolder(spark)
    token = _SCOPED_SCRATCH_FOLDER.set(folder)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_FOLDER.reset(token)
        folder.discard()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet in the shared folder and read it back."""
    spark = rows.sparkSession
    path = (_SCOPED_SCRATCH_FOLDER.get() or ScratchFolder(spark)).new_path()
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage the DataFrame and collect its row count (``rows``) and the aggregates in one pass."""
    observation = Observation()
    metrics = (
        expr.alias(name) for name, expr in {"rows": count("*"), **aggregates}.items()
    )
    staged = stage(rows.observe(observation, *metrics))
    return staged, observation.get

"""Concurrent writes to multiple sinks."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from billsift import storage
from billsift.sinks.folders import replace_folder

Result = TypeVar("Result")


class SinkError(RuntimeError):
    """Raised when one or more sinks fail; ``failures`` maps sink names to their exceptions."""

    def __init__(self, failures: Mapping[str, BaseException]):
        super().__init__(
            "; ".join(f"sink '{name}' failed: {e}" for name, e in failures.items())
        )
        self.failures = dict(failures)


def fan_out(
    spark: SparkSession, writers: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run the writers as concurrent Spark jobs, wait for all, and return their results by name.

    Raises ``SinkError`` if any write fails. Successful writes are not rolled back.
    """
    with ThreadPoolExecutor(max_workers=max(len(writers), 1)) as pool:
        # Each thread gets its own copy of the caller's job group and other local properties.
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(writer)
            )
            for name, writer in writers.items()
        }
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if failures:
        raise SinkError(failures) from next(iter(failures.values()))
    return {name: future.result() for name, future in futures.items()}


def replace_folders(
    out_dir: str, outputs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite the named folders in ``out_dir`` concurrently and return the stored DataFrames."""
    writers = {
        name: partial(replace_folder, df, storage.join(out_dir, name))
        for name, df in outputs.items()
    }
    return fan_out(next(iter(outputs.values())).sparkSession, writers)

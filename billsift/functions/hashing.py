"""Deterministic row hashes and identifiers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    isnull,
    lit,
    md5,
    regexp_replace,
    struct,
    xxhash64,
)


def fingerprint(*cols: Column | str) -> Column:
    """Return a 128-bit hash (a ``high``/``low`` struct) to shuffle in place of long values.

    Unlike plain ``xxhash64``, the hash depends on which columns are null.
    """
    parts = [part for col in cols for part in (isnull(col), col)]
    return struct(
        *(xxhash64(lit(field), *parts).alias(field) for field in ("high", "low"))
    )


def name_based_uuid(*cols: Column | str) -> Column:
    """Build a version 3 UUID from the non-null values, so resent messages have the same key."""
    digest = md5(concat_ws("\x1f", *cols))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )

"""Cast invoice columns to their expected types. Already typed columns pass through unchanged."""

from collections import Counter
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

from billsift.functions.amounts import parse_amount
from billsift.functions.dates import parse_date
from billsift.schema import AMOUNT_FIELDS, DATE_FIELDS, FIELDS


class SchemaError(ValueError):
    """Raised when an invoice field is missing or duplicated in the input."""


def conform_to_schema(rows: DataFrame, keep_extra: bool = False) -> DataFrame:
    """Select the 17 invoice fields case-insensitively, in schema order, with amounts as doubles."""
    name_counts = Counter(name.lower() for name in rows.columns)
    invalid_fields = [name for name in FIELDS if name_counts[name] != 1]
    if invalid_fields:
        raise SchemaError(
            f"invoice fields missing or repeated: {', '.join(invalid_fields)}"
        )
    df = rows.toDF(
        *(name.lower() if name.lower() in FIELDS else name for name in rows.columns)
    )
    extra_cols = [
        _quote_identifier(name)
        for name in df.columns
        if keep_extra and name not in FIELDS
    ]
    return cast_amounts(df.select(*FIELDS, *extra_cols))


def cast_amounts(rows: DataFrame) -> DataFrame:
    """Parse string amount fields as doubles, leaving all other columns unchanged."""
    return rows.withColumns(_parse_string_fields(rows, AMOUNT_FIELDS, parse_amount))


def typed(rows: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, parsing amount fields as doubles and date fields as dates."""
    rows = rows.select(*columns)
    parsed = _parse_string_fields(
        rows, AMOUNT_FIELDS, parse_amount
    ) | _parse_string_fields(rows, DATE_FIELDS, parse_date)
    return evaluate_once(rows, **parsed).select(*columns) if parsed else rows


def amount_column(rows: DataFrame, field: str) -> Column:
    """Return an amount field as a double column."""
    return _parse_string_fields(rows, [field], parse_amount).get(field, col(field))


def date_column(rows: DataFrame, field: str) -> Column:
    """Return a date field as a date column, for use alongside the original field."""
    return _parse_string_fields(rows, [field], parse_date).get(field, col(field))


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that downstream filters do not recompute them.

    The optimizer inlines an expression into every filter that references it. A generator prevents
    this while still allowing predicate pushdown on the other columns.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    computed = struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select(*passthrough_cols, inline(array(computed)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _parse_string_fields(
    rows: DataFrame, fields: Iterable[str], parse: Callable[[Column], Column]
) -> dict[str, Column]:
    dtypes = dict(rows.dtypes)
    return {name: parse(col(name)) for name in fields if dtypes.get(name) == "string"}


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"

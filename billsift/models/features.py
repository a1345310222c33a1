"""Invoice features that are available at the time of receipt."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    datediff,
    floor,
    least,
    lit,
    log,
    month,
    when,
)

from billsift.operators.fields import typed
from billsift.schema import (
    INVOICE_DATE,
    MATCH_STATUS,
    INVOICE_NUMBER,
    PAYER,
    RECEIVED_DATE,
    TOTAL,
    VENDOR,
)

# By default, models are trained on invoices received before this date.
DEFAULT_CUTOFF = "2024-01-01"

FEATURE_SEPARATOR = "\x1f"


def received_before(cutoff: str) -> Column:
    """Return whether the receipt date is before ``cutoff`` (YYYY-MM-DD), or false if it is null."""
    return coalesce(col(RECEIVED_DATE) < lit(cutoff).cast("date"), lit(False))


def with_feature_tokens(
    invoices: DataFrame, *extra_fields: str, only: Sequence[str] = ()
) -> DataFrame:
    """Return invoices that have a receipt date, with ``extra_fields`` and a ``traits`` column.

    ``traits`` holds a few low-cardinality feature tokens, so the number of combinations is bounded
    regardless of input size. The features exclude the vendor and anything that happens after
    receipt. A model trained on the subset in ``only`` ignores the other features when scoring.
    """
    feature_cols = {
        "payer": [PAYER],
        "match": [MATCH_STATUS],
        "payer_match": [PAYER, MATCH_STATUS],
        "month": [month(RECEIVED_DATE)],
        "lag": [lag_bucket()],
        "amount": [log_bucket(col(TOTAL), base=4, bands=9)],
    }
    tokens = concat_ws(
        FEATURE_SEPARATOR,
        *(categorical_token(name, *feature_cols[name]) for name in only or feature_cols)
    )
    typed_invoices = typed(
        invoices,
        INVOICE_NUMBER,
        VENDOR,
        PAYER,
        MATCH_STATUS,
        INVOICE_DATE,
        RECEIVED_DATE,
        TOTAL,
        *extra_fields
    )
    return typed_invoices.where(col(RECEIVED_DATE).isNotNull()).withColumn(
        "traits", tokens
    )


def categorical_token(name: str, *values: Column | str) -> Column:
    """Encode a categorical feature as a string token, treating null as a separate category."""
    encoded_values = (coalesce(concat(lit("="), value), lit("?")) for value in values)
    return concat(lit(name), *encoded_values)


def lag_bucket() -> Column:
    """Bucket the days from invoice date to receipt on a log scale."""
    return log_bucket(datediff(RECEIVED_DATE, INVOICE_DATE), base=2, bands=10)


def log_bucket(value: Column, base: int, bands: int) -> Column:
    """Return a log-scale bucket from 0 to ``bands``, -1 for negative values, or null for null."""
    bucket = least(floor(log(float(base), value + 1)), lit(bands))
    return when(value < 0, -1).when(value >= 0, bucket)

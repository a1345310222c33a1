"""Serialization and parsing of topic messages: ``Invoice(invoiceno=17, pono=null, ...)``."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    when,
)

from billsift.functions.amounts import format_shortest_double
from billsift.schema import AMOUNT_FIELDS, FIELDS

# The message format that consumers of the topic expect. Values are not escaped.
RECORD_NAME = "Invoice"
FIELD_SEPARATOR = ", "
NULL_TEXT = "null"

# The parser delimits values with a control character plus a suffix. Occurrences of that character
# in the payload are escaped with a different suffix, so they cannot be mistaken for a delimiter.
_ESCAPE_CHAR = "\x1f"
_VALUE_END = _ESCAPE_CHAR + "e"
_ESCAPED_CONTROL_CHAR = _ESCAPE_CHAR + "c"


def serialize_payload(
    fields: Sequence[str] = FIELDS, record_name: str = RECORD_NAME
) -> Column:
    """Serialize the given columns of a row into a message payload."""
    parts = []
    for prefix, name in zip(_field_prefixes(fields, record_name), fields):
        text = (
            format_shortest_double(col(name))
            if name in AMOUNT_FIELDS
            else col(name).cast("string")
        )
        parts += [lit(prefix), coalesce(text, lit(NULL_TEXT))]
    return concat(*parts, lit(")"))


def is_invoice_payload(payload: Column) -> Column:
    """Check whether the payload matches the invoice message format; false for null."""
    return payload.isNotNull() & payload.rlike(f"(?s)^{_build_invoice_pattern()}")


def split_payload(payload: Column) -> Column:
    """Tokenize a payload in a single pass, for ``has_all_fields`` and ``payload_value``."""
    # Each value is followed by a delimiter; the last group is non-empty only if the format matched.
    replacement = _VALUE_END.join(f"${group}" for group in range(1, len(FIELDS) + 2))
    escaped = replace(payload, lit(_ESCAPE_CHAR), lit(_ESCAPED_CONTROL_CHAR))
    return split(
        regexp_replace(escaped, f"(?s)^(?:{_build_invoice_pattern()}|.*)", replacement),
        _VALUE_END,
    )


def has_all_fields(tokens: Column) -> Column:
    """Check whether the tokens from ``split_payload`` form a complete invoice message."""
    return tokens[len(FIELDS)].eqNullSafe(")")


def payload_value(tokens: Column, field: str) -> Column:
    """Extract a field from ``split_payload`` tokens; null for ``null`` or a malformed message."""
    token = tokens[FIELDS.index(field)]
    unescaped = replace(token, lit(_ESCAPED_CONTROL_CHAR), lit(_ESCAPE_CHAR))
    return when(has_all_fields(tokens) & (token != NULL_TEXT), unescaped)


def _build_invoice_pattern() -> str:
    """Build a regex with a capture group for each value and one for the closing parenthesis.

    A value ends at the first occurrence of the next field's prefix, which is checked at each comma.
    """
    first, *remaining = (
        re.escape(prefix) for prefix in _field_prefixes(FIELDS, RECORD_NAME)
    )
    value_groups = "".join(
        f"([^,]*+(?:(?!{prefix}),[^,]*+)*+){prefix}" for prefix in remaining
    )
    return rf"{first}{value_groups}(.*)(\))\z"


def _field_prefixes(fields: Sequence[str], record_name: str) -> list[str]:
    return [
        f"{record_name}({fields[0]}=",
        *(f"{FIELD_SEPARATOR}{name}=" for name in fields[1:]),
    ]

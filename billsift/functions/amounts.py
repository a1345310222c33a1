"""Amount parsing and formatting. Invalid input yields null, regardless of ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    length,
    lit,
    regexp_replace,
    rtrim,
    split_part,
    substring_index,
    translate,
    trim,
    when,
)

# A decimal with optional sign, exponent and surrounding whitespace. A plain cast would also accept
# "NaN", "Infinity", "12d" and hexadecimal floats.
PLAIN_DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"

# Accounting format: "1,234.50", "$-3", and "(12.00)" for a negative amount.
DIGITS_PATTERN = r"(?:\d{1,3}(?:,\d{3})++|\d++)(?:\.\d++)?"
ACCOUNTING_AMOUNT_PATTERN = (
    rf"^ *+(?:\$?-?{DIGITS_PATTERN}|\(\$?{DIGITS_PATTERN}\)) *+\z"
)


def parse_amount(text: Column) -> Column:
    """Parse a plain, finite decimal string as a double."""
    return _parse_finite_number(text, text.rlike(PLAIN_DECIMAL_PATTERN))


def parse_accounting_amount(text: Column) -> Column:
    """Parse an amount as a double, allowing a dollar sign, thousands separators and parentheses."""
    return _parse_finite_number(
        translate(text, "()$,", "-"), text.rlike(ACCOUNTING_AMOUNT_PATTERN)
    )


def format_shortest_double(amount: Column) -> Column:
    """Format a double in JVM notation, using the shortest representation that round-trips.

    Before Java 19, scientific notation can have extra digits: 2.0E23 is 1.9999999999999998E23.
    """
    jvm_text = amount.cast("string")
    candidates = (
        format_string(f"%.{precision}E", amount) for precision in (14, 15, 16)
    )
    lossless = (when(text.try_cast("double") == amount, text) for text in candidates)
    shortest = coalesce(*lossless, jvm_text)
    trimmed = regexp_replace(shortest, r"(?<=\d)0*E\+?(-?)0*", "E$1")
    return when((length(jvm_text) > 18) & jvm_text.contains("E"), trimmed).otherwise(
        jvm_text
    )


def significant_digits(text: Column) -> Column:
    """Extract the mantissa digits of a numeric string, without leading or trailing zeros."""
    return trim(translate(substring_index(text, "E", 1), "-.", ""), lit("0"))


def last_digit_exponent(text: Column) -> Column:
    """Return the base-10 exponent of the last digit in ``significant_digits``."""
    mantissa = substring_index(text, "E", 1)
    exponent = coalesce(split_part(text, lit("E"), lit(2)).try_cast("int"), lit(0))
    trimmed_digits = rtrim(translate(mantissa, ".", ""), lit("0"))
    return exponent + length(substring_index(mantissa, ".", 1)) - length(trimmed_digits)


def _parse_finite_number(text: Column, is_valid: Column) -> Column:
    number = text.try_cast("double")
    return when(is_valid & (F.abs(number) < math.inf), number)

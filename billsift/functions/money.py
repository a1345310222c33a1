"""Exact money arithmetic for amounts of arbitrary precision and scale.

Amounts are stored as doubles, whose sums depend on the order of addition and so on partitioning.
Sums and comparisons therefore use the decimal values that the doubles represent, and only final
results are cast back to double.

``Money.of`` inspects the precision and scale of a DataFrame's amounts. Typical amounts fit in a
single Spark decimal. If any does not, each value becomes an array of decimals, one per 20-digit
band (a bignum limb). Both representations give the same results and use built-in aggregates.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    length,
    lit,
    lpad,
    ltrim,
    pmod,
    regexp_extract_all,
    repeat,
    reverse,
    rint,
    rtrim,
    substring_index,
    transform,
    try_divide,
    when,
    zip_with,
)

from billsift.functions.amounts import (
    last_digit_exponent,
    parse_amount,
    format_shortest_double,
    significant_digits,
)
from billsift.functions.binding import let
from billsift.schema import AMOUNT_FIELDS, FAILED_STATUSES, PAID_IN_FULL, STATUS, TOTAL

ColumnOrName = Column | str

# Spark never reduces a scale of six or less, so addition and integer multiplication do not lose
# decimal places.
_SCALE, _WHOLE_DIGITS = 6, 15
_DECIMAL_TYPE = f"decimal(38,{_SCALE})"
# Each band leaves 18 digits of headroom so that summing many rows does not overflow.
_BAND_DIGITS, _BAND = 20, "decimal(38,0)"
_WHOLE_CENTS_LIMIT = 1e13


def turnover_contribution() -> Column:
    """Return an invoice's signed turnover: its total if paid in full, negated if it failed."""
    status, total = col(STATUS), col(TOTAL)
    return when(status == PAID_IN_FULL, total).when(
        status.isin(*FAILED_STATUSES), -total
    )


class Money(ABC):
    """Operations on exact decimal values. Nulls propagate, except in ``sum``."""

    @staticmethod
    def of(df: DataFrame, *columns: str) -> "Money":
        """Choose an implementation for the columns: amount fields, doubles or ``text`` output."""
        texts = [_out_of_range_text(df, column) for column in columns]
        digits = significant_digits(col("text"))
        exponent = last_digit_exponent(col("text"))
        min_exponent, max_exponent = (
            df.select(explode(array(*texts)).alias("text"))
            .where(digits != "")
            .agg(F.min(exponent), F.max(exponent + length(digits)))
            .first()
        )
        if min_exponent is None or (
            min_exponent >= -_SCALE and max_exponent <= _WHOLE_DIGITS
        ):
            return _SingleDecimal()
        return _DecimalBands(min_exponent, max(max_exponent, _WHOLE_DIGITS))

    @abstractmethod
    def parse(self, text: ColumnOrName) -> Column:
        """Parse a string produced by ``Money.text`` into an exact value."""

    @abstractmethod
    def text(self, value: ColumnOrName) -> Column:
        """Serialize a value as a decimal string, the format used in persisted tables."""

    @abstractmethod
    def sum(self, value: ColumnOrName, window: WindowSpec | None = None) -> Column:
        """Sum values as an aggregate or over a window, returning zero if there are none."""

    @abstractmethod
    def add(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Add two values."""

    @abstractmethod
    def times(self, value: ColumnOrName, factor: ColumnOrName | int) -> Column:
        """Multiply a value by an integer."""

    @abstractmethod
    def sortable(self, value: ColumnOrName) -> Column:
        """Normalize a value so that it can be compared, sorted and grouped."""

    @abstractmethod
    def to_cents(self, value: ColumnOrName) -> Column:
        """Round a value half-up to cents and return it in sortable form."""

    @abstractmethod
    def remainder(self, value: ColumnOrName, modulus: Decimal) -> Column:
        """Return the non-negative remainder of ``value / modulus``. Both must be whole cents."""

    def exact(self, amount: ColumnOrName) -> Column:
        """Convert a double to the exact value of its shortest decimal representation."""
        amount = _to_column(amount)
        return self.parse(
            when(F.abs(amount) < math.inf, format_shortest_double(amount))
        )

    def constant(self, number: Decimal | int) -> Column:
        """Create an exact literal from a number within the single-decimal range."""
        return self.parse(lit(f"{Decimal(number):f}"))

    def total(self, amount: ColumnOrName) -> Column:
        """Aggregate a column of doubles into an exact sum."""
        return self.sum(self.exact(amount))

    def or_zero(self, value: ColumnOrName) -> Column:
        """Replace null with zero."""
        return coalesce(value, self.constant(0))

    def subtract(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Subtract ``right`` from ``left``."""
        return self.add(left, self.times(right, -1))

    def exceeds(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Check whether ``left`` is greater than ``right``."""
        return self.sortable(left) > self.sortable(right)

    def is_positive(self, value: ColumnOrName) -> Column:
        """Check whether a value is greater than zero."""
        return self.exceeds(value, self.constant(0))

    def exceeds_mean(
        self, value: ColumnOrName, total: ColumnOrName, count: ColumnOrName
    ) -> Column:
        """Check exactly whether a value exceeds a mean, even if the mean is a repeating decimal."""
        return self.exceeds(self.times(value, count), total)

    def distance(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Return the absolute difference of two values in sortable form."""
        differences = self.subtract(left, right), self.subtract(right, left)
        return greatest(*map(self.sortable, differences))

    def to_double(self, value: ColumnOrName) -> Column:
        """Convert a value to the nearest double."""
        return self.text(value).cast("double")

    def reported(self, value: ColumnOrName) -> Column:
        """Round a value half-up to cents and convert it to a double for reporting."""
        return self.to_double(self.to_cents(value))

    def mean(self, total: ColumnOrName, count: ColumnOrName) -> Column:
        """Compute the unrounded mean from an exact sum; null if the count is zero."""
        return try_divide(self.to_double(total), count)


class _SingleDecimal(Money):
    def parse(self, text: ColumnOrName) -> Column:
        return _to_column(text).cast(_DECIMAL_TYPE)

    def exact(self, amount: ColumnOrName) -> Column:
        # Fast path: whole cents skip the general cast, which converts via a string.
        amount = _to_column(amount)
        cents = rint(amount * 100).cast("long").cast("decimal(15,0)")
        from_cents = (cents * lit(Decimal("0.01"))).cast(_DECIMAL_TYPE)
        return when(_is_whole_cents(amount), from_cents).otherwise(
            amount.try_cast(_DECIMAL_TYPE)
        )

    def text(self, value: ColumnOrName) -> Column:
        return _to_column(value).cast("string")

    def sum(self, value: ColumnOrName, window: WindowSpec | None = None) -> Column:
        return _sum_or_zero(_to_column(value), window)

    def add(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        return _to_column(left) + _to_column(right)

    def times(self, value: ColumnOrName, factor: ColumnOrName | int) -> Column:
        return _to_column(value) * _to_column(factor)

    def sortable(self, value: ColumnOrName) -> Column:
        return _to_column(value)

    def to_cents(self, value: ColumnOrName) -> Column:
        return F.round(value, 2).cast(_DECIMAL_TYPE)

    def remainder(self, value: ColumnOrName, modulus: Decimal) -> Column:
        return pmod(value, self.constant(modulus))

    def to_double(self, value: ColumnOrName) -> Column:
        return _to_column(value).cast("double")


class _DecimalBands(Money):
    """Values as arrays of bands, most significant first. One band ends at the cents digit."""

    def __init__(self, min_exponent: int, max_exponent: int):
        self._below_cents = max(math.ceil((-2 - min_exponent) / _BAND_DIGITS), 0)
        self._lowest = -2 - self._below_cents * _BAND_DIGITS
        self._count = math.ceil((max_exponent - self._lowest) / _BAND_DIGITS)

    def parse(self, text: ColumnOrName) -> Column:
        def split_into_bands(text: Column) -> Column:
            zeros = repeat(lit("0"), last_digit_exponent(text) - self._lowest)
            digits = concat(significant_digits(text), zeros)
            padded = lpad(digits, self._count * _BAND_DIGITS, "0")
            bands = regexp_extract_all(padded, lit(f".{{{_BAND_DIGITS}}}"), 0)
            sign = when(text.startswith("-"), -1).otherwise(1)
            return self.times(bands.cast(f"array<{_BAND}>"), sign)

        return let(_to_column(text), split_into_bands)

    def text(self, value: ColumnOrName) -> Column:
        def format_value(magnitude: Column, is_negative: Column) -> Column:
            def format_band(band: Column, index: Column) -> Column:
                text = band.cast("string")
                return when(index == 0, text).otherwise(lpad(text, _BAND_DIGITS, "0"))

            digits = ltrim(array_join(transform(magnitude, format_band), ""), lit("0"))
            mantissa = rtrim(digits, lit("0"))
            exponent = (length(digits) - length(mantissa) + self._lowest).cast("string")
            formatted = concat(
                when(is_negative, "-").otherwise(""), mantissa, lit("E"), exponent
            )
            return when(digits == "", "0").otherwise(formatted)

        return self._by_size(value, format_value)

    def sum(self, value: ColumnOrName, window: WindowSpec | None = None) -> Column:
        return array(
            *(_sum_or_zero(_to_column(value)[i], window) for i in range(self._count))
        )

    def add(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        return zip_with(left, right, lambda x, y: x + y)

    def times(self, value: ColumnOrName, factor: ColumnOrName | int) -> Column:
        factors = array_repeat(_to_column(factor), self._count)
        return zip_with(value, factors, lambda band, factor: band * factor)

    def sortable(self, value: ColumnOrName) -> Column:
        """Propagate carries so that every band except the first is in ``[0, 10**_BAND_DIGITS)``."""
        radix = lit(Decimal(10**_BAND_DIGITS))

        def carry(acc: Column, band: Column) -> Column:
            remainder = pmod(acc[0], radix).cast(_BAND)
            with_carry = band + ((acc[0] - remainder) / radix).cast(_BAND)
            return concat(array(with_carry, remainder), F.slice(acc, 2, self._count))

        def propagate_carries(reversed_bands: Column) -> Column:
            return aggregate(
                F.slice(reversed_bands, 2, self._count),
                F.slice(reversed_bands, 1, 1),
                carry,
            )

        return let(reverse(value), propagate_carries)

    def to_cents(self, value: ColumnOrName) -> Column:
        if not self._below_cents:
            return self.sortable(value)

        def round_half_up(magnitude: Column, is_negative: Column) -> Column:
            plus_half_cent = self.sortable(
                self.add(magnitude, self.constant(Decimal("0.005")))
            )
            zeros = array_repeat(lit(0).cast(_BAND), self._below_cents)
            cents = concat(
                F.slice(plus_half_cent, 1, self._count - self._below_cents), zeros
            )
            return self.sortable(self.times(cents, when(is_negative, -1).otherwise(1)))

        return self._by_size(value, round_half_up)

    def remainder(self, value: ColumnOrName, modulus: Decimal) -> Column:
        modulus_cents = lit(Decimal(int(modulus * 100)))
        radix = lit(Decimal(10**_BAND_DIGITS))
        remainder_cents = aggregate(
            F.slice(self.sortable(value), 1, self._count - self._below_cents),
            lit(0).cast(_BAND),
            lambda acc, band: pmod(acc * radix + band, modulus_cents).cast(_BAND),
        )
        return self.parse(concat(remainder_cents.cast("string"), lit("E-2")))

    def mean(self, total: ColumnOrName, count: ColumnOrName) -> Column:
        def divide(text: Column, count: Column) -> Column:
            # The sum can overflow a double even when the mean does not.
            exponent = (substring_index(text, "E", -1).cast("int") - _BAND_DIGITS).cast(
                "string"
            )
            scaled_sum = concat_ws("E", substring_index(text, "E", 1), exponent).cast(
                "double"
            )
            return when(
                F.abs(text.cast("double")) < math.inf,
                try_divide(text.cast("double"), count),
            ).otherwise(try_divide(scaled_sum, count) * 10.0**_BAND_DIGITS)

        return zip_with(array(self.text(total)), array(count), divide)[0]

    def _by_size(
        self, value: ColumnOrName, func: Callable[[Column, Column], Column]
    ) -> Column:
        """Return ``func(magnitude, is_negative)``, with the value's magnitude in sortable form."""

        def apply_to_magnitude(signed: Column) -> Column:
            magnitude = when(
                signed[0] < 0, self.sortable(self.times(signed, -1))
            ).otherwise(signed)
            return let(magnitude, lambda magnitude: func(magnitude, signed[0] < 0))

        return let(self.sortable(value), apply_to_magnitude)


def _out_of_range_text(df: DataFrame, column: str) -> Column:
    """Return the value as a string, or null if a cheap check shows it fits a single decimal."""
    value = col(column)
    if dict(df.dtypes)[column] != "string":
        return when(
            ~_is_whole_cents(value) & (F.abs(value) < math.inf),
            format_shortest_double(value),
        )
    in_range = value.rlike(
        rf"\A-?\d{{0,{_WHOLE_DIGITS - _SCALE}}}+(?:\.\d{{0,{_SCALE}}}+)?\z"
    )
    return when(
        ~in_range,
        (
            format_shortest_double(parse_amount(value))
            if column in AMOUNT_FIELDS
            else value
        ),
    )


def _is_whole_cents(amount: Column) -> Column:
    return (F.abs(amount) < _WHOLE_CENTS_LIMIT) & (rint(amount * 100) / 100 == amount)


def _sum_or_zero(value: Column, window: WindowSpec | None) -> Column:
    return coalesce(
        F.sum(value) if window is None else F.sum(value).over(window), lit(0)
    )


def _to_column(value: ColumnOrName | int) -> Column:
    return col(value) if isinstance(value, str) else lit(value)

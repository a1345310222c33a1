"""Column expressions that locate e-mail addresses, IP addresses, card and phone numbers."""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from billsift.functions.binding import let
from billsift.llm.corpus import prefix_scan

_SPANS_TYPE = "array<struct<kind:string,start:int,end:int,value:string>>"


@dataclass(frozen=True)
class IdentifierType:
    """A type of identifier, detected by validating a regex's leftmost non-overlapping matches."""

    name: str
    pattern: str
    accepts: Callable[[Column], Column]
    canonical: Callable[[Column], Column]
    """Normalises a match so that different formats of the same value compare equal."""

    def spans(self, text: Column) -> Column:
        """Return each span's ``kind``, ``start``, ``end`` (code points) and canonical ``value``."""

        def build_span(match: Column, end: Column) -> Column:
            span = struct(
                lit(self.name), end - length(match), end, self.canonical(match)
            )
            return when(self.accepts(match), span)

        def locate_matches(matches: Column) -> Column:
            gaps = F.slice(split(text, self.pattern), 1, size(matches))
            lengths = zip_with(
                gaps, matches, lambda gap, match: length(gap) + length(match)
            )
            ends = let(lengths, lambda lengths: prefix_scan(lengths, operator.add))
            spans = F.filter(
                zip_with(matches, ends, build_span), lambda span: span.isNotNull()
            )
            return when(size(matches) > 0, spans.cast(_SPANS_TYPE)).otherwise(array())

        return let(regexp_extract_all(text, lit(self.pattern), 0), locate_matches)


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def _is_ip(text: Column) -> Column:
    return forall(split(text, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(text: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return when(index % 2 == 0, digit).otherwise(
            digit * 2 % 10 + (digit >= 5).cast("int")
        )

    reversed_digits = regexp_extract_all(reverse(text), lit("[0-9]"), 0).cast(
        "array<int>"
    )
    checksum = aggregate(
        transform(reversed_digits, luhn_term), lit(0), lambda a, b: a + b
    )
    return length(_extract_digits(text)).between(12, 19) & (checksum % 10 == 0)


def _is_phone(text: Column) -> Column:
    return length(_extract_digits(text)).between(9, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching time
# linear and stack depth constant on runs of many thousands of letters or digits.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        lower,
    ),
    IdentifierType(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip, lambda text: text
    ),
    IdentifierType("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, _extract_digits),
    IdentifierType("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, _extract_digits),
)

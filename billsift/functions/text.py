"""Normalization, tokenization and fuzzy matching of names and other free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    least,
    length,
    levenshtein,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
)

_LETTER_OR_DIGIT = r"\p{L}\p{Nd}"

# Legal entity suffixes and similar endings, often omitted or entered inconsistently.
LEGAL_SUFFIXES = (
    "inc",
    "llc",
    "ltd",
    "limited",
    "co",
    "corp",
    "gmbh",
    "plc",
    "group",
    "partners",
)


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only spaces; null for null input."""
    return ltrim(text) == ""


def fold(name: Column | str) -> Column:
    """Lowercase a name and remove all non-alphanumeric characters."""
    return regexp_replace(lower(name), f"[^{_LETTER_OR_DIGIT}]+", "")


def normalize_company_name(name: Column | str) -> Column:
    """Lowercase a company name and remove its legal suffix and non-alphanumeric characters."""
    suffix_pattern = (
        rf"(?i)(?<=\P{{L}})(?:{'|'.join(LEGAL_SUFFIXES)})[^{_LETTER_OR_DIGIT}]*+\z"
    )
    return fold(regexp_replace(name, suffix_pattern, ""))


def is_fuzzy_match(left: Column, right: Column) -> Column:
    """Check whether the normalized names' edit distance is under 20% of the shorter length."""
    left = normalize_company_name(left)
    right = normalize_company_name(right)
    return 5 * levenshtein(left, right) < least(length(left), length(right))


def words(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase words. Null yields an empty array."""
    lowercased = lower(coalesce(text, lit("")))
    return array_distinct(
        regexp_extract_all(lowercased, lit(f"[{_LETTER_OR_DIGIT}]++"), 0)
    )


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams (three consecutive code points) in the text."""
    matches = regexp_extract_all(text, lit("(?s)(?=(...))."), 1)
    return array_distinct(matches)

"""Fuzz tests comparing the parsing expressions with pure Python reference implementations."""

import math
import random
import re
from datetime import date

from pyspark.sql.functions import array, col, transform, when

from billsift.functions import csv_text, payloads
from billsift.functions.amounts import parse_amount
from billsift.functions.dates import parse_date
from billsift.schema import FIELDS
from tests.support import payload_of, table


def damaged(samples, fragments, count=4000):
    """Yield samples mutated by randomly inserting fragments or replacing characters with them."""
    rng = random.Random(0)
    for _ in range(count):
        text = rng.choice(samples)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = text[:pos] + rng.choice(fragments) + text[pos + rng.randrange(2) :]
        yield text


def assert_expression_results(spark, expression, expected):
    df = table(spark, [(text,) for text in expected], "text string")
    actual = df.select(expression(col("text"))).toArrow().column(0).to_pylist()
    assert {
        t: value for t, value in zip(expected, actual) if value != expected[t]
    } == {}


def read_amount(text):
    stripped = text.strip(" \t\n\r\f\v")
    try:
        number = float(stripped)
    except ValueError:
        return None
    return (
        number
        if set(stripped) <= set("0123456789+-.eE") and math.isfinite(number)
        else None
    )


def read_date(text):
    for separator in "/-":
        parts = text.lstrip(" ").split(separator, 2)
        if len(parts) == 3 and all(
            re.fullmatch("[0-9]{1,2}", part) for part in parts[:2]
        ):
            year = re.match("[0-9]*", parts[2])[0]
            try:
                return (
                    date(int(year), int(parts[0]), int(parts[1]))
                    if len(year) == 4
                    else None
                )
            except ValueError:
                return None
    return None


def parse_payload(text):
    prefix = f"Invoice({FIELDS[0]}="
    if not (text.startswith(prefix) and text.endswith(")")):
        return None
    rest, values = text[len(prefix) : -1], []
    for name in FIELDS[1:]:
        value, separator, rest = rest.partition(f", {name}=")
        if not separator:
            return None
        values.append(value)
    return [None if value == "null" else value for value in [*values, rest]]


def test_parse_amount_matches_reference(spark):
    texts = damaged(["1234.50", "-.5", "+1.2E3", "7e30"], ["", *"09+-.eEdf_, \t\n ٣"])
    assert_expression_results(
        spark, parse_amount, {text: read_amount(text) for text in texts}
    )


def test_parse_date_matches_reference(spark):
    samples = ["02/29/2024", "1-2-2023", " 12/31/1999 10:00"]
    texts = damaged(samples, ["", *"0139/-+ T\n٣"])
    assert_expression_results(
        spark, parse_date, {text: read_date(text) for text in texts}
    )


def test_payload_parsing_matches_reference(spark):
    def extract_values(payload):
        entries = payloads.split_payload(payload)
        fields = (payloads.payload_value(entries, name) for name in FIELDS)
        return when(payloads.has_all_fields(entries), array(*fields))

    samples = [
        payload_of(dict.fromkeys(FIELDS, value))
        for value in (None, "", "some, long text")
    ]
    fragments = [
        "",
        ")",
        ",",
        "\n",
        "$1",
        "\\",
        "\x1f",
        "\x1fe",
        *(f", {name}=" for name in FIELDS),
    ]
    many_commas = payload_of(dict.fromkeys(FIELDS, "a, " * 20_000))
    expected = {
        text: parse_payload(text)
        for text in [*damaged(samples, fragments), many_commas]
    }
    assert_expression_results(spark, extract_values, expected)
    assert_expression_results(
        spark, payloads.is_invoice_payload, {t: bool(v) for t, v in expected.items()}
    )


def test_csv_values_round_trip(spark):
    rng, expected = random.Random(0), {}

    def format_cell(value):
        needs_quotes = set(value) & set(',"') or rng.random() < 0.2
        return '"' + value.replace('"', '\\"') + '"' if needs_quotes else value

    for _ in range(4000):
        sizes = [rng.randrange(4) for _ in range(rng.randrange(1, 6))]
        values = ["".join(rng.choices([*'a, ;"é', "\\x"], k=size)) for size in sizes]
        expected[",".join(map(format_cell, values))] = [
            value or None for value in values
        ]
    assert_expression_results(
        spark,
        lambda line: transform(csv_text.split_cells(line), csv_text.cell_value),
        expected,
    )

"""Tests for column expressions on hand-picked inputs, including synthetic malformed values."""

import uuid
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, months_between, transform

from billsift.functions import csv_text, dates
from billsift.functions.amounts import parse_accounting_amount, parse_amount
from billsift.functions.hashing import fingerprint, name_based_uuid
from billsift.functions.text import fold, is_blank, trigrams, words
from tests.support import timestamp_at_hour, table

pytestmark = pytest.mark.usefixtures("in_any_session")


def assert_function_results(spark, column_fn, expected, input_type="string"):
    df = table(spark, [(value,) for value in expected], f"value {input_type}")
    actual = df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()
    assert dict(zip(expected, actual)) == expected


def test_parse_amount_accepts_only_plain_decimals(spark):
    valid = {
        "12": 12,
        " 12.5\t\n": 12.5,
        "\x0b1\x0c": 1,
        "+.5": 0.5,
        "-5.": -5,
        "1.2E3": 1200,
    }
    invalid = [
        "1,234.50",
        "$12",
        "12d",
        "1f",
        "NaN",
        "Infinity",
        "0x1p3",
        "1e999",
        "1 2",
        ".",
    ]
    other_invalid = ["", "e5", "\u0661\u0662", "\u00a012", "\x0012", None]
    assert_function_results(
        spark, parse_amount, valid | dict.fromkeys(invalid + other_invalid)
    )


def test_parses_accounting_format_amounts(spark):
    valid = {"1,234.50": 1234.5, "$-3": -3, "(12.00)": -12, " ($1,000,000) ": -1e6}
    invalid = ["12,50", "1234,567", "-$3", "(-3)", "(3", "$", "1.", "N/A", "$5\n", None]
    assert_function_results(
        spark, parse_accounting_amount, valid | dict.fromkeys(invalid)
    )


def test_parse_date_uses_month_first_format(spark):
    valid = ["01/02/2020", "1/2/2020", "01-02-2020", "1-2-2020"]
    valid += ["  1/2/2020 10:00", "1/2/2020\nx"]
    invalid = ["13/01/2020", "02/30/2020", "02/29/1900", "0/1/2020", "01/02/0000"]
    unsupported = ["2020-01-02", "01/02-2020", "01/02/20", "01/02/20201"]
    unsupported += ["001/2/2020", "\t1/2/2020"]
    pre_gregorian = {"10/10/1582": date(1582, 10, 10), "1/1/0001": date(1, 1, 1)}
    expected = dict.fromkeys(valid, date(2020, 1, 2)) | pre_gregorian
    assert_function_results(
        spark,
        dates.parse_date,
        expected | dict.fromkeys([*invalid, *unsupported, "", None]),
    )


def test_is_late_matches_twelve_month_threshold_across_leap_cycle(spark):
    invoice_dates = [date(2019, 1, 1) + timedelta(n) for n in range(4 * 366)]
    date_pairs = [
        (day, day + timedelta(lag)) for day in invoice_dates for lag in range(363, 370)
    ]
    df = table(spark, date_pairs, "invoicedate date, invoicerecvddate date")
    expected_is_late = months_between("invoicerecvddate", "invoicedate") / 12 > 1
    assert df.where(dates.is_late() != expected_is_late).isEmpty()


def test_utc_date_ignores_session_time_zone(spark):
    expected = {
        timestamp_at_hour(0): date(2025, 1, 1),
        timestamp_at_hour(-0.0001): date(2024, 12, 31),
        timestamp_at_hour(-0.0001).replace(year=1960): date(1960, 12, 31),
    }
    assert_function_results(spark, dates.utc_date, expected, "timestamp")


def test_csv_lines_are_split_and_unquoted(spark):
    long_text = 'a,\\"' * 20_000
    expected = {
        "a,, b ,": ["a", None, " b ", None],
        '"a,b","","say \\"hi\\""': ["a,b", None, 'say "hi"'],
        'a\\b,"c\\d",5" nail': ["a\\b", "c\\d", '5" nail'],
        '1,"open, to the end': ["1", "open, to the end"],
        '"ends\\"': ['ends"'],
        f'"{long_text}",z': [long_text.replace("\\", ""), "z"],
    }
    assert_function_results(
        spark,
        lambda line: transform(csv_text.split_cells(line), csv_text.cell_value),
        expected,
    )


def test_detects_unclosed_quotes(spark):
    unclosed = ['"', 'a,"b', '"a","b,c', '"a\\"', 'x",' + '"a",' * 9_000 + '"b']
    closed = ["a", '""', '"a\\""', '"a",b"', 'a,"b,c",', '"a,","b"']
    expected = dict.fromkeys(unclosed, True) | dict.fromkeys(closed, False)
    assert_function_results(spark, csv_text.has_unclosed_quote, expected)


def test_text_normalization_and_tokenization(spark):
    assert_function_results(
        spark, fold, {"Café\u00a0Nord, 2²": "cafénord2", "Cafe\u0301": "cafe", " -": ""}
    )
    assert_function_results(
        spark,
        is_blank,
        {"": True, "  ": True, "\t": False, "\u00a0": False, None: None},
    )
    assert_function_results(
        spark, words, {"New roof, new (east)": ["new", "roof", "east"], None: []}
    )
    non_bmp_char = "\U00020000"
    assert_function_results(
        spark,
        trigrams,
        {"aaaa": ["aaa"], "ab": [], f"{non_bmp_char}abc": [f"{non_bmp_char}ab", "abc"]},
    )


def test_fingerprint_distinguishes_null_positions(spark):
    df = table(
        spark, [("a", None), (None, "a"), ("a", ""), ("", "a")], "x string, y string"
    )
    assert df.select(fingerprint("x", "y")).distinct().count() == 4


def test_name_based_keys_are_well_formed_uuids(spark):
    keys = [key for (key,) in spark.range(50).select(name_based_uuid("id")).collect()]
    assert len(set(keys)) == 50
    assert all(
        uuid.UUID(key).version == 3 and str(uuid.UUID(key)) == key for key in keys
    )

"""Tests for money arithmetic against exact fractions, on synthetic doubles of every magnitude."""

import math
import random
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from billsift.catalog import jobs
from billsift.definitions import load_sql_definitions
from billsift.functions.amounts import format_shortest_double
from billsift.functions.money import Money
from billsift.plans import screens
from tests.support import assert_matches_sql, invoice, table, update

INVOICE_TOTALS_BY_CASE = {
    "huge": ["4E25", "4E25", "0.01", "-8E25"],
    "over the sum": ["6e21", "7e21"],
    "one large": ["10", "30", "2e15"],
    "tiny": ["1e-13", "3e-13"],
    "last digit": ["0.3", "0.30000000000000004"],
    "eleventh place": ["1", "1.00000000002"],
    "flat and vast": ["1.7e308"] * 3,
    "whole range": ["1e300", "-1e300", "1e-300", "0.005", "-1e-290"],
    "printed long": ["2e23", "1e23", "3e23"],
}
# Jobs whose calculations on exact amounts go beyond summing and reporting.
MONEY_CALCULATION_JOBS = """
    above_average_flag_changes above_trailing_average audit_sample_monetary_unit
    credit_note_application month_end_turnover open_invoice_aging payables_roll_forward
    stream_running_average_alerts suspected_double_billing turnover_rollup vendor_amount_outliers
    vendor_monthly_turnover vendor_scorecard vendor_spend_concentration
""".split()


def round_to_cents(value):
    return Fraction(math.floor(abs(value) * 100 + Fraction(1, 2)), 100) * (
        -1 if value < 0 else 1
    )


def double(value):
    return float(Decimal(value.numerator) / value.denominator)


def everyday(draw):
    return Decimal(draw.randrange(-(10**9), 10**9)).scaleb(-draw.randrange(7))


def extreme(draw):
    return draw.uniform(-1, 1) * 10.0 ** draw.choice(
        [0, 1, 20, draw.randrange(-300, 300)]
    )


@pytest.mark.usefixtures("in_any_session")
@pytest.mark.parametrize("kind", [everyday, extreme])
def test_money_operations_are_exact(spark, kind):
    rng = random.Random(1)
    pairs = [(float(kind(rng)), float(kind(rng))) for _ in range(200)]
    pairs += [(1.005, -1.005), (-2.675, 0.0), (1.004999, 1.004999), (-0.004, 999.995)]
    df = table(spark, [*pairs, (None, math.nan)], "x double, y double")
    money = Money.of(df, "x", "y")
    x, y = money.exact("x"), money.exact("y")
    expressions = [
        money.subtract(money.times(x, 7), y),
        money.to_cents(x),
        money.distance(x, y),
        money.remainder(money.to_cents(y), Decimal("12.34")),
        money.parse(money.text(y)),
    ]
    *actual_rows, null_row = df.select(
        money.exceeds(x, y), *map(money.text, expressions)
    ).collect()
    assert set(null_row) == {None}
    for pair, (exceeds, *amount_strings) in zip(pairs, actual_rows):
        x, y = (Fraction(repr(amount)) for amount in pair)
        assert exceeds == (x > y)
        expected = [
            7 * x - y,
            round_to_cents(x),
            abs(x - y),
            round_to_cents(y) % Fraction("12.34"),
            y,
        ]
        assert list(map(Fraction, amount_strings)) == expected, pair


def test_doubles_format_as_shortest_round_trip_string(spark):
    expected = [
        "2.0E23",
        "-1.0E23",
        "2.82879384806159E17",
        "0.30000000000000004",
        "1.0E-5",
        "12.5",
    ]
    df = table(spark, [(float(text),) for text in expected], "amount double")
    assert [
        text for (text,) in df.select(format_shortest_double(col("amount"))).collect()
    ] == expected
    invoices_df = table(spark, [invoice("I", "V", "2e23")] * 50)
    assert screens.benford_fit(invoices_df).first().excess_digit == 2


def test_jobs_match_sql_when_amounts_span_multiple_bands(
    spark, awkward_dir, monkeypatch
):
    multi_band_money = Money.of(
        table(spark, [(4e25,), (1e-13,)], "amount double"), "amount"
    )
    monkeypatch.setattr(Money, "of", lambda *_: multi_band_money)
    with ThreadPoolExecutor(max_workers=6) as pool:
        results = pool.map(
            lambda name: jobs()[name](spark, awkward_dir).toArrow(),
            MONEY_CALCULATION_JOBS,
        )
        for name, result in zip(MONEY_CALCULATION_JOBS, results):
            assert_matches_sql(result, load_sql_definitions()[name], awkward_dir)

"""Check clipped means, outcome probabilities, samples and sketches against brute force and error bounds."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby, pairwise

import pytest

from billsift.definitions import with_shared_views
from billsift.plans import lifecycle, sampling, screens, sketches
from billsift.schema import UPDATE_SCHEMA
from tests.support import (
    assert_same_rows,
    invoice,
    collect_sorted_rows,
    run_sql,
    table,
    update,
)


def clipped(raw_totals):
    values, iterations = [Fraction(total) for total in raw_totals], 0
    while True:
        mean = sum(values) / len(values)
        variance = sum((x - mean) ** 2 for x in values) / max(len(values) - 1, 1)
        inliers = [x for x in values if (x - mean) ** 2 <= 9 * variance]
        if inliers == values:
            return len(values), len(raw_totals) - len(values), iterations, float(mean)
        values, iterations = inliers, iterations + 1


@pytest.mark.usefixtures("at_any_size")
def test_clipped_averages_match_reference(spark):
    rng = random.Random(6)
    totals = {
        "long tail": [f"{rng.lognormvariate(5, 0.7):.2f}" for _ in range(150)],
        "huge and negative": [f"{rng.gauss(-3, 1):.7f}" for _ in range(60)]
        + ["5e15", "-7e13"],
        "exactly three deviations": ["19.99"] * 17 + ["19.89", "20.09"],
        "one at a time": ["1"] * 12 + [str(100**n) for n in range(1, 8)],
        "any size": [f"{n}e-300" for n in range(45)]
        + ["1.7e308", "-4E25", "0.30000000000000004"],
        "cancelling": ["1e20", "-1e20", "0.3", "1e-13"],
        "flat": ["0.1"] * 50,
        "single": ["5"],
    }
    rows = [
        invoice("I", vendor, total)
        for vendor, amounts in totals.items()
        for total in amounts
    ]
    invalid_rows = [
        invoice("I", None, "1"),
        invoice("I", "unpriced", "N/A"),
        invoice("I", "flat"),
    ]
    expected = [(vendor, *clipped(amounts)) for vendor, amounts in totals.items()]
    assert_same_rows(
        screens.clipped_averages(table(spark, rows + invalid_rows)), expected
    )


def compute_expected_outcome_probabilities(paths):
    transitions = defaultdict(Counter)
    for path in paths:
        for source, target in pairwise(
            status for status, _ in groupby(filter(None, path))
        ):
            if source not in lifecycle.TERMINAL_STATUSES.values():
                transitions[source][target] += 1
    outcome_probs = [
        Counter({outcome: 1.0}) for outcome in lifecycle.TERMINAL_STATUSES.values()
    ]
    for probs in outcome_probs * 500:
        for source, targets in transitions.items():
            probs[source] = (
                sum(n * probs[t] for t, n in targets.items()) / targets.total()
            )
    return [
        (s, targets.total(), *(probs[s] for probs in outcome_probs))
        for s, targets in transitions.items()
    ]


@pytest.mark.usefixtures("at_any_size")
def test_outcome_probabilities_match_reference(spark):
    rng = random.Random(8)
    statuses = [
        "Open",
        "Open",
        "On Hold",
        "Approved",
        None,
        *lifecycle.TERMINAL_STATUSES.values(),
    ]
    vendor_paths = {
        "busy": [rng.choices(statuses, k=size) for size in (90, 5, 5, 2, 1)],
        "circling": [["Open", "On Hold", "Open"]],
        "trapped": [
            ["Approved", "Open", "On Hold", "Open"],
            ["Approved", "Paid-in-Full"],
        ],
        "stalling": [
            ["Open", "Exception"],
            ["Open", "Open", "Rejected", "Open", "Cancelled"],
        ],
        "finished": [["Rejected", "Paid-in-Full"]],
    }
    events = [
        (v, f"I{n}", s)
        for v, paths in vendor_paths.items()
        for n, p in enumerate(paths)
        for s in p
    ]
    rows = [
        update(i, i // 3, -i, number, v, None, s)
        for i, (v, number, s) in enumerate(events)
    ]
    actual = lifecycle.outcome_probabilities(
        table(spark, rows + rows[::7], UPDATE_SCHEMA)
    ).collect()
    assert_same_rows(
        actual,
        [
            (v, *row)
            for v, paths in vendor_paths.items()
            for row in compute_expected_outcome_probabilities(paths)
        ],
    )
    assert ("trapped", "Approved", 2, 0.5, 0.0, 0.0) in [tuple(row) for row in actual]


@pytest.mark.usefixtures("at_any_size")
def test_stratified_samples_have_exact_sizes_and_ignore_order_and_duplicates(spark):
    sizes = {"large": (30_050, 601), "even": (350, 7), "small": (40, 5), None: (3, 3)}
    rows = [
        (payer, f"{n:05d}") for payer, (size, _) in sizes.items() for n in range(size)
    ]
    schema = "payingorg string, invoiceno string"
    sample = sampling.stratified_sample(
        table(spark, [*rows, ("none", None)], schema)
    ).collect()

    assert len(set(sample)) == len(sample)
    assert Counter((row.payingorg, row.stratum_size, row.weight) for row in sample) == {
        (payer, size, size / sample_size): sample_size
        for payer, (size, sample_size) in sizes.items()
    }
    first_half_count = sum(int(row.invoiceno) < row.stratum_size // 2 for row in sample)
    assert abs(first_half_count - len(sample) / 2) < 2 * math.sqrt(len(sample))

    reordered = table(spark, rows[::-1] + rows[::5], schema)
    assert_same_rows(sampling.stratified_sample(reordered), sample)
    assert (
        len(set(sampling.stratified_sample(reordered, seed=1).collect()) & set(sample))
        < 60
    )


def test_monetary_unit_sample_selects_invoice_reaching_selection_point(spark):
    totals = ["24999.99", "0.005", "0.004", "149999.99", "0.01"]
    df = table(spark, [invoice(f"I{n}", "V", total) for n, total in enumerate(totals)])
    hits = sampling.monetary_unit_sample(df).select("invoiceno", "hits")
    assert_same_rows(hits, [("I1", 1), ("I3", 2), ("I4", 1)])


def test_distinct_estimates_are_within_tolerance_and_sketches_merge(
    spark, medium_dir, tmp_path
):
    estimates = sketches.approx_distinct_counts(spark, medium_dir, str(tmp_path))
    exact = run_sql(
        with_shared_views("""
            SELECT payingorg, year(received), count(*), count(DISTINCT invoicevendorname),
                count(DISTINCT pono), count(DISTINCT invoiceno)
            FROM export_rows WHERE payingorg IS NOT NULL AND received IS NOT NULL
            GROUP BY ROLLUP (payingorg, year(received))
            """),
        medium_dir,
    )
    for actual, expected in zip(
        collect_sorted_rows(estimates), collect_sorted_rows(exact), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.03)

    stored = spark.read.parquet(str(tmp_path / "distinct_sketches"))
    merged = sketches.distinct_estimates(stored.union(stored))
    for actual, expected in zip(
        collect_sorted_rows(merged), collect_sorted_rows(exact), strict=True
    ):
        assert actual[3:] == pytest.approx(expected[3:], rel=0.03)


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    rows = [
        invoice(f"I{n}", payingorg="P", invoicerecvddate="1/1/2024")
        for n in range(9_000)
    ]
    unique_df = table(spark, rows).coalesce(1)
    duplicated_df = table(spark, rows[::-1] + rows).repartition(3)
    baseline, actual = (
        sketches.distinct_estimates(sketches.distinct_sketches(df))
        for df in (unique_df, duplicated_df)
    )
    assert_same_rows(actual, baseline.withColumn("row_count", 2 * baseline.row_count))


def test_distinct_estimates_count_empty_strings_but_not_nulls(spark):
    invoice_numbers = ("", "1", "1", None)
    rows = [
        invoice(n, "", payingorg="P", invoicerecvddate="1/1/2024")
        for n in invoice_numbers
    ]
    estimates = sketches.distinct_estimates(
        sketches.distinct_sketches(table(spark, rows))
    )
    assert {tuple(row)[2:] for row in estimates.collect()} == {(4, 1, 0, 2)}


def test_quantiles_are_observed_totals_within_rank_tolerance(spark):
    rng = random.Random(9)
    sizes = [*range(1, 40), 100, 101, 1000, 60_000]
    totals = {
        f"V{n}": sorted(round(rng.gauss(0, 50), 1) for _ in range(n)) for n in sizes
    }
    rows = [(vendor, total) for vendor, amounts in totals.items() for total in amounts]
    rng.shuffle(rows)
    invoices = table(
        spark, [*rows, ("V1", None)], "invoicevendorname string, invoicetotal double"
    )
    actual = sketches.amount_quantiles(invoices).collect()
    assert {row[0]: row.priced_rows for row in actual} == {
        v: len(t) for v, t in totals.items()
    }
    for row in actual:
        for name, quantile in sketches.QUANTILES.items():
            min_rank, max_rank = (
                (quantile + error) * row.priced_rows for error in (-0.005, 0.005)
            )
            assert (
                row[name]
                in totals[row[0]][
                    max(math.floor(min_rank) - 1, 0) : math.ceil(max_rank)
                ]
            )


@pytest.mark.usefixtures("at_any_size")
def test_finds_frequent_vendors_when_cardinality_exceeds_sketch_capacity(spark):
    frequent = {"hot": 30_000, "": 900, "just frequent": 500}
    counts = Counter(frequent | {"too rare": 399} | {f"V{n}": 1 for n in range(68_201)})
    names = [(name,) for name in [*counts.elements(), *[None] * 5_000]]
    random.Random(10).shuffle(names)
    actual = sketches.frequent_vendors(
        table(spark, names, "invoicevendorname string")
    ).collect()
    assert {row[0]: row.row_estimate for row in actual} == pytest.approx(
        frequent, abs=50
    )
    assert {row.total_rows for row in actual} == {100_000}

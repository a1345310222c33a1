"""Tests for the ML jobs: holdout accuracy, target leakage and edge-case inputs."""

import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from billsift.definitions import with_shared_views
from billsift.models import (
    accruals,
    anomalies,
    coding,
    forecast,
    identity,
    outcomes,
    outflow,
    segments,
    vendor_model,
)
from billsift.models.features import with_feature_tokens
from billsift.models.vendor_model import VendorModel
from billsift.schema import UPDATE_SCHEMA
from tests.support import (
    assert_same_rows,
    invoice,
    collect_sorted_rows,
    run_sql,
    table,
    update,
    write_tables,
)


def query(sql, data_dir):
    return collect_sorted_rows(run_sql(with_shared_views(sql), data_dir))


def area_under_curve(labeled_scores):
    negatives = sorted(score for failed, score in labeled_scores if not failed)
    doubled_ranks = [
        bisect_left(negatives, s) + bisect_right(negatives, s)
        for failed, s in labeled_scores
        if failed
    ]
    return statistics.fmean(doubled_ranks) / (2 * len(negatives))


def test_rejection_risk_model_beats_match_status_baseline_and_reloads(
    spark, medium_dir, tmp_path
):
    scored_df = outcomes.rejection_risk_model(spark, medium_dir, str(tmp_path))
    model_scores = scored_df.select("failed", "risk").collect()
    baseline_scores = query(
        """
        SELECT invoicestatusdesc <> 'Paid-in-Full' AS failed,
            avg(failed::INT) FILTER (year(received) < 2024)
                OVER (PARTITION BY invoicematchstatusdesc)
        FROM export_rows WHERE effect IS NOT NULL QUALIFY year(received) >= 2024
        """,
        medium_dir,
    )
    assert len(model_scores) == len(baseline_scores)
    assert area_under_curve(model_scores) > area_under_curve(baseline_scores) + 0.03

    model = VendorModel.load(spark, str(tmp_path / "rejection_risk"))
    new_invoices = [
        invoice(
            status,
            "New Vendor",
            invoicematchstatusdesc=status,
            invoicerecvddate="1/2/2025",
        )
        for status in ("Matched", "Price Variance")
    ]
    new_scores_df = outcomes.score_rejection_risk(
        model, with_feature_tokens(table(spark, new_invoices))
    )
    matched_risk, variance_risk = (
        row.risk for row in new_scores_df.orderBy("invoiceno").collect()
    )
    assert 0 < matched_risk < variance_risk < 1


def test_approval_days_model_beats_median_baseline(spark, medium_dir):
    predictions = outcomes.approval_days_model(spark, medium_dir).collect()
    ((median_days, holdout_count),) = query(
        """
        SELECT median(approved - received) FILTER (year(received) < 2024),
            count(*) FILTER (year(received) >= 2024)
        FROM export_rows WHERE approved - received BETWEEN 0 AND 365
        """,
        medium_dir,
    )
    assert len(predictions) == holdout_count
    abs_error = sum(abs(row.predicted_days - row.actual_days) for row in predictions)
    assert abs_error <= 0.8 * sum(
        abs(median_days - row.actual_days) for row in predictions
    )


def test_distribution_profile_model_beats_majority_class_baseline(spark, medium_dir):
    predictions = coding.distribution_profile_model(spark, medium_dir).collect()
    labeled_rows = [row for row in predictions if row.distributionprofile]
    class_counts = Counter(row.distributionprofile for row in labeled_rows)
    correct_count = sum(
        row.suggested_profile == row.distributionprofile for row in labeled_rows
    )
    assert {row.suggested_profile for row in predictions} <= set(class_counts)
    assert correct_count >= max(class_counts.values()) + 0.4 * len(labeled_rows)


@pytest.mark.parametrize(
    "job",
    [
        outcomes.rejection_risk_model,
        outcomes.approval_days_model,
        coding.distribution_profile_model,
    ],
)
def test_models_score_sparse_rows_without_target_leakage(spark, tmp_path, job):
    def make_closed_invoice(invoice_no, vendor, year, is_paid):
        outcome_fields = {
            "invoicestatusdesc": "Paid-in-Full" if is_paid else "Rejected",
            "approveddate": f"3/{2 if is_paid else 30}/{year}",
            "paidamt": "5" if is_paid else None,
            "distributionprofile": "Fleet" if is_paid else "Software",
        }
        return (
            invoice(invoice_no, vendor, invoicerecvddate=f"3/1/{year}") | outcome_fields
        )

    def predict(is_paid):
        train_rows = [
            make_closed_invoice("P", vendor, 2023, vendor == "Good")
            for vendor in ["Good", "Bad"] * 20
        ]
        holdout_rows = [
            make_closed_invoice(name, name, 2024, is_paid)
            for name in ("Good", "Bad", "New", None, None)
        ]
        result_df = job(
            spark,
            write_tables(tmp_path / str(is_paid), invoices=train_rows + holdout_rows),
        )
        return collect_sorted_rows(result_df.select("invoiceno", result_df.columns[-1]))

    actual = predict(is_paid=True)
    assert len(actual) == 5 and actual[0] == actual[1]
    assert (
        None not in dict(actual).values()
        and dict(actual)["Good"] != dict(actual)["Bad"]
    )
    assert_same_rows(predict(is_paid=False), actual)


def test_vendor_segments_are_compact_and_converged(spark, medium_dir):
    segments_pdf = segments.vendor_segments(spark, medium_dir).toPandas()
    features = segments_pdf[list(segments.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(segments_pdf.segment).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.mean(sq_distances.argmin(axis=1) == segments_pdf.segment) >= 0.99
    assert (
        sq_distances[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.45 * (scaled**2).to_numpy().sum()
    )
    expected_sql = """
        SELECT invoicevendorname, ln(count(*)), ln(avg(total)),
            count(*) FILTER (invoicestatusdesc IN ('Rejected', 'Exception')) / count(*)
        FROM export_rows WHERE invoicevendorname IS NOT NULL AND total > 0
        GROUP BY ALL HAVING count(*) >= 5
    """
    assert_same_rows(
        segments_pdf.drop(columns="segment").values.tolist(),
        query(expected_sql, medium_dir),
    )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_each_distinct_vendor_profile_gets_own_segment_despite_duplicates(spark, kinds):
    totals = ["0.1"] * 60 + [str(10**n) for n in range(1, kinds)]
    rows = [invoice("I", f"V{n}", total) for n, total in enumerate(totals)] * 5
    segments_df = segments.segment_vendors(table(spark, rows))
    assert segments_df.select("segment").distinct().count() == kinds


def test_intake_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    forecasts = forecast.monthly_intake_forecast(spark, medium_dir).collect()
    monthly_counts_sql = """
        SELECT payingorg, year(received), month(received), count(*) FROM export_rows GROUP BY ALL
    """
    counts = Counter({row[:3]: row[3] for row in query(monthly_counts_sql, medium_dir)})
    assert len(forecasts) == 12 * 12
    assert all(
        row.actual_rows == counts[row[0], 2024, row[1].month] for row in forecasts
    )
    abs_error = sum(abs(row.forecast_rows - row.actual_rows) for row in forecasts)
    assert abs_error < 0.9 * sum(
        abs(counts[r[0], 2023, r[1].month] - r.actual_rows) for r in forecasts
    )


def test_intake_forecast_extrapolates_trend_and_ignores_outliers_and_future_rows(spark):
    def make_invoices(payer, received_date, count=1):
        return [invoice(payingorg=payer, invoicerecvddate=received_date)] * count

    rows = (
        make_invoices("P", "6/1/2021")
        + make_invoices("Old", "1/1/1900")
        + make_invoices("New", "1/1/2024")
    )
    for month in range(1, 13):
        for year, scale in {2022: 2, 2023: 3, 2024: 9}.items():
            rows += make_invoices("P", f"{month}/9/{year}", scale * month)
    expected = [("P", date(2024, m, 1), 4.0 * m, 9 * m) for m in range(1, 13)]
    expected += [("Old", date(2024, m, 1), 0.0, 0) for m in range(1, 13)]
    actual = collect_sorted_rows(forecast.forecast_intake(table(spark, rows)))
    assert_same_rows([(*row[:2], round(row[2], 2), row[3]) for row in actual], expected)


def test_intake_forecast_uses_full_history_and_is_robust_to_low_volume_month(spark):
    def forecast_annual_total(monthly_volumes, august_volume):
        rows = [
            invoice(payingorg="P", invoicerecvddate=f"{month}/9/{year}")
            for year, volume in enumerate(monthly_volumes, 2024 - len(monthly_volumes))
            for month in range(1, 13)
            for _ in range(august_volume if (year, month) == (2022, 8) else volume)
        ]
        return sum(
            row[2] for row in forecast.forecast_intake(table(spark, rows)).collect()
        )

    assert forecast_annual_total([20, 25, 30], 7) == pytest.approx(
        forecast_annual_total([20, 25, 30], 8), 0.02
    )
    assert forecast_annual_total([20, 20, 30, 30, 30], 30) == pytest.approx(12 * 35)


def test_accrual_estimate_approximates_next_year_actuals(spark, medium_dir):
    estimates = accruals.unreceived_invoice_estimate(
        spark, medium_dir, months_ahead=12
    ).collect()
    ((received_count,),) = query(
        """
        SELECT count(payingorg) FROM export_rows
        WHERE year(invoiced) < 2024 AND year(received) = 2024
        """,
        medium_dir,
    )
    assert sum(row.actual_rows for row in estimates) == received_count
    assert sum(row.expected_rows for row in estimates) == pytest.approx(
        received_count, rel=0.25
    )


def test_accrual_estimate_uses_historical_lags_and_ignores_receipts_after_cutoff(spark):
    def make_invoices(invoice_date, received_date, count):
        dates = {"invoicedate": invoice_date, "invoicerecvddate": received_date}
        return [invoice(total="10", payingorg="P", **dates)] * count

    # Each month's invoices arrive with lags of 0, 1 and 2 months in a 4:2:3 ratio.
    rows = make_invoices("10/5/2023", "9/1/2023", 4) + make_invoices(
        "10/5/2023", "11/9/2023", 2
    )
    rows += make_invoices("10/5/2023", "12/9/2023", 3) + make_invoices(
        "11/5/2023", "11/9/2023", 8
    )
    rows += make_invoices("11/5/2023", "12/9/2023", 4) + make_invoices(
        "12/5/2023", "12/9/2023", 4
    )
    rows += (
        make_invoices("12/5/2023", "1/9/2024", 50)
        + make_invoices("TBD", "12/9/2023", 1)
        + [invoice()]
    )
    assert_same_rows(
        accruals.estimate_unreceived(table(spark, rows)),
        [
            ("P", date(2023, 10, 1), 9, 90.0, 0.0, 0.0, 0),
            ("P", date(2023, 11, 1), 12, 120.0, 6.0, 60.0, 0),
            ("P", date(2023, 12, 1), 4, 40.0, 5.0, 50.0, 50),
        ],
    )


def test_accrual_estimate_handles_arbitrarily_long_lags(spark):
    date_pairs = [
        ("1/5/2019", "1/9/2019"),
        ("1/5/2019", "1/9/2023"),
        ("12/5/2023", "12/9/2023"),
    ]
    date_pairs += [("1/1/1900", "6/1/2023")]
    rows = [
        invoice(payingorg="P", invoicedate=invoiced, invoicerecvddate=received)
        for invoiced, received in date_pairs
    ]
    for months_ahead, expected in ((float("inf"), 1), (12, 0)):
        estimates = accruals.estimate_unreceived(
            table(spark, rows), "2024-01-01", months_ahead
        ).collect()
        assert len(estimates) == 3 and max(estimates).expected_rows == pytest.approx(
            expected
        )


def test_outflow_forecast_beats_uniform_baseline(spark, medium_dir):
    forecast_pdf = outflow.cash_outflow_forecast(spark, medium_dir).toPandas()
    pending_sql = """
        SELECT invoiceno, payingorg, (coalesce(total, 0) - coalesce(paid, 0))::DOUBLE AS owed, (
            SELECT date_diff('day', DATE '2025-05-01', min(changed_at)) // 7 + 1 FROM update_rows
            WHERE invoiceno = latest.invoiceno AND invoicestatusdesc = 'Paid-in-Full'
                AND changed_at >= '2025-05-01'
        )
        FROM (
            SELECT DISTINCT ON (invoiceno) * FROM update_rows WHERE changed_at < '2025-05-01'
            ORDER BY changed_at DESC, update_id DESC
        ) AS latest
        WHERE invoiceno IS NOT NULL AND owed > 0
            AND invoicestatusdesc IN ('Open', 'On Hold', 'Exception', 'Approved', 'Partially Paid')
    """
    expected = [
        (invoice_no, week, payer, owed, week == settled_week)
        for invoice_no, payer, owed, settled_week in query(pending_sql, medium_dir)
        for week in range(1, 9)
    ]
    assert_same_rows(
        forecast_pdf.iloc[:, :5].replace({np.nan: None}).values.tolist(), expected
    )
    assert (
        forecast_pdf.probability.min() >= 0
        and forecast_pdf.groupby("invoiceno").probability.sum().max() <= 1
    )
    weekly_totals = (
        forecast_pdf.assign(even=1 / 8)
        .groupby("week_no")[["settled", "probability", "even"]]
        .sum()
    )
    abs_errors = weekly_totals.sub(weekly_totals.settled, axis=0).abs().sum()
    assert abs_errors.probability < 0.4 * abs_errors.even


def test_outflow_forecast_counts_unpaid_invoices_and_ignores_updates_after_cutoff(
    spark,
):
    hours_per_week, rows = 7 * 24, []
    for n in range(2200):
        approved_hour = n % 11 * hours_per_week - 1
        rows.append(
            update(2 * n, approved_hour, 0, f"I{n}", total="10", status="Approved")
        )
        if n % 2:
            rows.append(
                update(
                    2 * n + 1, approved_hour + 200, 0, f"I{n}", status="Paid-in-Full"
                )
            )

    def predict_probabilities(updates):
        forecast_df = outflow.forecast_outflow(
            table(spark, updates, UPDATE_SCHEMA), "2025-03-12"
        )
        return [
            row.probability
            for row in sorted(forecast_df.where("invoiceno = 'I21'").collect())
        ]

    actual = predict_probabilities(rows + rows[::3])
    assert actual == pytest.approx([0, 0.5, 0, 0, 0, 0, 0, 0], abs=0.01)
    assert actual == predict_probabilities(
        [row for row in rows if row["changed_at"].date() < date(2025, 3, 12)]
    )


def test_features_outside_top_k_still_affect_predictions(spark, monkeypatch):
    monkeypatch.setattr(vendor_model, "OWN_WEIGHTS", 1)
    monkeypatch.setattr(vendor_model, "SHARED_WEIGHTS", 64)
    rows = [(None, "slow", 30.0), (None, "quick", 2.0), (None, "usual", 9.0)] * 50
    train_df = table(
        spark, rows, "invoicevendorname string, traits string, label double"
    )
    scored_df = vendor_model.fit_with_offsets(train_df, "gaussian", 0.0, 1.0).transform(
        train_df
    )
    assert all(
        row.prediction == pytest.approx(row.label, abs=0.5)
        for row in scored_df.collect()
    )


@pytest.mark.usefixtures("at_any_size")
def test_injected_anomalies_rank_first_with_correct_reason(spark):
    rng = random.Random(11)

    def make_normal_invoice(invoice_no, vendor="Steady"):
        dates = {"invoicedate": "3/1/2024", "invoicerecvddate": "3/5/2024"}
        return invoice(
            invoice_no, vendor, f"{rng.uniform(90, 110):.2f}", org="Stores", **dates
        )

    anomalous_rows = [
        make_normal_invoice("amount") | {"invoicetotal": "950000"},
        make_normal_invoice("timing") | {"invoicedate": "3/1/2021"},
        make_normal_invoice("coding") | {"org": "Boardroom"},
        make_normal_invoice("vendor", "Stranger"),
    ]
    rows = (
        [make_normal_invoice("plain") for _ in range(150)] * 2
        + anomalous_rows
        + [invoice()]
    )
    ranked = (
        anomalies.score_anomalies(table(spark, rows)).orderBy("anomaly_rank").collect()
    )
    assert [row.anomaly_rank for row in ranked] == list(range(1, len(rows) + 1))
    assert all(row.anomaly_score >= 0 for row in ranked)
    assert all(row.invoiceno in (row.main_reason, None) for row in ranked[:5])


def test_vendor_master_resolves_name_variants_of_synthetic_firms(spark):
    rng, rows, firm_by_name = random.Random(12), [], {}
    for firm in range(150):
        name = "".join(
            rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(7)
        )
        name, typo_index = name + rng.choice([" Paper", " Roofing"]), rng.randrange(12)
        typo = name[:typo_index] + name[typo_index + 1 :]
        variants = [
            name,
            name.upper() + " LTD.",
            typo + " Ltd",
            typo[:-3] + "e" + typo[-3:],
        ]
        prefix = rng.choice(["INV-", "RE/", "B", ""])
        base_amount = 10 ** rng.uniform(1, 4)
        for spelling in [name + " Ltd"] * 6 + rng.sample(variants, rng.randrange(3)):
            firm_by_name[spelling] = firm
            # Consecutive pairs of firms are related: they share purchase orders and a department.
            shared_fields = {
                "pono": f"PO{firm // 2}-{rng.randrange(2)}",
                "org": f"D{firm // 2}",
            }
            invoice_no = f"{prefix}{rng.randrange(1000, 9999)}"
            total = base_amount * rng.uniform(0.6, 1.6)
            rows.append(invoice(invoice_no, spelling, f"{total:.2f}", **shared_fields))
    unrelated_names = ["", " ", "Ltd", "Corner Store 101", "Corner Store 102"]
    firm_by_name |= {name: name for name in unrelated_names}
    rows += [
        invoice("1", name, "5", pono="PO", org="D") for name in [*unrelated_names, None]
    ]

    similar_vendors = {
        "Catering": (20, "caterer"),
        "Roofing": (6, "roofer"),
        "Rootinh": (1, "roofer"),
    }
    for industry, (count, firm) in similar_vendors.items():
        firm_by_name[name := f"National {industry} Services Ltd"] = firm
        rows += [invoice("N-1", name, "70", org="D")] * count

    master = {
        row[0]: row for row in identity.vendor_master(table(spark, rows)).collect()
    }
    pairs = list(combinations(firm_by_name, 2))
    true_pairs = {(a, b) for a, b in pairs if firm_by_name[a] == firm_by_name[b]}
    predicted_pairs = {
        (a, b) for a, b in pairs if master[a].vendor_id == master[b].vendor_id
    }
    assert set(master) == set(firm_by_name)
    assert (
        master["National Rootinh Services Ltd"].master_name
        == "National Roofing Services Ltd"
    )
    assert predicted_pairs <= true_pairs and len(predicted_pairs) >= 0.95 * len(
        true_pairs
    )
    assert all(master[a].master_name.endswith(" Ltd") for a, _ in predicted_pairs)
    assert all(
        (row.firm_names > 1) == bool(row.link_probability) for row in master.values()
    )

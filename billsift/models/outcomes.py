"""Predict an invoice's rejection risk and approval time at receipt."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, exp, expm1, greatest, least, lit, log1p

from billsift import storage
from billsift.models.features import (
    DEFAULT_CUTOFF,
    received_before,
    with_feature_tokens,
)
from billsift.models.vendor_model import VendorModel, fit_with_offsets, linear_predictor
from billsift.schema import (
    APPROVED_DATE,
    FAILED_STATUSES,
    INVOICE_NUMBER,
    PAYER,
    RECEIVED_DATE,
    STATUS,
    TURNOVER_STATUSES,
    VENDOR,
)
from billsift.sources.tables import read_invoices

# Directory names for the saved models.
RISK_MODEL = "rejection_risk"
APPROVAL_MODEL = "approval_days"

# Payer and month help predict approval time, but only add noise to the risk model.
RISK_FEATURES = ("match", "lag", "amount")

# Longer approval times are treated as date entry errors.
MAX_APPROVAL_DAYS = 365


def get_decided_invoices(invoices: DataFrame) -> DataFrame:
    """Return paid or failed invoices with their feature tokens and a ``failed`` flag."""
    status = col(STATUS)
    decided = with_feature_tokens(invoices, STATUS, only=RISK_FEATURES).where(
        status.isin(*TURNOVER_STATUSES)
    )
    return decided.withColumn("failed", status.isin(*FAILED_STATUSES))


def fit_rejection_risk(train_df: DataFrame) -> VendorModel:
    """Fit a logistic regression on the output of ``get_decided_invoices``."""
    labelled = train_df.withColumn("label", col("failed").cast("double"))
    return fit_with_offsets(labelled, "binomial", default=0.5, shrinkage=2.0)


def score_rejection_risk(model: VendorModel, features: DataFrame) -> DataFrame:
    """Add ``risk``, the failure probability, to the output of ``with_feature_tokens``."""
    risk = 1 / (1 + exp(-linear_predictor()))
    return model.transform(features).select(*features.columns, risk.alias("risk"))


def get_approved_invoices(invoices: DataFrame) -> DataFrame:
    """Return approved invoices whose ``actual_days`` is in the valid range, with feature tokens."""
    approval_days = datediff(APPROVED_DATE, RECEIVED_DATE)
    features = with_feature_tokens(invoices, APPROVED_DATE).withColumn(
        "actual_days", approval_days
    )
    return features.where(col("actual_days").between(0, MAX_APPROVAL_DAYS))


def fit_approval_days(train_df: DataFrame) -> VendorModel:
    """Fit a regression on the output of ``get_approved_invoices``.

    The target is log-transformed to predict a typical duration instead of an outlier-skewed mean.
    """
    labelled = train_df.withColumn("label", log1p("actual_days"))
    return fit_with_offsets(labelled, "gaussian", default=0.0, shrinkage=50.0)


def score_approval_days(model: VendorModel, features: DataFrame) -> DataFrame:
    """Add ``predicted_days`` to the output of ``with_feature_tokens``."""
    days = least(greatest(expm1(linear_predictor()), lit(0.0)), lit(MAX_APPROVAL_DAYS))
    return model.transform(features).select(
        *features.columns, days.alias("predicted_days")
    )


def rejection_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Score incoming invoices by their risk of being rejected or going into exception.

    The model is trained on invoices received before ``cutoff``, using only features available at
    receipt, and saved as ``rejection_risk``. Returns the later invoices with risk and outcome.
    """
    decided = get_decided_invoices(read_invoices(spark, data_dir))
    is_train = received_before(cutoff)
    model = fit_rejection_risk(decided.where(is_train))
    model.save(
        storage.join(out_dir or storage.new_work_path(spark, "models"), RISK_MODEL)
    )
    return score_rejection_risk(model, decided.where(~is_train)).select(
        INVOICE_NUMBER,
        VENDOR,
        col(RECEIVED_DATE).alias("received_date"),
        "failed",
        "risk",
    )


def approval_days_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict each invoice's approval time from the features available at receipt.

    The model is trained on invoices received before ``cutoff`` and saved as ``approval_days``.
    Returns the later invoices with predicted and actual days to approval.
    """
    approved = get_approved_invoices(read_invoices(spark, data_dir))
    is_train = received_before(cutoff)
    model = fit_approval_days(approved.where(is_train))
    model.save(
        storage.join(out_dir or storage.new_work_path(spark, "models"), APPROVAL_MODEL)
    )
    return score_approval_days(model, approved.where(~is_train)).select(
        INVOICE_NUMBER,
        PAYER,
        col(RECEIVED_DATE).alias("received_date"),
        "actual_days",
        "predicted_days",
    )

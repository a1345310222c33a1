"""Score new invoices with the models saved by the training jobs."""

from pyspark.sql import DataFrame

from billsift import storage
from billsift.models import coding, outcomes
from billsift.models.features import with_feature_tokens
from billsift.models.vendor_model import VendorModel


def _predict_risk(model: VendorModel, invoices: DataFrame) -> DataFrame:
    return outcomes.score_rejection_risk(model, with_feature_tokens(invoices)).drop(
        "traits"
    )


def _predict_approval_days(model: VendorModel, invoices: DataFrame) -> DataFrame:
    return outcomes.score_approval_days(model, with_feature_tokens(invoices)).drop(
        "traits"
    )


SCORERS = {
    outcomes.RISK_MODEL: _predict_risk,
    outcomes.APPROVAL_MODEL: _predict_approval_days,
    coding.CATEGORY_MODEL: coding.suggest_categories,
}


def score_with_stored_model(
    invoices: DataFrame, models_dir: str, name: str
) -> DataFrame:
    """Load a model named in ``SCORERS`` and return the invoices with its predictions.

    Risk and approval time are predicted only for invoices that have a valid receipt date.
    """
    model = VendorModel.load(invoices.sparkSession, storage.join(models_dir, name))
    return SCORERS[name](model, invoices)

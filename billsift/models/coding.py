"""Suggest a spending category for each invoice."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    transform,
    when,
    xxhash64,
)

from billsift import storage
from billsift.functions.text import words
from billsift.models.features import DEFAULT_CUTOFF, received_before, categorical_token
from billsift.models.vendor_model import VendorModel
from billsift.operators.fields import typed
from billsift.operators.latest import latest_per_key
from billsift.operators.skew import Lookup
from billsift.operators.staging import stage, stage_and_measure
from billsift.schema import (
    DEPARTMENT,
    INVOICE_NUMBER,
    PROFILE,
    PROJECT_DESCRIPTION,
    RECEIVED_DATE,
    VENDOR,
)
from billsift.sources.tables import read_invoices

# Directory name for the saved model.
CATEGORY_MODEL = "categories"

_HASH_SIZE = 2**15


def fit_categories(train_df: DataFrame) -> VendorModel:
    """Find each vendor's majority category and fit a fallback text classifier.

    A majority category must appear on more than half of a vendor's invoices, and on at least two.
    The fallback is naive Bayes on department, vendor name and project description tokens. Each
    token counts once per vendor and category so that high-volume vendors do not dominate.
    """
    grouped_invoices = stage(
        train_df.groupBy(VENDOR, PROFILE, DEPARTMENT, PROJECT_DESCRIPTION).count()
    )
    category_counts = stage(
        grouped_invoices.groupBy(VENDOR, PROFILE).agg(F.sum("count").alias("count"))
    )
    majority_categories = (
        latest_per_key(
            category_counts.dropna(), [VENDOR], ["count"], rows=F.sum("count")
        )
        .where((col("count") >= 2) & (2 * col("count") > col("rows")))
        .select(VENDOR, col(PROFILE).alias("usual"))
    )
    vendor_hash = xxhash64(VENDOR).alias("vendor")
    name_terms, invoice_terms = (
        df.select(vendor_hash, PROFILE, explode(terms).alias("term"))
        for df, terms in (
            (category_counts, _vendor_name_tokens()),
            (grouped_invoices, _invoice_tokens()),
        )
    )
    term_weights, stats = stage_and_measure(
        name_terms.union(invoice_terms)
        .groupBy(PROFILE, "term")
        .agg(count_distinct("vendor").alias("weight"))
        .select(PROFILE, array("term").alias("terms"), "weight")
    )
    return VendorModel(
        _fit_classifier(term_weights, stats["rows"]),
        Lookup(majority_categories, [VENDOR]),
    )


def suggest_categories(model: VendorModel, invoices: DataFrame) -> DataFrame:
    """Add ``suggested_profile``, which is null only if the model had no training data."""
    # Tokenise the text only when the vendor has no majority category.
    terms = when(
        col("usual").isNull(), concat(_vendor_name_tokens(), _invoice_tokens())
    )
    features = model.vendors.join(invoices, "left").withColumn(
        "terms", terms.otherwise(array())
    )
    suggestion = coalesce("usual", "guess").alias("suggested_profile")
    return model.pipeline.transform(features).select(*invoices.columns, suggestion)


def _vendor_name_tokens() -> Column:
    return transform(words(VENDOR), lambda word: categorical_token("name", word))


def _invoice_tokens() -> Column:
    return concat(
        words(PROJECT_DESCRIPTION), array(categorical_token("org", DEPARTMENT))
    )


def _fit_classifier(term_weights: DataFrame, row_count: int) -> PipelineModel:
    if not row_count:
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, NULL AS guess FROM __THIS__")]
        )
    indexer = StringIndexer(
        inputCol=PROFILE, outputCol="label", stringOrderType="alphabetAsc"
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_HASH_SIZE
    )
    stages = [indexer, hashing_tf, NaiveBayes(weightCol="weight")]
    indexer, *classifier_stages = Pipeline(stages=stages).fit(term_weights).stages
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="guess", labels=indexer.labels
    )
    return PipelineModel([*classifier_stages, label_decoder])


def distribution_profile_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train the spending category model and suggest categories for the remaining invoices.

    The model is trained on coded invoices received before ``cutoff`` and saved as ``categories``.
    Returns every invoice outside the training set with its suggested category.
    """
    fields = (
        INVOICE_NUMBER,
        VENDOR,
        PROFILE,
        DEPARTMENT,
        PROJECT_DESCRIPTION,
        RECEIVED_DATE,
    )
    invoices = typed(read_invoices(spark, data_dir), *fields)
    is_train = col(PROFILE).isNotNull() & received_before(cutoff)
    model = fit_categories(invoices.where(is_train))
    model.save(
        storage.join(out_dir or storage.new_work_path(spark, "models"), CATEGORY_MODEL)
    )
    predictions = suggest_categories(model, invoices.where(~is_train))
    return predictions.select(INVOICE_NUMBER, VENDOR, PROFILE, "suggested_profile")

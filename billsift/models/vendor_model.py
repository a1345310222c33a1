"""Models that combine a Spark ML pipeline with a per-vendor lookup table.

Vendor cardinality is too high to encode vendors as features, since the coefficients would have to
fit on one machine. Per-vendor parameters stay in a distributed table that is joined when scoring.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    RegexTokenizer,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from billsift import storage
from billsift.models.features import FEATURE_SEPARATOR
from billsift.operators.skew import Lookup, lookup_join
from billsift.operators.staging import stage
from billsift.schema import VENDOR
from billsift.sinks.folders import replacing

_REG_PARAM = 1e-4

# The most frequent features get their own coefficients; the rest share coefficients through feature
# hashing. The solver's memory use is quadratic in the number of coefficients.
OWN_WEIGHTS, SHARED_WEIGHTS = 1024, 1024


@dataclass(frozen=True)
class VendorModel:
    """A fitted pipeline and its vendor lookup table."""

    pipeline: PipelineModel
    vendors: Lookup

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the pipeline's output columns and the vendor columns (null for unseen vendors)."""
        return self.pipeline.transform(self.vendors.join(rows, "left"))

    def save(self, path: str) -> None:
        """Save the pipeline and vendor table together, overwriting any model at ``path``."""
        with replacing(self.vendors.table.sparkSession, path) as output_dir:
            self.pipeline.save(storage.join(output_dir, "pipeline"))
            self.vendors.table.write.parquet(storage.join(output_dir, "vendors"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VendorModel":
        """Load a model written by ``save``."""
        vendors = Lookup(
            spark.read.parquet(storage.join(path, "vendors")), [VENDOR], stored=True
        )
        return cls(PipelineModel.load(storage.join(path, "pipeline")), vendors)


def fit_with_offsets(
    training_df: DataFrame, family: str, default: float, shrinkage: float
) -> VendorModel:
    """Fit a generalized linear model of ``label`` on ``traits``, plus a per-vendor offset.

    ``family`` is "binomial" or "gaussian". With no training data, the model predicts ``default``.
    ``shrinkage`` is the Fisher information at which a vendor's offset is half its raw estimate.
    """
    training_df = stage(training_df.select(VENDOR, "traits", "label"))
    aggregated_df = training_df.groupBy("traits").agg(
        avg("label").alias("label"), count("*").alias("weight")
    )
    weak_prior_df = training_df.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("string"), lit(default), lit(0.5)
    )
    glm = GeneralizedLinearRegression(
        family=family,
        weightCol="weight",
        linkPredictionCol="base",
        regParam=_REG_PARAM,
        tol=1e-3,
    )
    examples_df = stage(aggregated_df.union(weak_prior_df))
    pipeline = Pipeline(stages=[*_build_feature_encoders(examples_df), glm]).fit(
        examples_df
    )

    # Estimate each vendor's intercept with one Newton step from zero, under a normal prior.
    prediction = col("prediction")
    information = prediction * (1 - prediction) if family == "binomial" else lit(1.0)
    offset = F.sum(col("label") - prediction) / (F.sum(information) + shrinkage)
    predictions_df = pipeline.transform(examples_df).select("traits", prediction)
    scored_df = lookup_join(
        training_df.where(col(VENDOR).isNotNull()), predictions_df, ["traits"]
    )
    offsets_df = scored_df.groupBy(VENDOR).agg(offset.alias("offset"))
    return VendorModel(pipeline, Lookup(offsets_df, [VENDOR]))


def _build_feature_encoders(examples_df: DataFrame) -> list[Transformer]:
    """Build the pipeline stages that encode ``traits`` as a ``features`` vector."""
    tokenizer = RegexTokenizer(
        inputCol="traits", outputCol="tokens", pattern=FEATURE_SEPARATOR
    )
    vectorizer = CountVectorizer(
        inputCol="tokens", outputCol="features", vocabSize=OWN_WEIGHTS
    )
    cv_model = vectorizer.fit(tokenizer.transform(examples_df))
    if len(cv_model.vocabulary) < OWN_WEIGHTS:
        return [tokenizer, cv_model]
    return [
        tokenizer,
        cv_model.setOutputCol("common"),
        StopWordsRemover(
            inputCol="tokens", outputCol="rare_tokens", stopWords=cv_model.vocabulary
        ),
        HashingTF(inputCol="rare_tokens", outputCol="rare", numFeatures=SHARED_WEIGHTS),
        VectorAssembler(inputCols=["common", "rare"], outputCol="features"),
    ]


def linear_predictor() -> Column:
    """Return the log odds or predicted label for rows scored by a ``fit_with_offsets`` model."""
    return col("base") + coalesce("offset", lit(0.0))

"""Rank invoices by a combined anomaly score.

Each component is a surprisal in bits, so components can be summed and compared: the most common
case scores zero, and each additional bit means half as frequent. Component scores are included in
the output to explain why an invoice ranks high.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    greatest,
    lit,
    log1p,
    log2,
    map_from_arrays,
    rint,
    signum,
    spark_partition_id,
    struct,
    var_pop,
    weekday,
    when,
    xxhash64,
)

from billsift.models.features import lag_bucket, categorical_token
from billsift.operators.fields import typed
from billsift.operators.ordering import position, with_global_windows
from billsift.operators.skew import Lookup
from billsift.operators.staging import stage, stage_and_measure
from billsift.schema import (
    DEPARTMENT,
    INVOICE_DATE,
    INVOICE_NUMBER,
    PAYER,
    PROFILE,
    RECEIVED_DATE,
    TOTAL,
    VENDOR,
)
from billsift.sources.tables import read_invoices

# Log amounts are modelled with a Student's t-distribution because real amounts are heavy-tailed.
_TAIL_DEGREES_OF_FREEDOM = 8

# Unusually low amounts are down-weighted because they put less money at risk than high ones.
_LOW_AMOUNT_WEIGHT = 0.5

# Invoice count at which the vendor score drops to one bit.
_ESTABLISHED_VENDOR_ROWS = 7


def score_anomalies(invoices: DataFrame) -> DataFrame:
    """Return each invoice with four component scores, their sum, the main reason and its rank.

    - amount: deviation from the vendor's other amounts, plus a rare sign or a missing total;
    - timing: a rare combination of invoice-to-receipt lag and weekday or weekend receipt;
    - coding: a combination of payer, department and category that is rare for the vendor;
    - vendor: a missing or rarely seen vendor.
    """
    output_cols = [INVOICE_NUMBER, VENDOR, "received_date", TOTAL]
    features, global_stats = stage_and_measure(
        _extract_features(invoices), level=avg("level"), variance=var_pop("level")
    )
    vendor_frequency = when(col(VENDOR).isNull(), 1).otherwise(col("vendor_rows"))
    amount_surprisal = _amount_surprisal(
        global_stats["level"] or 0.0, global_stats["variance"] or 1.0
    )
    components = {
        "amount": amount_surprisal + _rarity_score(features, "sign"),
        "timing": _rarity_score(features, "timing"),
        "coding": log2(col("usual_coding_rows") / col("coding_rows")),
        "vendor": log2(1 + _ESTABLISHED_VENDOR_ROWS / vendor_frequency),
    }
    scores = {f"{name}_score": _round_score(bits) for name, bits in components.items()}
    reasons = (
        struct(col(score_col).alias("bits"), lit(name).alias("name"))
        for score_col, name in zip(scores, components)
    )
    scored = (
        _with_vendor_stats(features)
        .withColumns(scores)
        .select(
            *output_cols,
            *scores,
            _round_score(sum(map(col, scores))).alias("anomaly_score"),
            greatest(*reasons)["name"].alias("main_reason"),
            spark_partition_id().alias("origin"),
        )
    )
    # Break ties on the source partition ID so that many identical rows can be split across tasks.
    sort_keys = [desc("anomaly_score"), *output_cols, *scores, "origin"]
    return with_global_windows(scored, sort_keys, anomaly_rank=position()).drop(
        "origin"
    )


def _extract_features(invoices: DataFrame) -> DataFrame:
    coding_cols = (PAYER, DEPARTMENT, PROFILE)
    return typed(
        invoices,
        INVOICE_NUMBER,
        VENDOR,
        *coding_cols,
        INVOICE_DATE,
        RECEIVED_DATE,
        TOTAL,
    ).select(
        INVOICE_NUMBER,
        VENDOR,
        col(RECEIVED_DATE).alias("received_date"),
        TOTAL,
        when(col(TOTAL) != 0, log1p(F.abs(TOTAL))).alias("level"),
        categorical_token("sign", signum(TOTAL).cast("int")).alias("sign"),
        categorical_token("timing", lag_bucket(), weekday(RECEIVED_DATE) >= 5).alias(
            "timing"
        ),
        xxhash64(*coding_cols).alias("coding"),
    )


def _with_vendor_stats(df: DataFrame) -> DataFrame:
    """Add the vendor's counts for this coding and its most frequent one, plus log amount sums."""
    log_amount = col("level")
    amount_aggs = {
        "priced": count(log_amount),
        "levels": F.sum(log_amount),
        "squares": F.sum(log_amount**2),
    }
    coding_stats = stage(
        df.groupBy(VENDOR, "coding").agg(
            count("*").alias("coding_rows"),
            *(expr.alias(name) for name, expr in amount_aggs.items()),
        )
    )
    vendor_stats = coding_stats.groupBy(VENDOR).agg(
        F.sum("coding_rows").alias("vendor_rows"),
        F.max("coding_rows").alias("usual_coding_rows"),
        *(F.sum(name).alias(name) for name in amount_aggs),
    )
    coding_lookup = Lookup(
        coding_stats.drop(*amount_aggs),
        [VENDOR, "coding"],
        stored=True,
        group_sizes="coding_rows",
    )
    return Lookup(vendor_stats, [VENDOR], group_sizes="vendor_rows").join(
        coding_lookup.join(df)
    )


def _rarity_score(df: DataFrame, feature_col: str) -> Column:
    """Return surprisal in bits relative to the mode. The column must have low cardinality."""
    counts = dict(df.groupBy(feature_col).count().collect()) or {"": 1}
    count_map = map_from_arrays(
        lit(list(counts)), lit([float(n) for n in counts.values()])
    )
    return log2(max(counts.values()) / count_map[col(feature_col)])


def _amount_surprisal(global_mean: float, global_variance: float) -> Column:
    """Return the log amount's surprisal in bits relative to the vendor's leave-one-out mean.

    The global statistics act as a prior worth one invoice, smoothing vendors with little history.
    """
    log_amount = col("level")
    other_count = col("priced") - 1
    other_sum = col("levels") - log_amount
    other_sum_sq = col("squares") - log_amount**2
    mean = (other_sum + global_mean) / (other_count + 1)
    sum_sq_deviations = greatest(
        other_sum_sq - other_sum**2 / greatest(other_count, lit(1)), lit(0.0)
    )
    variance = (sum_sq_deviations + global_variance) / (other_count + 1)
    bits = (
        (_TAIL_DEGREES_OF_FREEDOM + 1)
        / 2
        * log2(1 + (log_amount - mean) ** 2 / variance / _TAIL_DEGREES_OF_FREEDOM)
    )
    weight = when(log_amount < mean, _LOW_AMOUNT_WEIGHT).otherwise(1.0)
    return when(log_amount.isNotNull(), weight * bits).otherwise(0.0)


def _round_score(score: Column) -> Column:
    """Round to four decimals so that floating-point summation order does not affect ranks."""
    return rint(score * 10_000) / 10_000


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all invoices for review, most anomalous first.

    Amount, timing, coding and vendor are scored separately and summed, so several mild anomalies
    can outrank a single strong one. ``main_reason`` names the largest component.
    """
    return score_anomalies(read_invoices(spark, data_dir))

"""Build a vendor master by resolving vendor names to firms.

Uses Fellegi-Sunter (1969) record linkage. Candidate pairs are generated by blocking and compared on
several attributes. Match weights are estimated from the comparison vectors by expectation
maximisation (EM), so no labelled pairs are needed.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    get,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    log1p,
    monotonically_increasing_id,
    nullif,
    overlay,
    regexp_replace,
    sequence,
    substring,
    translate,
    try_divide,
    upper,
    when,
    xxhash64,
)

from billsift import storage
from billsift.functions.hashing import name_based_uuid
from billsift.functions.text import normalize_company_name, fold
from billsift.operators.components import connected_components, label_components
from billsift.operators.fields import typed
from billsift.operators.latest import latest_per_key
from billsift.operators.similarity import one_edit_edges, similar_pairs
from billsift.operators.skew import Lookup, lookup_join, repartition_by_row_count
from billsift.operators.staging import stage
from billsift.plans.vendors import most_frequent_name
from billsift.schema import (
    DEPARTMENT,
    INVOICE_NUMBER,
    PO_NUMBER,
    TOTAL,
    VENDOR,
    VERSION_FIELDS,
)
from billsift.sinks.folders import replace_folder
from billsift.sources.tables import read_invoices, read_updates

# P(agreement level | match) for each comparison, lowest level first. These only initialise EM;
# the initial u-probabilities (for non-matches) are the same values reversed.
INITIAL_M_PROBABILITIES = {
    "spelling": (0.001, 0.1, 0.3, 0.6),
    "shared_order": (0.4, 0.6),
    "number_style": (0.1, 0.9),
    "department": (0.1, 0.9),
    "amounts": (0.3, 0.7),
}

# Agreement level used when either side is null. It contributes no match weight.
_UNKNOWN_LEVEL = -1

_MAX_EDIT_DISTANCE = 3
_TOLERANCE = 1e-8

# Names at least this long still share about this fraction of their trigrams after three edits.
_LONG_NAME, _TRIGRAM_SHARE = 40, 0.6
_NAMES_PER_TASK = 500
# Segments per spelling, and the number of spellings whose deletion variants each task sorts.
_STRETCHES, _SHORTENED_PER_TASK = 7, 4_000

# A purchase order is ignored as a blanket order if no name has this share of its invoices.
_OWN_ORDER_SHARE = 0.25


def vendor_master(invoices: DataFrame, min_probability: float = 0.9) -> DataFrame:
    """Map each vendor name to its firm's ID, most frequent name, and name and row counts.

    ``link_probability`` is the name's highest match probability, or null if it has no matches.
    Merges with the lowest values should be reviewed manually.
    """
    records = typed(
        invoices, VENDOR, INVOICE_NUMBER, PO_NUMBER, DEPARTMENT, TOTAL
    ).dropna(subset=[VENDOR])
    records = stage(
        records.withColumn("style", _invoice_number_pattern()).drop(INVOICE_NUMBER)
    )
    names = stage(_build_name_profiles(records))
    candidates = stage(_candidates(names, records))
    matches = stage(
        _select_matches(
            stage(_build_comparison_vectors(candidates, names)), min_probability
        )
    )
    components = connected_components(matches.select("name_a", "name_b"))

    members = label_components(names.select(VENDOR, "rows"), VENDOR, components, "firm")
    firms = members.groupBy("firm").agg(
        most_frequent_name().alias("master_name"),
        count("*").alias("firm_names"),
        F.sum("rows").alias("firm_rows"),
    )
    best_matches = (
        matches.select(explode(array("name_a", "name_b")).alias(VENDOR), "probability")
        .groupBy(VENDOR)
        .agg(F.max("probability").alias("link_probability"))
    )
    resolved_names = Lookup(firms, ["firm"], group_sizes="firm_names").join(members)
    return resolved_names.join(best_matches, VENDOR, "left").select(
        VENDOR,
        name_based_uuid("master_name").alias("vendor_id"),
        "master_name",
        "link_probability",
        col("rows").alias("name_rows"),
        "firm_names",
        "firm_rows",
    )


def _select_matches(pairs: DataFrame, min_probability: float) -> DataFrame:
    """Return the pairs whose match ``probability`` is at least ``min_probability``.

    Names with the same letters and digits always match. Names with no spelling similarity never
    match, because related firms can also share purchase orders and billing patterns.
    """
    is_exact_match = fold("name_a") == nullif(fold("name_b"), lit(""))
    probability = when(is_exact_match, 1.0).when(
        col("spelling") > 0, _match_probability(pairs)
    )
    scored_pairs = pairs.select("name_a", "name_b", probability.alias("probability"))
    return scored_pairs.where(col("probability") >= min_probability)


def _invoice_number_pattern() -> Column:
    """Return the invoice number format: ``inv-0417`` and ``INV-2210`` both give ``INV-9999``."""
    return translate(upper(INVOICE_NUMBER), "012345678", "999999999")


def _build_name_profiles(invoices: DataFrame) -> DataFrame:
    """Return each name's top department/number format pair, mean log amount and normalised form."""
    log_amount = log1p(F.abs(TOTAL))
    billing_stats = invoices.groupBy(VENDOR, DEPARTMENT, "style").agg(
        count("*").alias("count"),
        F.sum(log_amount).alias("levels"),
        count(log_amount).alias("priced"),
    )
    aggs = {
        "rows": F.sum("count"),
        "level": try_divide(F.sum("levels"), F.sum("priced")),
    }
    profiles = latest_per_key(billing_stats, [VENDOR], ["count"], **aggs)
    return profiles.select(
        VENDOR, DEPARTMENT, "style", *aggs, normalize_company_name(VENDOR).alias("core")
    )


def _candidates(names: DataFrame, invoices: DataFrame) -> DataFrame:
    """Generate candidate pairs with a ``shared_order`` flag.

    Each name is paired with similar spellings and the dominant name on each of its purchase orders.
    """
    order_blocks = stage(
        invoices.dropna(subset=[PO_NUMBER])
        .groupBy(VENDOR, xxhash64(PO_NUMBER).alias("block"))
        .agg(count("*").alias("rows"))
    )
    spelling_pairs = _find_spelling_candidates(names.where(col("core") != ""))
    order_pairs = _pair_with_dominant_name(order_blocks, min_share=_OWN_ORDER_SHARE)
    pair_key = least(VENDOR, "partner").alias("name_a"), greatest(
        VENDOR, "partner"
    ).alias("name_b")
    return (
        spelling_pairs.withColumn("shared_order", lit(0))
        .union(order_pairs.withColumn("shared_order", lit(1)))
        .groupBy(*pair_key)
        .agg(F.max("shared_order").alias("shared_order"))
    )


def _find_spelling_candidates(names: DataFrame) -> DataFrame:
    """Pair names with a ``partner`` that has a similar normalised name.

    Blocking keys use the full name, so common prefixes and suffixes do not inflate blocks. Names
    share a block if they are equal as is, without vowels, or after deleting up to two characters
    from each. Longer names and larger edit distances are handled by trigram similarity.
    """
    spellings = stage(
        names.groupBy(col("core").alias("text"))
        .agg(most_frequent_name().alias("id"), F.sum("rows").alias("rows"))
        .withColumn("serial", monotonically_increasing_id())
    )
    variants = col("core"), translate("core", "aeiouy", "")
    blocking_keys = array(
        *(xxhash64(lit(i), variant) for i, variant in enumerate(variants))
    )
    block_members = names.select(VENDOR, "rows", explode(blocking_keys).alias("block"))
    trigram_pairs = similar_pairs(spellings, _TRIGRAM_SHARE, _MAX_EDIT_DISTANCE)
    trigram_pairs = trigram_pairs.where(
        levenshtein("text_a", "text_b", _MAX_EDIT_DISTANCE) > 1
    )
    for side in ("a", "b"):
        name_lookup = spellings.select("text", "id").toDF(f"text_{side}", side)
        trigram_pairs = trigram_pairs.join(name_lookup, f"text_{side}")
    edges = one_edit_edges(spellings).union(trigram_pairs.select("a", "b"))
    return _pair_with_dominant_name(
        block_members.union(_build_deletion_blocks(spellings))
    ).union(edges)


def _build_deletion_blocks(spellings: DataFrame) -> DataFrame:
    """Build blocks of short spellings that are equal after deleting up to two characters from each.

    Each spelling has hundreds of deletion variants, so they are generated after the shuffle. The
    partition key (``route``) hashes a variant's length and segment boundary characters, which
    depend only on which segments had a deletion. Equal variants therefore land in the same
    partition, and each spelling is shuffled once per pair of segments.
    """

    def segment_start(segment: Column | int) -> Column:
        return ceil((col("size") + 1) * segment / _STRETCHES).cast("int")

    # The index one past the last segment means no deletion.
    segment_pairs = list(combinations_with_replacement(range(_STRETCHES + 1), 2))
    deletion_segments = [get(lit(list(side)), "choice") for side in zip(*segment_pairs)]

    def deletions_before(segment: int) -> Column:
        return sum(
            (deletion_segment < segment).cast("int")
            for deletion_segment in deletion_segments
        )

    boundary_chars = (
        substring("text", segment_start(n) + deletions_before(n), 1)
        for n in range(1, _STRETCHES)
    )
    variants = (
        repartition_by_row_count(
            spellings.select("serial", "text"), "serial", _NAMES_PER_TASK
        )
        .where(length("text") < _LONG_NAME)
        .withColumn("choice", explode(lit(list(range(len(segment_pairs))))))
        .withColumn("size", length("text") - deletions_before(_STRETCHES))
        .withColumn("route", F.hash("size", *boundary_chars))
        .repartition(spellings.count() // _SHORTENED_PER_TASK + 1, "route")
    )
    for deletion_segment, min_pos in zip(deletion_segments, (lit(0), col("place"))):
        first_pos = greatest(segment_start(deletion_segment), min_pos)
        last_pos = least(
            segment_start(deletion_segment + 1) - 1, segment_start(_STRETCHES)
        )
        exploded = variants.where(first_pos <= last_pos).withColumn(
            "place", explode(sequence(first_pos, last_pos))
        )
        remaining_text = overlay("text", lit(""), col("place") + 1, lit(1))
        variants = exploded.withColumn("text", remaining_text)

    block_members = variants.select("serial", "route", xxhash64("text").alias("block"))
    block_window = Window.partitionBy("block", "route")
    is_shared = F.min("serial").over(block_window) != F.max("serial").over(block_window)
    shared_blocks = (
        block_members.withColumn("shared", is_shared).where("shared").distinct()
    )
    return stage(shared_blocks.join(spellings, "serial").select("id", "rows", "block"))


def _pair_with_dominant_name(
    block_members: DataFrame, min_share: float = 0.0
) -> DataFrame:
    """Pair each name with its block's most frequent name, if that has ``min_share`` of the rows."""
    has_dominant_name = (count("*") > 1) & (F.max("rows") >= min_share * F.sum("rows"))
    dominant_names = block_members.groupBy("block").agg(
        most_frequent_name().alias("partner"), has_dominant_name.alias("led")
    )
    pairs = lookup_join(block_members, dominant_names.where("led"), ["block"])
    return pairs.where(col(VENDOR) != col("partner")).select(VENDOR, "partner")


def _build_comparison_vectors(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """Compute each pair's agreement level for every comparison in ``INITIAL_M_PROBABILITIES``."""
    profiles = names.select(
        col(VENDOR).alias("name"), "core", "style", DEPARTMENT, "level"
    )
    for side in ("a", "b"):
        side_profiles = profiles.toDF(
            *(f"{column}_{side}" for column in profiles.columns)
        )
        pairs = Lookup(side_profiles, [f"name_{side}"], stored=True).join(pairs)

    def agreement_level(condition: Column) -> Column:
        return coalesce(condition.cast("int"), lit(_UNKNOWN_LEVEL))

    edit_distance = levenshtein("core_a", "core_b", _MAX_EDIT_DISTANCE)
    min_length = least(length("core_a"), length("core_b"))
    # Names that differ in a digit are numbered branches or accounts rather than misspellings.
    digits_a, digits_b = (
        regexp_replace(column, r"\D+", "") for column in ("core_a", "core_b")
    )
    is_dissimilar = (
        (edit_distance < 0) | (5 * edit_distance >= min_length) | (digits_a != digits_b)
    )
    spelling_level = (
        when(is_dissimilar, 0)
        .when(edit_distance == 0, 3)
        .when(edit_distance == 1, 2)
        .otherwise(1)
    )
    return pairs.select(
        "name_a",
        "name_b",
        spelling_level.alias("spelling"),
        "shared_order",
        agreement_level(col("style_a") == col("style_b")).alias("number_style"),
        agreement_level(col(f"{DEPARTMENT}_a") == col(f"{DEPARTMENT}_b")).alias(
            "department"
        ),
        agreement_level(F.abs(col("level_a") - col("level_b")) <= 1).alias("amounts"),
    )


def _match_probability(pairs: DataFrame) -> Column:
    """Return the match probability, fitted on the counts of at most 216 agreement patterns."""
    patterns = np.array(
        sorted(pairs.groupBy(*INITIAL_M_PROBABILITIES).count().collect()), dtype=int
    )
    *levels, counts = patterns.reshape(-1, len(INITIAL_M_PROBABILITIES) + 1).T
    prior, weights = _fit_match_weights(levels, counts)
    log_bayes_factors = (
        coalesce(get(lit(weight.tolist()), name), lit(0.0))
        for name, weight in zip(INITIAL_M_PROBABILITIES, weights)
    )
    return 1 / (1 + exp(-(prior + sum(log_bayes_factors))))


def _fit_match_weights(
    levels: list[np.ndarray], counts: np.ndarray
) -> tuple[float, list[np.ndarray]]:
    """Estimate the prior log odds of a match and the weight of each comparison level using EM."""

    def estimate_level_probs(
        level: np.ndarray, num_levels: int, pair_counts: np.ndarray
    ) -> np.ndarray:
        is_known = level != _UNKNOWN_LEVEL
        smoothed = np.bincount(level[is_known], pair_counts[is_known], num_levels) + 0.5
        return smoothed / smoothed.sum()

    prior = 0.0
    weights = [
        np.log(np.array(m_probs) / m_probs[::-1])
        for m_probs in INITIAL_M_PROBABILITIES.values()
    ]
    while True:
        prev_params = np.hstack([prior, *weights])
        log_bayes_factors = (
            np.where(level == _UNKNOWN_LEVEL, 0, w[level])
            for w, level in zip(weights, levels)
        )
        match_counts = counts / (1 + np.exp(-(prior + sum(log_bayes_factors))))
        non_match_counts = counts - match_counts
        prior = float(np.log((match_counts.sum() + 1) / (non_match_counts.sum() + 1)))
        weights = [
            np.log(
                estimate_level_probs(level, len(weight), match_counts)
                / estimate_level_probs(level, len(weight), non_match_counts)
            )
            for weight, level in zip(weights, levels)
        ]
        if np.abs(np.hstack([prior, *weights]) - prev_params).max() < _TOLERANCE:
            return prior, weights


def vendor_identity_resolution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the vendor master, which maps every name in the export and the feed to its firm.

    Matching combines spelling with billing patterns, so misspellings are merged while distinct
    firms with similar names stay separate. Returns the table saved as ``vendor_master``.
    """
    fields = (INVOICE_NUMBER, VENDOR, PO_NUMBER, DEPARTMENT, TOTAL)
    versions = read_updates(spark, data_dir).select(*fields, *VERSION_FIELDS)
    latest_versions = latest_per_key(
        versions, [INVOICE_NUMBER, VENDOR], VERSION_FIELDS
    ).select(*fields)
    master = vendor_master(
        read_invoices(spark, data_dir).select(*fields).union(latest_versions)
    )
    out_dir = out_dir or storage.new_work_path(spark, "vendors")
    return replace_folder(master, storage.join(out_dir, "vendor_master"))

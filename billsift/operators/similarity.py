"""Find near-duplicate texts without an all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    arrow_udf,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    explode_outer,
    floor,
    inline,
    left,
    levenshtein,
    lit,
    pmod,
    posexplode,
    right,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from billsift.functions.hashing import fingerprint
from billsift.functions.text import trigrams
from billsift.operators.fields import evaluate_once
from billsift.operators.skew import Lookup, repartition_by_row_count, tiled_join
from billsift.operators.staging import stage

# Maximum MinHash values per band, and the acceptable false negative rate at the threshold.
# For low thresholds, the band width is reduced to meet that rate within ``MAX_BANDS`` bands.
BAND_WIDTH = 8
MAX_BANDS = 70
MISS_RATE = 0.005

# Buckets with more texts than this are split before pairing. For smaller buckets, pruning pairs
# by signature is cheaper than shuffling each text several more times.
CROWDED_BUCKET = 1024

# Each text explodes into dozens of rows, so a few thousand texts are enough to justify a task.
_TEXTS_PER_TASK = 2_000
# Tiles can be large because few of their pairs pass the join filter.
_TILE_TEXTS = 4_096


def one_edit_edges(texts_df: DataFrame) -> DataFrame:
    """Return enough edges between ``id``s to connect all ``text``s at edit distance 1.

    ``texts_df`` must be materialized and hold distinct texts. Two texts are one insertion, deletion
    or substitution apart if and only if substituting or inserting a wildcard gives them the same
    pattern. Texts that share a pattern are linked to the smallest ``id`` rather than pairwise, and
    their number is bounded by the alphabet size.

    Such texts also match outside the third of the pattern that contains the wildcard. Few others
    do, so wildcards are generated only for the thirds that pass this cheaper prefilter.
    """
    length = F.length("text")
    size = col("size")
    segment = col("third")
    pos = col("spot")
    start = floor(size * segment / 3)
    end = floor(size * (segment + 1) / 3)

    def build_masked_key(mask_start: Column, mask_end: Column) -> list[Column]:
        return [size, left("text", mask_start), right("text", size - mask_end)]

    segments_df = (
        repartition_by_row_count(texts_df.select("id", "text"), "id", _TEXTS_PER_TASK)
        .withColumn("size", explode(array(length, length + 1)))
        .withColumn("third", explode(lit([0, 1, 2])))
        .where(start < end)
        .withColumn("rest", xxhash64(*build_masked_key(start, end)))
    )
    shared_keys_df = segments_df.groupBy("rest").count().where(col("count") > 1)
    patterns_df = (
        Lookup(shared_keys_df, ["rest"], group_sizes="count")
        .join(segments_df, "left_semi")
        .withColumn("spot", explode(sequence(start, end - 1)))
        .select("id", inline(array(fingerprint(*build_masked_key(pos, pos + 1)))))
    )
    min_id = F.min("id").over(Window.partitionBy("high", "low"))
    return patterns_df.select("id", min_id.alias("first")).where(
        col("id") != col("first")
    )


def similar_pairs(
    texts_df: DataFrame, threshold: float, max_edits: int | None = None
) -> DataFrame:
    """Return pairs ``text_a``, ``text_b`` with trigram Jaccard ``similarity`` >= ``threshold``.

    ``texts_df`` must be materialized, with unique ``id`` and ``text`` values. MinHash LSH generates
    candidates and each is verified exactly, so there are no false positives and the expected false
    negative rate is at most ``MISS_RATE``. If set, ``max_edits`` also limits the edit distance.
    """
    gram_hashes = transform(trigrams("text"), lambda gram: xxhash64(gram))
    gram_sets_df = stage(
        repartition_by_row_count(texts_df, "id", _TEXTS_PER_TASK)
        .where(F.length("text") >= 3)
        .select("text", gram_hashes.alias("grams"))
    )
    pairs_df = _candidates(gram_sets_df, threshold)
    if max_edits is not None:
        pairs_df = pairs_df.where(levenshtein("text_a", "text_b", max_edits) >= 0)
    overlap = F.size(array_intersect(trigrams("text_a"), trigrams("text_b")))
    overlap_df = evaluate_once(pairs_df.distinct(), shared=overlap)
    similarity = col("shared") / (col("size_a") + col("size_b") - col("shared"))
    scored_df = overlap_df.select("text_a", "text_b", similarity.alias("similarity"))
    return scored_df.where(col("similarity") >= threshold)


def _candidates(gram_sets_df: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs that may meet the threshold, once per shared bucket.

    Names made of common words collide by chance, producing a quadratic number of pairs. Size and
    signature filters prune these inside the join, before they are emitted as rows.
    """

    def select_side(df: DataFrame, suffix: str) -> DataFrame:
        aliased = (
            col(name).alias(f"{name}_{suffix}")
            for name in ("text", "size", "signature")
        )
        return df.select("bucket", *aliased)

    bucketed_df = _assign_lsh_buckets(gram_sets_df, threshold)
    hot_counts_df = (
        bucketed_df.groupBy("bucket").count().where(col("count") > CROWDED_BUCKET)
    )
    hot_lookup = Lookup(hot_counts_df, ["bucket"], group_sizes="count")
    regular_df = (
        hot_lookup.join(bucketed_df, "left_anti")
        if hot_lookup.row_count
        else bucketed_df
    )
    pairs_df = select_side(regular_df, "a").join(
        select_side(regular_df, "b").hint("merge"), "bucket"
    )
    if hot_lookup.row_count:
        split_df = stage(
            _split_buckets_by_prefix(
                stage(hot_lookup.join(bucketed_df, "left_semi")),
                gram_sets_df,
                threshold,
            )
        )
        smaller_df = select_side(split_df.where("may_be_smaller"), "a")
        pairs_df = pairs_df.unionByName(
            tiled_join(select_side(split_df, "b"), smaller_df, "bucket", _TILE_TEXTS)
        )

    size_a, size_b = col("size_a"), col("size_b")
    min_symmetric_diff = bit_count(col("signature_a").bitwiseXOR(col("signature_b")))
    max_symmetric_diff = (size_a + size_b) * ((1 - threshold) / (1 + threshold)) + 1e-9
    is_ordered = (size_a < size_b) | (
        (size_a == size_b) & (col("text_a") < col("text_b"))
    )
    is_candidate = (min_symmetric_diff <= max_symmetric_diff) & (
        size_a / size_b >= threshold
    )
    return pairs_df.where(is_candidate & is_ordered).select(
        "text_a", "text_b", "size_a", "size_b"
    )


def _assign_lsh_buckets(gram_sets_df: DataFrame, threshold: float) -> DataFrame:
    """Return one row per text and MinHash bucket, with its gram set's ``size`` and ``signature``.

    Each gram flips one bit of the signature. Shared grams cancel out, so the Hamming distance
    between two signatures is a lower bound on the size of the sets' symmetric difference.
    """

    def flip_bit(acc: Column, gram: Column) -> Column:
        bit_index = pmod(gram, lit(64)).cast("int")
        return acc.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )

    signature = aggregate("grams", lit(0).cast("long"), flip_bit)
    signatures_df = evaluate_once(
        gram_sets_df, size=F.size("grams"), signature=signature
    )
    bucket = explode_outer(_band_keys("grams", *_choose_band_params(threshold)))
    return stage(
        signatures_df.select("text", "size", "signature", bucket.alias("bucket"))
    )


def _split_buckets_by_prefix(
    bucketed_df: DataFrame, gram_sets_df: DataFrame, threshold: float
) -> DataFrame:
    """Split buckets by prefix filtering on the rarest grams, without losing any qualifying pair.

    Sets that overlap in at least ``k`` grams share one outside the ``k - 1`` most frequent of each.
    The smaller set of a pair needs a larger fraction of its grams in the overlap, so its prefix is
    shorter (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection").
    """

    def get_prefix_length(overlap_ratio: float) -> Column:
        return col("size") - ceil(col("size") * overlap_ratio - 1e-9) + 1

    hot_sets_df = gram_sets_df.join(bucketed_df, "text", "left_semi")
    grams_df = stage(hot_sets_df.select("text", explode("grams").alias("gram")))
    sorted_grams_df = (
        Lookup(grams_df.groupBy("gram").count(), ["gram"], group_sizes="count")
        .join(grams_df)
        .groupBy("text")
        .agg(sort_array(collect_list(struct("count", "gram")))["gram"].alias("grams"))
    )
    prefix = posexplode(F.slice("grams", 1, get_prefix_length(threshold))).alias(
        "place", "gram"
    )
    in_short_prefix = col("place") < get_prefix_length(2 * threshold / (1 + threshold))
    return (
        bucketed_df.join(sorted_grams_df, "text")
        .select("text", "size", "signature", "bucket", prefix)
        .withColumns(
            {"bucket": xxhash64("bucket", "gram"), "may_be_smaller": in_short_prefix}
        )
        .drop("place", "gram")
    )


def _choose_band_params(threshold: float) -> tuple[int, int]:
    """Return the LSH band count and band width for ``threshold``."""
    for width in range(BAND_WIDTH, 0, -1):
        bands = math.ceil(
            math.log(MISS_RATE) / math.log(max(1 - threshold**width, MISS_RATE))
        )
        if bands <= MAX_BANDS:
            break
    return bands, width


def _band_keys(grams_col: str, bands: int, width: int) -> Column:
    """Return one key per band. Sets with similarity s share each with probability s ** width."""
    odd_multipliers = (
        np.random.default_rng(0).integers(2**64, size=(bands, width), dtype="u8") | 1
    )

    @arrow_udf("array<long>")
    def compute_band_keys(hashed_sets: pa.Array) -> pa.Array:
        hashes = hashed_sets.flatten().to_numpy().view("u8")
        offsets = hashed_sets.offsets.to_numpy()
        keys = np.zeros((len(hashed_sets), bands), dtype="u8")
        for band, multipliers in enumerate(odd_multipliers):
            for multiplier in multipliers:
                keys[:, band] += np.minimum.reduceat(
                    hashes * multiplier, offsets[:-1] - offsets[0]
                )
        return pa.ListArray.from_arrays(
            range(0, keys.size + 1, bands), keys.ravel().view("i8")
        )

    return compute_band_keys(grams_col)

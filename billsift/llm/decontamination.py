"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Benchmark items are split into sliding windows, each a set of word shingles. A document containing
``needed`` of a window's ``n`` shingles must contain at least one of any ``n - needed + 1`` of them.
Only that many are joined, the rarest in the corpus, which leaves few candidates to verify (Xiao et
al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from billsift.llm.corpus import (
    KEY_COLUMNS,
    alphanumeric_words,
    index_range,
    with_document_key,
)
from billsift.operators.bloom import BloomFilter
from billsift.operators.skew import Lookup, lookup_join
from billsift.operators.staging import stage_and_measure


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark item in a document."""

    window_words: int = 10
    """Number of consecutive item words to match. A shorter, non-empty item forms one window."""
    shingle_words: int = 3
    min_percent: int = 100
    """Percentage of a window's shingles that must match by position; 100 means an exact match."""

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.window_words and 0 < self.min_percent <= 100
        ):
            raise ValueError(f"nothing can match under {self}")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find where windows of the ``benchmark`` (``item_id``, ``text``) occur in each row's text.

    Returns ``doc_id``, ``n_words``, ``hit_words`` (zero-based positions of the words in any match)
    and ``item_ids`` (as sorted strings). ASCII case and punctuation are ignored. Null texts are
    treated as empty on both sides. Benchmark rows sharing an id are one item. An item with a null
    id contributes to ``hit_words`` but not to ``item_ids``.
    """
    texts = with_document_key(docs)
    return lookup_join(
        texts.select(
            *KEY_COLUMNS,
            size(alphanumeric_words(col("text"))).cast("long").alias("n_words"),
        ),
        _find_window_matches(texts, benchmark, config),
        KEY_COLUMNS,
        "left",
    ).select(
        "doc_id",
        "n_words",
        coalesce("hit_words", array()).alias("hit_words"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that match any benchmark window and return the rest unchanged."""
    texts = with_document_key(docs)
    contaminated = _find_window_matches(texts, benchmark, config).select(*KEY_COLUMNS)
    return lookup_join(texts, contaminated, KEY_COLUMNS, "left_anti").select("row.*")


def _find_window_matches(
    texts: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per document that matches a benchmark window."""
    benchmark_shingles, stats = stage_and_measure(
        _window_shingles(benchmark, config), narrowest=F.min("width")
    )
    widths = range(stats["narrowest"] or config.shingle_words, config.shingle_words + 1)
    shingles = _document_shingles(texts, widths, config.window_words)
    frequencies = (
        _prefilter_shingles(shingles, benchmark_shingles, stats["rows"])
        .groupBy("shingle")
        .count()
    )
    prefix_index = Lookup(
        _build_prefix_index(benchmark_shingles, frequencies), ["shingle"]
    )
    candidates = (
        prefix_index.join(
            _prefilter_shingles(shingles, prefix_index.table, prefix_index.row_count)
        )
        .select(
            *KEY_COLUMNS,
            "n_words",
            "place",
            "nearby",
            "nearby_start",
            inline("windows"),
        )
        .withColumn("start", col("place") - col("offset"))
    )
    end = col("start") + size("window")
    matches = candidates.where(
        when(
            (col("start") >= 0) & (end <= col("n_words")),
            _count_matching_shingles() >= col("needed"),
        )
    )
    return matches.groupBy(*KEY_COLUMNS).agg(
        _collect_sorted_union(sequence("start", end - 1)).alias("hit_words"),
        _collect_sorted_union(col("item_ids")).alias("item_ids"),
    )


def _window_shingles(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per shingle of each distinct benchmark window."""
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"),
        alphanumeric_words(col("text")).alias("words"),
    ).where(size("words") > 0)
    length = least(size("words"), lit(config.window_words))
    windows = (
        items.withColumn("first", explode(sequence(lit(1), size("words") - length + 1)))
        .groupBy(F.slice("words", col("first"), length).alias("window"))
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("width", least(size("window"), lit(config.shingle_words)))
        .withColumn("n_shingles", size("window") - col("width") + 1)
        .withColumn("needed", ceil(col("n_shingles") * config.min_percent / 100))
    )
    return windows.withColumn(
        "offset", explode(index_range(col("n_shingles")))
    ).withColumn("shingle", _shingle_hash("window", "offset", config.shingle_words))


def _document_shingles(texts: DataFrame, widths: range, window_words: int) -> DataFrame:
    """Return one row per document shingle, with the context words a matching window could span."""
    positions = texts.select(
        *KEY_COLUMNS, alphanumeric_words(col("text")).alias("words")
    ).withColumn("place", explode(index_range(size("words"))))
    nearby_start = greatest(col("place") - window_words + 1, lit(0))
    return positions.select(
        *KEY_COLUMNS,
        size("words").alias("n_words"),
        "place",
        nearby_start.alias("nearby_start"),
        F.slice("words", nearby_start + 1, 2 * window_words - 1).alias("nearby"),
        explode(array([_shingle_hash("words", "place", n) for n in widths])).alias(
            "shingle"
        ),
    )


def _prefilter_shingles(
    shingles: DataFrame, targets: DataFrame, target_count: int
) -> DataFrame:
    """Drop nearly all non-target shingles map-side with a Bloom filter, for any benchmark size."""
    hash_col = col("shingle")
    return BloomFilter.of(targets, hash_col, target_count).split(shingles, hash_col)[1]


def _build_prefix_index(
    benchmark_shingles: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Build an inverted index from corpus shingles to windows, using their rarest shingles only."""
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    posting = struct("window", "offset", "width", "n_shingles", "needed", "item_ids")
    return (
        lookup_join(benchmark_shingles, frequencies, ["shingle"], "left")
        .withColumn("rank", row_number().over(by_frequency))
        .where(col("rank") <= col("n_shingles") - col("needed") + 1)
        .where(col("count").isNotNull())
        .groupBy("shingle")
        .agg(collect_list(posting).alias("windows"))
    )


def _shingle_hash(words_col: str, start_col: str, width: int) -> Column:
    """Hash ``width`` words from position ``start_col``, or fewer at the end of the array."""
    return xxhash64(*(get(words_col, col(start_col) + i) for i in range(width)))


def _count_matching_shingles() -> Column:
    """Count a candidate window's shingles that match by position, comparing words, not hashes."""
    shift = col("start") - col("nearby_start")
    width = col("width")
    return size(
        F.filter(
            sequence(lit(1), "n_shingles"),
            lambda i: F.slice("window", i, width)
            == F.slice("nearby", i + shift, width),
        )
    )


def _collect_sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))

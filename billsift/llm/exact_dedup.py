"""Exact deduplication using two-pass Bloom filtering.

The first pass adds all text digests to a counting Bloom filter and keeps the cells hit at least
twice. The second pass tests every row against those cells. A row that misses any cell is guaranteed
unique and skips the shuffle; only the remaining candidates are shuffled and grouped by digest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, sha2, struct, xxhash64

from billsift.llm.corpus import with_document_key
from billsift.operators.bloom import BloomFilter
from billsift.operators.skew import Lookup
from billsift.operators.staging import stage_and_measure

_DIGEST_COLUMN = "text_sha256"


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Map each row to the document to keep among those with identical text.

    Returns ``doc_id``, ``keep_id`` (the largest id in the group), ``group_size``, ``kept`` and
    ``text_sha256``. Null and empty texts are treated as equal. Duplicate rows each count towards
    the group size and get the same result. A null id is kept only if its group has no non-null id.
    """
    digests, stats = stage_and_measure(_with_digest(docs).drop("row"))
    unique, candidates = _split_unique_and_candidates(digests, stats["rows"])
    groups = candidates.groupBy(_DIGEST_COLUMN).agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    grouped = Lookup(groups, [_DIGEST_COLUMN], group_sizes="group_size").join(
        candidates
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return singletons.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), _DIGEST_COLUMN
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping exactly one full row with the largest ``doc_id`` per group."""
    unique, candidates = _split_unique_and_candidates(_with_digest(docs), docs.count())
    deduplicated = candidates.groupBy(_DIGEST_COLUMN).agg(
        max_by("row", struct("doc_id")).alias("row")
    )
    return unique.select("row").union(deduplicated.select("row")).select("row.*")


def _with_digest(docs: DataFrame) -> DataFrame:
    return with_document_key(docs).select(
        "doc_id", sha2("text", 256).alias(_DIGEST_COLUMN), "row"
    )


def _split_unique_and_candidates(
    df: DataFrame, row_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split into rows that are guaranteed unique and candidate duplicates."""
    hash_col = xxhash64(_DIGEST_COLUMN)
    return BloomFilter.of_repeats(df, hash_col, row_count).split(df, hash_col)

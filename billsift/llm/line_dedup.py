"""Deduplicate passages using content-defined chunking of lines.

A rolling hash over the hashes of the last few lines sets chunk boundaries, and a long line forms its
own chunk. Both rules are position-independent, so every copy of a passage is split the same way and
its chunks can be matched across the corpus.

Lines at the edge of a passage may share a chunk with other text, and a passage of a few lines may
contain no complete chunk. Overlapping sliding-window chunks (bridges) handle this for long passages.
"""

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    array_remove,
    array_repeat,
    array_union,
    coalesce,
    col,
    collect_set,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from billsift.functions.binding import let
from billsift.llm.corpus import KEY_COLUMNS, index_range, with_document_key
from billsift.operators.skew import Lookup, lookup_join
from billsift.operators.staging import stage

# A span's first line and length are packed into one long, because Spark's array set operations take
# quadratic time on structs.
_LENGTH_BITS = 32


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk boundary settings and size thresholds for removing duplicate passages."""

    window_lines: int = 2
    """Rolling hash window size, in lines."""
    mean_lines: int = 2
    """Expected chunk length, in lines."""
    min_lines: int = 2
    """Minimum number of non-blank lines for a run of duplicate chunks to be removed."""
    paragraph_words: int = 50
    """Word count above which a duplicate run is always removed and a line forms its own chunk."""
    bridges: bool = True
    """Whether to add a chunk for the lines spanned by each window of ``paragraph_words + 1`` words."""


def find_repeated_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines`` and zero-based ``removed_lines`` per row.

    Among byte-identical chunks, the first occurrence in the smallest ``doc_id`` (nulls first) is
    kept. Duplicate runs of whole lines with more than ``paragraph_words`` words are always removed,
    and the first occurrence of a line never is. An isolated short duplicate line, such as a heading,
    is kept everywhere. Lines are split on line feeds. Null text stays null, and duplicate input rows
    are not deduplicated against each other.
    """
    return _deduplicate_chunks(docs, config).select(
        "doc_id", "text", "n_lines", "removed_lines"
    )


def remove_repeated_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the rows with deduplicated text, dropping those that contained only duplicate chunks."""
    return (
        _deduplicate_chunks(docs, config)
        .where((size("removed_lines") == 0) | col("text").rlike(r"\S"))
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def split_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Split documents into one row per ``chunk``, covering lines ``first`` to ``end`` (exclusive).

    With bridges disabled, each line belongs to exactly one chunk.
    """

    def compute_line_stats(line: Column) -> Column:
        return struct(xxhash64(line).alias("hash"), _words(line, config).alias("words"))

    def build_spans(line_stats: Column) -> Column:
        spans = _content_defined_spans(line_stats, config)
        if not config.bridges:
            return spans
        return array_union(
            spans, _bridge_spans(line_stats["words"], config.paragraph_words)
        )

    first, end = _decode_span(col("span"))
    chunk = array_join(F.slice("lines", first + 1, end - first), "\n")
    # Build the text one chunk at a time, after the explode. Use explode_outer because a plain explode
    # would add a filter that recomputes the spans.
    return (
        with_document_key(docs)
        .select(*KEY_COLUMNS, split("text", "\n").alias("lines"))
        .withColumn("spans", let(transform("lines", compute_line_stats), build_spans))
        .withColumn("span", explode_outer("spans"))
        .select(
            *KEY_COLUMNS, first.alias("first"), end.alias("end"), chunk.alias("chunk")
        )
    )


def _words(text: Column, config: ChunkingConfig) -> Column:
    """Count words, stopping once the count is certain to exceed ``paragraph_words``."""
    return size(array_remove(split(text, r"\s+", config.paragraph_words + 2), ""))


def _content_defined_spans(line_stats: Column, config: ChunkingConfig) -> Column:
    """Return the line spans delimited by rolling hash boundaries and long lines."""

    def is_boundary(end: Column) -> Column:
        window = (
            shiftrightunsigned(
                coalesce(get(line_stats, end - 1 - lag)["hash"], lit(0)), lag
            )
            for lag in range(config.window_lines)
        )
        rolling_hash = functools.reduce(
            lambda left, right: left.bitwiseXOR(right), window
        )
        return (
            (end == size(line_stats))
            | (rolling_hash % config.mean_lines == 0)
            | (get(line_stats, end - 1)["words"] > config.paragraph_words)
            | (get(line_stats, end)["words"] > config.paragraph_words)
        )

    def ends_to_spans(ends: Column) -> Column:
        starts = F.slice(array_prepend(ends, 0), 1, size(ends))
        return zip_with(starts, ends, _encode_span)

    return let(F.filter(sequence(lit(1), size(line_stats)), is_boundary), ends_to_spans)


def _bridge_spans(word_counts: Column, lookahead: int) -> Column:
    """Return the line span from each word to the word ``lookahead`` positions later."""

    def build_spans(line_indices: Column) -> Column:
        count = greatest(size(line_indices) - lookahead, lit(0))
        first_lines = F.slice(line_indices, 1, count)
        last_lines = F.slice(line_indices, lookahead + 1, count)
        return zip_with(
            first_lines, last_lines, lambda first, last: _encode_span(first, last + 1)
        )

    repeated_indices = transform(
        word_counts, lambda num_words, i: array_repeat(i, num_words)
    )
    return let(flatten(repeated_indices), build_spans)


def _encode_span(first: Column, end: Column) -> Column:
    return shiftleft(first.cast("long"), _LENGTH_BITS) + (end - first)


def _decode_span(span: Column) -> tuple[Column, Column]:
    first = shiftright(span, _LENGTH_BITS).cast("int")
    return first, first + (span % (1 << _LENGTH_BITS)).cast("int")


def _find_duplicate_runs(chunks: DataFrame) -> DataFrame:
    """Return the ``firsts`` and ``ends`` of duplicate line runs for each document that has any."""
    hashed = chunks.select(
        *KEY_COLUMNS,
        _encode_span(col("first"), col("end")).alias("span"),
        "chunk",
        xxhash64("chunk").alias("fingerprint"),
    )
    duplicate_hashes = hashed.groupBy("fingerprint").count().where(col("count") > 1)
    candidates = stage(
        Lookup(duplicate_hashes, ["fingerprint"], group_sizes="count").join(hashed)
    )
    # Also group by chunk content so that hash collisions cannot cause false duplicates.
    originals = (
        candidates.groupBy("fingerprint", "chunk")
        .agg(F.min(struct(*KEY_COLUMNS, "span")).alias("place"))
        .select("place.*", lit(True).alias("is_original"))
    )

    def expand_span(span: Column) -> Column:
        first, end = _decode_span(span)
        return sequence(first, end - 1)

    duplicate_spans = array_except(
        collect_set("span"), collect_set(when(col("is_original"), col("span")))
    )
    covered_lines = sort_array(
        array_distinct(flatten(transform("repeats", expand_span)))
    )
    # Merge adjacent lines: a run starts where no covered line ends, and ends where none starts.
    line_ends = transform("covered", lambda line: line + 1)
    return (
        originals.union(candidates.select(*KEY_COLUMNS, "span", lit(False)))
        .groupBy(*KEY_COLUMNS)
        .agg(duplicate_spans.alias("repeats"))
        .where(size("repeats") > 0)
        .withColumn("covered", covered_lines)
        .select(
            *KEY_COLUMNS,
            array_except("covered", line_ends).alias("firsts"),
            array_except(line_ends, "covered").alias("ends"),
        )
    )


def _deduplicate_chunks(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    def should_remove(lines: Column, run: Column) -> Column:
        non_blank = F.filter(run, lambda i: lines[i].rlike(r"\S"))
        num_words = _words(array_join(transform(run, lambda i: lines[i]), " "), config)
        return (size(non_blank) >= config.min_lines) | (
            num_words > config.paragraph_words
        )

    runs = zip_with("firsts", "ends", lambda first, end: sequence(first, end - 1))

    def remove_lines(lines: Column, removed: Column) -> Column:
        remaining = array_except(index_range(size(lines)), removed)
        remaining_text = array_join(transform(remaining, lambda i: lines[i]), "\n")
        return struct(
            when(size(removed) > 0, remaining_text)
            .otherwise(col("row.text"))
            .alias("text"),
            size(lines).alias("n_lines"),
            removed.alias("removed_lines"),
        )

    def deduplicate_lines(lines: Column) -> Column:
        removed = flatten(F.filter(runs, lambda run: should_remove(lines, run)))
        return let(
            coalesce(removed, array()), lambda removed: remove_lines(lines, removed)
        )

    # Wrap in a generator (inline) so that a downstream filter does not recompute the expression.
    deduplicated = inline(
        transform(array(split(coalesce("row.text", lit("")), "\n")), deduplicate_lines)
    )
    duplicate_runs = _find_duplicate_runs(split_chunks(docs, config))
    docs_with_runs = lookup_join(
        with_document_key(docs).drop("text"), duplicate_runs, KEY_COLUMNS, "left"
    )
    return docs_with_runs.select("doc_id", deduplicated, "row")

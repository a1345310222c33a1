"""Redact PII from documents, along with correlated terms that could re-identify it.

Masking a phone number is of little use if the name next to it only ever occurs with that number.
Each identifier is therefore treated as a protected entity with information content -log P(entity).
The disclosure risk of a co-occurring term is its pointwise mutual information (PMI) with the entity
over the corpus. A term above the disclosure threshold is generalised to its stem (a short prefix),
or removed if the stem also exceeds the threshold
(Sánchez and Batet, "C-sanitized: A Privacy Model for Document Redaction and Sanitization", 2016).

Every text contains some rare words by chance, so the estimate for a pair that co-occurs in only one
text is smoothed by adding the entity's number of distinct texts to the term's document frequency.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    lower,
    map_from_arrays,
    map_from_entries,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from billsift.functions.binding import let
from billsift.llm.corpus import with_document_key, prefix_scan
from billsift.llm.identifiers import IDENTIFIER_TYPES, IdentifierType
from billsift.operators.bloom import BloomFilter
from billsift.operators.skew import Lookup, lookup_join
from billsift.operators.staging import stage, stage_and_measure

TERM, REMOVED = "term", "[REMOVED]"
_LETTER = r"[\p{L}\p{M}]"
_PAGE_CHARS = 512


@dataclass(frozen=True)
class SanitisationPolicy:
    """The identifier types to redact and the disclosure threshold for correlated terms."""

    protected: Sequence[IdentifierType] = IDENTIFIER_TYPES
    max_disclosure: float = 0.8
    """Maximum fraction of an entity's information content that a single term may disclose."""
    stem_letters: int = 2
    """Number of leading letters kept when a term is generalised."""


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return the ``doc_id``, sanitised ``text`` and redacted ``spans`` for each row.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
    ``replacement``. Spans are sorted by start, then by kind in policy order. Identifiers of
    different kinds may overlap; all their characters are replaced. A revealing term is replaced
    throughout each document that mentions its entity, regardless of distance, so a document without
    identifiers is never changed. Null text produces an empty string with no spans.
    """
    texts = with_document_key(docs).drop("row")
    text_hash = col("text_hash")
    identifiers = concat(*(id_type.spans(col("text")) for id_type in policy.protected))
    revealing_terms = _find_revealing_terms(texts, identifiers, policy)
    replacements = Lookup(
        _build_replacement_maps(revealing_terms, policy), ["text_hash"]
    )
    unmatched, candidates = BloomFilter.of(
        replacements.table, text_hash, replacements.row_count
    ).split(texts, text_hash)
    spans = let(identifiers, lambda id_spans: _build_redaction_spans(id_spans, policy))
    return (
        replacements.join(candidates, "left")
        .unionByName(unmatched, allowMissingColumns=True)
        .withColumn("spans", spans)
        .select("doc_id", let(col("spans"), _apply_redactions).alias("text"), "spans")
    )


def _find_entity_mentions(
    texts: DataFrame, identifiers: Column, policy: SanitisationPolicy
) -> DataFrame:
    """Return ``entities``, ``terms`` and a ``rows`` count per distinct text with identifiers."""

    def extract_mentions(spans: Column) -> Column:
        entities = transform(spans, lambda span: xxhash64(span["kind"], span["value"]))
        mentions = struct(
            array_distinct(entities).alias("entities"),
            _terms_and_stems(col("text"), policy).alias("terms"),
        )
        return when(size(spans) > 0, array(mentions))

    return (
        texts.select("text_hash", inline(let(identifiers, extract_mentions)))
        .groupBy("text_hash", "entities", "terms")
        .agg(count("*").alias("rows"))
    )


def _split_into_pages() -> Column:
    """Split the text into fixed-length pages, since indexing into UTF-8 requires a linear scan."""
    return regexp_extract_all("text", lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)


def _paged_substring(pages: Column, start: Column, end: Column) -> Column:
    first, last = (floor(offset / _PAGE_CHARS).cast("int") for offset in (start, end))
    page_text = array_join(
        F.slice(pages, first + 1, greatest(last - first + 1, lit(0))), ""
    )
    return page_text.substr(start % _PAGE_CHARS + 1, end - start)


def _terms_and_stems(text: Column, policy: SanitisationPolicy) -> Column:
    words = array_distinct(regexp_extract_all(text, lit(f"{_LETTER}+"), 0))
    return let(
        transform(words, lambda word: lower(word)),
        lambda terms: array_union(
            terms, transform(terms, lambda term: _stem(term, policy))
        ),
    )


def _stem(term: Column, policy: SanitisationPolicy) -> Column:
    return concat(substring(term, 1, policy.stem_letters), lit("*"))


def _count_entity_mentions(mentions: DataFrame) -> DataFrame:
    """Return each text's ``entities`` with the number of rows and distinct texts mentioning each.

    Entities that occur in exactly the same texts have the same revealing terms, so only one
    representative is kept. This avoids a cross product of names and numbers in a phone directory.
    """
    entity_mentions = mentions.select(
        "text_hash", "rows", explode("entities").alias("entity")
    )
    representatives = (
        entity_mentions.groupBy("entity")
        .agg(
            F.sum("rows").alias("with_entity"),
            count("*").alias("entity_texts"),
            bit_xor("text_hash").alias("texts_hash"),
        )
        .groupBy("with_entity", "entity_texts", "texts_hash")
        .agg(F.min("entity").alias("entity"))
    )
    return (
        lookup_join(entity_mentions, representatives, ["entity"])
        .groupBy("text_hash")
        .agg(
            collect_list(struct("entity", "with_entity", "entity_texts")).alias(
                "entities"
            )
        )
    )


def _find_revealing_terms(
    texts: DataFrame, identifiers: Column, policy: SanitisationPolicy
) -> DataFrame:
    """Find terms and stems over the disclosure threshold for any entity in each ``text_hash``."""
    mentions, metrics = stage_and_measure(
        _find_entity_mentions(texts, identifiers, policy),
        terms=coalesce(F.sum(size("terms")), lit(0)),
    )
    mention_terms = mentions.select(explode("terms").alias("term"))
    term_hash = xxhash64("term")
    all_terms = texts.select(
        explode(_terms_and_stems(col("text"), policy)).alias("term")
    )
    _, matched_terms = BloomFilter.of(mention_terms, term_hash, metrics["terms"]).split(
        all_terms, term_hash
    )
    term_counts = matched_terms.groupBy("term").agg(count("*").alias("with_term"))
    information = log2(lit(texts.count()) / col("with_entity"))

    def exceeds_threshold(pair_count: Column, term_count: Column) -> Column:
        return (
            information + log2(pair_count / term_count)
            > policy.max_disclosure * information
        )

    cooccurrences = (
        lookup_join(
            mentions.drop("entities"), _count_entity_mentions(mentions), ["text_hash"]
        )
        .select("text_hash", "rows", "terms", inline("entities"))
        .withColumn("term", explode("terms"))
        .drop("terms")
    )
    # Skip counting pairs that would be safe even if the term occurred in every row of the entity.
    candidates = stage(
        lookup_join(cooccurrences, term_counts, ["term"]).where(
            exceeds_threshold(col("with_entity"), col("with_term"))
        )
    )
    pairs = candidates.groupBy(
        "entity", "term", "with_entity", "entity_texts", "with_term"
    ).agg(F.sum("rows").alias("with_both"), count("*").alias("texts"))
    smoothed_count = col("with_term") + when(
        col("texts") == 1, col("entity_texts")
    ).otherwise(0)
    revealing_pairs = pairs.where(
        exceeds_threshold(col("with_both"), smoothed_count)
    ).select("entity", "term")
    revealing_terms = lookup_join(
        candidates, revealing_pairs, ["entity", "term"], "left_semi"
    )
    return revealing_terms.select("text_hash", "term")


def _build_replacement_maps(
    revealing_terms: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Build a nested ``terms`` map (stem -> term -> replacement) per text with revealing terms.

    Spark map lookups are linear scans, so two levels keep lookups fast for long texts.
    """
    stem = col("stem")

    def choose_replacement(term: Column) -> Column:
        is_stem_safe = (length(term) > policy.stem_letters) & ~array_contains(
            "terms", stem
        )
        return when(is_stem_safe, stem).otherwise(lit(REMOVED))

    entry = struct(
        stem, map_from_arrays("terms", transform("terms", choose_replacement))
    )
    return (
        revealing_terms.groupBy("text_hash", _stem(col("term"), policy).alias("stem"))
        .agg(collect_set("term").alias("terms"))
        .groupBy("text_hash")
        .agg(map_from_entries(collect_list(entry)).alias("terms"))
    )


def _build_redaction_spans(identifiers: Column, policy: SanitisationPolicy) -> Column:
    """Build sorted replacement spans for identifiers and the revealing terms outside them."""
    terms = col("terms")

    def get_replacement(term: Column) -> Column:
        return terms[_stem(term, policy)][term]

    def is_revealing(word: Column) -> Column:
        return get_replacement(lower(word)).isNotNull()

    term_type = IdentifierType(TERM, f"{_LETTER}+", is_revealing, lower)
    kinds = lit([*(id_type.name for id_type in policy.protected), TERM])

    def drop_overlapping_terms(spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            prev_end = get(max_ends, index - 1)
            next_start = get(spans, index + 1)["start"]
            overlaps = (span["start"] < prev_end) | (next_start < span["end"])
            return (span["kind"] != TERM) | ~overlaps.eqNullSafe(True)

        return F.filter(spans, should_keep)

    def with_sort_key(span: Column) -> Column:
        label = concat(lit("["), upper(span["kind"]), lit("]"))
        replacement = when(
            span["kind"] == TERM, get_replacement(span["value"])
        ).otherwise(label)
        return struct(
            span["start"].alias("start"),
            array_position(kinds, span["kind"]).alias("rank"),
            span.withField("replacement", replacement)
            .dropFields("value")
            .alias("span"),
        )

    combined_spans = concat(identifiers, term_type.spans(col("text")))
    candidate_spans = when(terms.isNull(), identifiers).otherwise(combined_spans)
    return let(
        sort_array(transform(candidate_spans, with_sort_key))["span"],
        lambda spans: let(
            _reached(spans), lambda max_ends: drop_overlapping_terms(spans, max_ends)
        ),
    )


def _reached(spans: Column) -> Column:
    """Return the running maximum of the sorted spans' end offsets."""
    return prefix_scan(spans["end"], greatest)


def _apply_redactions(spans: Column) -> Column:
    def rebuild_text(pages: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            segment = concat(
                _paged_substring(pages, prev_end, span["start"]), span["replacement"]
            )
            return when(span["end"] > prev_end, segment)

        suffix = substr("text", array_max(max_ends) + 1)
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    redacted = let(
        _split_into_pages(),
        lambda pages: let(_reached(spans), lambda ends: rebuild_text(pages, ends)),
    )
    return when(size(spans) > 0, redacted).otherwise(col("text"))

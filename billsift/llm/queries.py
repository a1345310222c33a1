"""Queries that run each operator on a data directory's tables and return easily compared results."""

import os
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from billsift.llm.archiving import archive_pages, list_archived_pages
from billsift.llm.corpus import read_table
from billsift.llm.decontamination import find_contamination
from billsift.llm.exact_dedup import find_exact_duplicates
from billsift.llm.identifiers import IDENTIFIER_TYPES
from billsift.llm.language_model import score_documents, train_language_model
from billsift.llm.licences import scan_licences
from billsift.llm.line_dedup import find_repeated_chunks
from billsift.llm.near_dedup import find_near_duplicates
from billsift.llm.packing import list_pieces, pack_documents
from billsift.llm.quality import fit_quality_model, score_quality
from billsift.llm.sanitisation import TERM, sanitise
from billsift.storage import ScratchFolder


def load_sql_definition(query: Callable[..., DataFrame]) -> str:
    """Load a query's DuckDB SQL reference implementation. Not every query has one."""
    return (files(__package__) / "sql" / f"{query.__name__}.sql").read_text(
        encoding="utf-8"
    )


def default_tokenizer() -> str:
    """Return the path to the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    docs = read_table(spark, data_dir, "documents")
    return list_pieces(
        pack_documents(docs, tokenizer_file or default_tokenizer())
    ).drop("ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model_dir = ScratchFolder(spark).new_path()
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    train_language_model(docs.where(~is_held_out), model_dir)
    scores = score_documents(docs, model_dir)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being prose, from a model fitted on the corpus alone."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality_model(docs))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, PII span hash, all spans and sanitised text."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    identifier_spans = F.filter("spans", lambda span: span["kind"] != TERM)
    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind.name).alias(f"n_{kind.name}") for kind in IDENTIFIER_TYPES),
        sha2(format_spans(identifier_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        col("text").alias("sanitised_text"),
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's mentioned licence families, matched notices and top notice score."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contaminated word count and a summary of matched benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read them back and return each page's record."""
    archive_dir = ScratchFolder(spark).new_path()
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return list_archived_pages(spark, archive_dir)


def repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without previously seen passages, and its removed line count."""
    return find_repeated_chunks(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "text",
        col("n_lines").cast("long"),
        size("removed_lines").cast("long").alias("n_removed_lines"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical copy and the number of exact copies."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))

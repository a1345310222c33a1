"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, data_dir)`` and supports empty input. All but the last preserve
the columns of ``docs``, including any extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from billsift.llm.corpus import read_table
from billsift.llm.decontamination import drop_contaminated
from billsift.llm.line_dedup import remove_repeated_chunks
from billsift.llm.near_dedup import drop_near_duplicates
from billsift.llm.packing import list_pieces, pack_documents
from billsift.llm.quality import drop_low_quality, fit_quality_model
from billsift.llm.queries import default_tokenizer
from billsift.operators.staging import short_lived_stages
from billsift.storage import ScratchFolder


def keep_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a quality classifier on ``docs``, then drop documents it rejects or that have no words."""
    return drop_low_quality(docs, fit_quality_model(docs))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and drop documents left with no text."""
    deduped_df = remove_repeated_chunks(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per training sequence segment, with its position, checksum and token ids."""
    return list_pieces(pack_documents(docs, default_tokenizer()))


STAGES = [
    ("quality", keep_prose),
    ("line_dedup", remove_repeated_passages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, data_dir, "documents")
    scratch_dir = ScratchFolder(spark)
    for _, stage_fn in STAGES:
        path = scratch_dir.new_path()
        with short_lived_stages(spark):
            stage_fn(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

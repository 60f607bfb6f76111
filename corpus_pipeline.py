"""Corpus pipeline: language identification, quality filtering, near-deduplication, decontamination and packing.

Each stage takes a session, the output of the previous stage, and the data directory. The four filter stages return
the retained rows with all input columns, regardless of name; the last stage returns each document's placement in the
packed sequences. Every stage accepts nulls in any column, duplicate rows and empty input (which yields empty output).
Long texts are never truncated: only packing splits them, and it keeps every chunk. Identical rows are kept or dropped
together, except in near-deduplication, which keeps one row per group.
"""

from pyspark.sql import DataFrame, SparkSession

from sluicebox.llm.corpus import read_corpus_table
from sluicebox.llm.decontamination import drop_contaminated
from sluicebox.llm.jobs import pack_documents
from sluicebox.llm.language import TrigramModel, filter_by_language
from sluicebox.llm.quality import filter_by_quality
from sluicebox.llm.simhash import drop_near_duplicates
from sluicebox.llm.tasks import small_arrow_batches
from sluicebox.runtime import drop_materialized, frees_scratch, repartition_if_small


def identify_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, model: TrigramModel | None = None
) -> DataFrame:
    """Keep documents confidently identified as a known language and set ``lang``. Null and empty texts are dropped.

    If no fitted model is given, one is trained on the labeled documents; if none are labeled, all documents are kept.
    A text that scores equally for two languages is treated as ambiguous.
    """
    with small_arrow_batches(spark):
        return filter_by_language(repartition_if_small(docs), model)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet the quality thresholds for their language and source. Drops null and empty texts."""
    return filter_by_quality(repartition_if_small(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group. Null and empty texts form one group."""
    with small_arrow_batches(spark):
        return drop_near_duplicates(
            repartition_if_small(docs), shingle_words=4, radius=4
        )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``. Null and empty texts are kept."""
    with small_arrow_batches(spark):
        return drop_contaminated(
            repartition_if_small(docs), read_corpus_table(spark, sf_dir, "benchmark")
        )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into training sequences. A null or empty text takes one position for its end token."""
    with small_arrow_batches(spark):
        return pack_documents(repartition_if_small(docs))


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = frees_scratch(stage)(spark, docs, sf_dir)
        drop_materialized(previous_docs)
    return docs

"""Corpus jobs. Each takes a session and a data directory, applies one operator to full tables and returns the result."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.llm import chat, language, packing
from sluicebox.llm.collocations import collocations
from sluicebox.llm.context_mixing import fit_context_mixing
from sluicebox.llm.corpus import (
    doc_id_bucket,
    read_corpus_table,
    read_documents,
    row_key,
)
from sluicebox.llm.decontamination import find_leaks
from sluicebox.llm.exact_dedup import duplicate_groups
from sluicebox.llm.quality import evaluate_quality
from sluicebox.llm.simhash import near_duplicate_groups
from sluicebox.llm.spelling import spelling_groups, word_occurrences
from sluicebox.llm.token_counts import count_tokens
from sluicebox.llm.token_files import read_token_files, write_token_files
from sluicebox.llm.toxicity import fit_toxicity
from sluicebox.llm.unigrams import count_unigrams, unigram_scores
from sluicebox.operators.joins import join_aggregate
from sluicebox.runtime import repartition_if_small
from sluicebox.sources.outputs import OutputFolder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(file: str) -> str:
    """Resolve a tokenizer file name against ``TOKENIZER_DIR``. Absolute paths are returned unchanged."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), file)


def document_quality(
    spark: SparkSession, data_dir: str, fence: float = 4.0
) -> DataFrame:
    """Return each document's counts and whether it passes the quality thresholds for its language and source."""
    return evaluate_quality(read_documents(spark, data_dir), fence)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document contains the item, verbatim or paraphrased."""
    return find_leaks(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a context-mixing model and a unigram baseline.

    One seventh of the documents, selected by id, is held out when training both models.
    """
    docs = read_documents(spark, data_dir)
    is_held_out = doc_id_bucket(7) == 2
    train_docs = docs.filter(~is_held_out)
    keyed_docs = docs.withColumn("doc_id", row_key(docs))
    mixing_scores = (
        fit_context_mixing(train_docs).score(keyed_docs).dropDuplicates(["doc_id"])
    )
    joined = join_aggregate(
        unigram_scores(keyed_docs, count_unigrams(train_docs)), mixing_scores, "doc_id"
    )
    scores = joined.withColumn("doc_id", F.col("doc_id.doc_id"))
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    capacities: Sequence[int] = packing.CAPACITIES,
    model: str = PIECE_MODEL,
    shard_pieces: int = packing.PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each document's tokens, plus one EOS token, to positions in training sequences of several lengths."""
    return pack_documents(
        read_documents(spark, data_dir), capacities, model, shard_pieces
    )


def pack_documents(
    docs: DataFrame,
    capacities: Sequence[int] = packing.CAPACITIES,
    model: str = PIECE_MODEL,
    shard_pieces: int = packing.PIECES_PER_SHARD,
) -> DataFrame:
    """Count the tokens of ``(doc_id, text)`` rows and pack them. Null and empty texts still get an EOS token."""
    counts = count_tokens(docs, tokenizer_path(model)).withColumn(
        "n_tokens", F.col("n_tokens") + 1
    )
    return packing.pack(counts, packing.training_costs(capacities), shard_pieces)


def languages(
    spark: SparkSession, data_dir: str, wanted: Sequence[str] | None = None
) -> DataFrame:
    """Detect the language of every web page and document. Each row has either a ``page_id`` or a ``doc_id``.

    The text model is trained on the documents' ``lang`` column, so it is not also used as the declared language.
    """
    docs = read_documents(spark, data_dir)
    web_pages = repartition_if_small(read_corpus_table(spark, data_dir, "pages"))
    model = language.fit_trigram_model(docs)
    doc_languages = language.detect_languages(
        language.documents_to_records(docs.withColumn("lang", F.lit(""))), model, wanted
    )
    page_languages = language.detect_languages(
        language.pages_to_records(web_pages), model, wanted
    ).withColumnRenamed("doc_id", "page_id")
    combined = doc_languages.unionByName(page_languages, allowMissingColumns=True)
    return combined.select("doc_id", "page_id", *doc_languages.columns[1:])


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = WORD_TOKENIZER,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to binary token files, then read back each document's offset, length and checksum."""
    output = OutputFolder(spark, output_dir)
    run_dir = output.new_run("token_ids")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        run_dir,
        tokenizer_path(tokenizer),
        end_id,
    )
    output.finish_run(run_dir)
    stored = read_token_files(spark, run_dir, as_bytes=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_labels: int = 100_000
) -> DataFrame:
    """Return each document's toxicity probability. One fifth of the labels, selected by id, is held out of training."""
    docs = read_documents(spark, data_dir)
    is_held_out = doc_id_bucket(5) == 0
    model = fit_toxicity(
        docs,
        read_corpus_table(spark, data_dir, "labels").filter(~is_held_out),
        max_labels=max_labels,
    )
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans on which the loss is computed."""
    return chat.format_event_log(
        chat.turns_to_events(read_corpus_table(spark, data_dir, "conversations")),
        ("turn", "part"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint as hex, and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words, radius
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_counts(
    spark: SparkSession, data_dir: str, limit: int = 4096, model: str = PIECE_MODEL
) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds ``limit`` tokens, and how many characters fit."""
    counts = count_tokens(
        read_documents(spark, data_dir), tokenizer_path(model), [limit]
    )
    over_limit = F.col("n_tokens") > limit
    chars_within = F.col("chars_within")[0]
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        over_limit.alias("over_limit"),
        chars_within.alias("chars_within"),
    )


def spelling_variants(
    spark: SparkSession,
    data_dir: str,
    min_length: int = 6,
    min_count: int = 5,
    ratio: int = 5,
) -> DataFrame:
    """Map each word in the corpus to a much more frequent spelling at edit distance 1, if one exists."""
    return spelling_groups(
        word_occurrences(read_documents(spark, data_dir)), min_length, min_count, ratio
    )


def phrase_collocations(
    spark: SparkSession,
    data_dir: str,
    min_count: int = 100,
    max_words: int = 5,
    top: int = 2000,
) -> DataFrame:
    """Return the frequent phrases with the strongest word association in each language."""
    return collocations(read_documents(spark, data_dir), min_count, max_words, top)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as kept."""
    return duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")

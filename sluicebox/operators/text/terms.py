"""Sparse term statistics. Input documents store their tokens in the ``words`` array column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.functions.arrays import count_equal
from sluicebox.functions.numeric import correlation_from_sums, exact, fraction_of_count
from sluicebox.operators.joins import join_aggregate
from sluicebox.operators.ordering import top_k_per_group
from sluicebox.runtime import materialize


def term_occurrences(
    documents: DataFrame, lexicon: DataFrame, min_length: int
) -> DataFrame:
    """Explode documents into one row per ``term`` occurrence, dropping short tokens and stop words."""
    tokens = (
        documents.withColumn("term", F.explode("words"))
        .drop("words")
        .filter(F.length("term") >= min_length)
    )
    return tokens.join(lexicon.filter("is_stop").select("term"), "term", "left_anti")


def term_matrix(
    documents: DataFrame,
    key: Sequence[str],
    lexicon: DataFrame,
    min_doc_freq: int = 2,
    max_doc_fraction: float = 0.95,
    max_terms: int = 1000,
) -> DataFrame:
    """Compute the count ``n``, ``doc_freq`` and L2-normalized ``tfidf`` per document and vocabulary term.

    The vocabulary is the ``max_terms`` most frequent terms within the document frequency bounds.
    """
    n_documents = documents.count()
    occurrences = term_occurrences(
        documents.select(*key, "words"), lexicon, min_length=2
    )
    counts = materialize(occurrences.groupBy(*key, "term").agg(F.count("*").alias("n")))
    vocabulary = (
        counts.groupBy("term")
        .agg(F.count("*").alias("doc_freq"), F.sum("n").alias("total"))
        .filter(
            F.col("doc_freq").between(
                min_doc_freq, fraction_of_count(F.lit(n_documents), max_doc_fraction)
            )
        )
        .orderBy(F.desc("total"), "term")
        .limit(max_terms)
    )
    weight = F.col("n") * (F.log((1 + n_documents) / (1 + F.col("doc_freq"))) + 1)
    # The broadcast vocabulary and each document's window partition are both bounded by max_terms rows.
    l2_norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*key)))
    return counts.join(F.broadcast(vocabulary), "term").select(
        *key, "term", "n", "doc_freq", (weight / l2_norm).alias("tfidf")
    )


def get_top_terms(
    occurrences: DataFrame, group: str, min_occurrences: int, k: int
) -> DataFrame:
    """Return the k most frequent terms per group that occur at least ``min_occurrences`` times."""
    counts = occurrences.groupBy(group, "term").agg(F.count("*").alias("occurrences"))
    frequent_terms = counts.filter(F.col("occurrences") >= min_occurrences)
    return top_k_per_group(
        frequent_terms, [group], [F.desc("occurrences"), "term"], k, "term_rank"
    )


def compute_term_correlations(
    documents: DataFrame,
    group: str,
    key: str,
    lexicon: DataFrame,
    word: str,
    min_length: int,
) -> DataFrame:
    """Correlate the per-document counts of ``word`` and every other term within each group.

    Documents containing neither count as zeros. They do not affect the sums, so only their count is needed.
    """
    word_counts = materialize(
        documents.select(
            group,
            key,
            "words",
            count_equal(F.col("words"), word).cast("long").alias("x"),
        )
    )
    totals = word_counts.groupBy(group).agg(
        F.count("*").alias("n"), F.sum("x").alias("sx"), F.expr("sum(x * x) AS sxx")
    )
    other_terms = term_occurrences(word_counts, lexicon, min_length).filter(
        F.col("term") != word
    )
    sums = (
        other_terms.groupBy(group, key, "x", "term")
        .agg(F.count("*").alias("y"))
        .groupBy(group, "term")
        .agg(
            F.sum("y").alias("sy"),
            F.expr("sum(y * y) AS syy"),
            F.expr("sum(x * y) AS sxy"),
        )
    )
    correlation = correlation_from_sums(
        *(exact(F.col(name)) for name in ("n", "sx", "sy", "sxx", "syy", "sxy"))
    )
    return join_aggregate(sums, totals, group).select(
        group, "term", correlation.alias("correlation")
    )

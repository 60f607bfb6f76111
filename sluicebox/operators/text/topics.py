"""Topic models for a document-term matrix with a small, pruned vocabulary."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluicebox.functions.seeded import random_index
from sluicebox.operators.blocks import Block, TrainingRows, numpy_column
from sluicebox.runtime import (
    DEFAULT_SEED,
    collect_at_most,
    materialize,
    repartition_if_small,
)

MAX_VOCABULARY = 5000
LEARNING_DECAY = 0.51

# Convergence tolerances for per-document topic counts and for the least-squares solver, respectively.
COUNT_TOLERANCE = 1e-3
SOLVER_TOLERANCE = 1e-5


@dataclass(frozen=True)
class TopicModelResult:
    """``terms`` has ``(topic, term, weight, term_rank)``; ``documents`` has each key and its topic ``weights``."""

    terms: DataFrame
    documents: DataFrame


def fit_lda(
    matrix: DataFrame,
    keys: DataFrame,
    k: int = 20,
    passes: int = 5,
    n_batches: int = 10,
    learning_offset: float = 50.0,
    seed: int = DEFAULT_SEED,
) -> TopicModelResult:
    """Fit online latent Dirichlet allocation (Hoffman, Blei and Bach 2010) to the term counts ``n`` of ``keys``.

    Documents are split into fixed mini-batches so that each pass uses all of them; MLlib samples batches at random.
    Topic-term and document-topic weights each sum to 1. Documents with no terms get a uniform topic distribution.
    """
    vocabulary, documents = _build_sparse_rows(matrix, keys, "n")
    topics, prior = (
        np.random.default_rng(seed).gamma(100, 0.01, (k, len(vocabulary))),
        1 / k,
    )
    if vocabulary:
        batched_df = documents.select(
            "entries", random_index(seed, n_batches, *keys.columns).alias("batch")
        )
        with TrainingRows(batched_df) as rows:
            batch_sizes = sorted(rows.frame.groupBy("batch").count().collect())
            for step, (batch, size) in enumerate(batch_sizes * passes, start=1):
                counts = rows.sum(
                    partial(
                        _compute_sufficient_statistics,
                        _exp_dirichlet_expectation(topics),
                        prior,
                    ),
                    F.col("batch") == batch,
                )
                topics += (prior + counts * rows.count / size - topics) / (
                    learning_offset + step
                ) ** LEARNING_DECAY

    def infer_weights(counts: np.ndarray) -> np.ndarray:
        return _normalize_rows(
            _infer_document_topics(counts, _exp_dirichlet_expectation(topics), prior)
        )

    return _build_topic_result(
        _normalize_rows(topics), vocabulary, documents, infer_weights
    )


def fit_nmf(
    matrix: DataFrame,
    keys: DataFrame,
    k: int = 20,
    l1: float = 0.05,
    l2: float = 0.05,
    tolerance: float = 1e-4,
) -> TopicModelResult:
    """Factorize the ``tfidf`` matrix X into non-negative W and H with L1 and L2 regularization.

    Minimizes |X - WH|^2 / 2 + l1 * (sum(W) + sum(H)) + l2 * (|W|^2 + |H|^2) / 2.

    H fits on the driver. W is never stored: each pass solves for it block by block and returns the two small
    products needed to update H, until the relative improvement falls below ``tolerance``. H is initialized from
    the leading singular vectors of X. Documents in ``keys`` with no terms get zero weights.
    """
    vocabulary, documents = _build_sparse_rows(matrix, keys, "tfidf")
    n_terms = len(vocabulary)
    topics = np.zeros((k, n_terms))

    def infer_weights(rows: np.ndarray) -> np.ndarray:
        return _solve(
            topics @ topics.T, topics @ rows.T, np.zeros((k, len(rows))), l1, l2
        ).T

    def compute_block_statistics(block: Block) -> tuple[np.ndarray, np.ndarray, float]:
        rows = block["entries"].dense(n_terms)
        weights = infer_weights(rows)
        return (
            weights.T @ weights,
            weights.T @ rows,
            l1 * weights.sum() + l2 * (weights**2).sum() / 2,
        )

    def compute_gram_matrix(block: Block) -> np.ndarray:
        rows = block["entries"].dense(n_terms)
        return rows.T @ rows

    if vocabulary:
        with TrainingRows(documents.select("entries")) as training_rows:
            term_gram = training_rows.sum(compute_gram_matrix)
            topics, previous, objective = (
                _init_nndsvd(term_gram, k),
                np.inf,
                np.finfo(float).max,
            )
            while previous - objective > tolerance * abs(objective):
                gram, cross, penalty = training_rows.sum(compute_block_statistics)
                topics = _solve(gram, cross, topics, l1, l2)
                error = (
                    np.trace(term_gram) / 2
                    + (topics * (gram @ topics / 2 - cross)).sum()
                )
                previous, objective = (
                    objective,
                    error + penalty + l1 * topics.sum() + l2 * (topics**2).sum() / 2,
                )
    return _build_topic_result(topics, vocabulary, documents, infer_weights)


def _exp_dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Compute exp(E[ln theta]) for theta ~ Dirichlet(alpha), for each row of ``alpha``."""
    return np.exp(
        _digamma(alpha)
        - _digamma(alpha.sum(axis=1, keepdims=True) + np.finfo(float).tiny)
    )


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate the digamma function using its asymptotic series at x + 4 and the recurrence relation."""
    shifted = x + 4
    return (
        np.log(shifted)
        - 1 / (2 * shifted)
        - (1 - 0.1 / shifted**2) / (12 * shifted**2)
        - sum(1 / (x + i) for i in range(4))
    )


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


def _infer_document_topics(
    counts: np.ndarray, topics: np.ndarray, prior: float
) -> np.ndarray:
    """Infer each document's variational Dirichlet parameters by coordinate ascent from a uniform initialization."""
    gamma = np.ones((len(counts), len(topics)))
    active = np.arange(len(counts))
    while len(active):
        exp_elog_theta = _exp_dirichlet_expectation(gamma[active])
        updated = prior + exp_elog_theta * (
            counts[active] / (exp_elog_theta @ topics + 1e-100) @ topics.T
        )
        gamma[active], active = (
            updated,
            active[np.abs(updated - gamma[active]).mean(axis=1) > COUNT_TOLERANCE],
        )
    return gamma


def _compute_sufficient_statistics(
    topics: np.ndarray, prior: float, block: Block
) -> np.ndarray:
    counts = block["entries"].dense(topics.shape[1])
    exp_elog_theta = _exp_dirichlet_expectation(
        _infer_document_topics(counts, topics, prior)
    )
    return topics * (exp_elog_theta.T @ (counts / (exp_elog_theta @ topics + 1e-100)))


def _solve(
    gram: np.ndarray, cross: np.ndarray, initial: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    """Solve regularized non-negative least squares for multiple right-hand sides by coordinate descent."""
    solution = initial.copy()
    while True:
        previous = solution.copy()
        for i, row in enumerate(solution):
            gradient = gram[i] @ solution - cross[i] + l1 + l2 * row
            np.maximum(row - gradient / max(gram[i, i] + l2, 1e-12), 0, out=row)
        if np.abs(solution - previous).max() <= SOLVER_TOLERANCE * solution.max():
            return solution


def _init_nndsvd(term_gram: np.ndarray, k: int) -> np.ndarray:
    """Initialize H from the leading singular vectors (after Boutsidis and Gallopoulos 2008).

    Keeps the positive or negative part of each vector, whichever has the larger norm.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(term_gram)
    components = (eigenvectors * np.abs(eigenvalues) ** 0.25).T[::-1][:k]
    oriented = np.where(
        (components * np.abs(components)).sum(axis=1, keepdims=True) < 0,
        -components,
        components,
    )
    return np.pad(np.maximum(oriented, 0), ((0, k - len(oriented)), (0, 0)))


def _build_sparse_rows(
    matrix: DataFrame, keys: DataFrame, value_col: str
) -> tuple[list[str], DataFrame]:
    """Return the sorted vocabulary and, per key, a possibly empty ``entries`` map from term index to value."""
    vocabulary = sorted(
        row.term
        for row in collect_at_most(
            matrix.select("term").distinct(), MAX_VOCABULARY, "terms"
        )
    )
    term_index = matrix.sparkSession.createDataFrame(
        list(enumerate(vocabulary)), "column int, term string"
    )
    entries = F.map_from_entries(F.collect_list(F.struct("column", value_col))).alias(
        "entries"
    )
    entries_df = (
        matrix.join(F.broadcast(term_index), "term").groupBy(keys.columns).agg(entries)
    )
    documents = keys.join(entries_df, keys.columns, "left").withColumn(
        "entries", F.coalesce("entries", F.create_map())
    )
    return vocabulary, materialize(documents)


def _build_topic_result(
    weights: np.ndarray,
    vocabulary: list[str],
    documents: DataFrame,
    infer_weights: Callable,
) -> TopicModelResult:
    doc_weights = numpy_column(
        lambda sparse: infer_weights(sparse.dense(len(vocabulary))),
        "array<double>",
        "entries",
    )
    doc_topics = (
        repartition_if_small(documents)
        .withColumn("weights", doc_weights)
        .drop("entries")
    )
    return TopicModelResult(
        _rank_topic_terms(documents.sparkSession, weights, vocabulary), doc_topics
    )


def _rank_topic_terms(
    spark: SparkSession, weights: np.ndarray, vocabulary: list[str]
) -> DataFrame:
    topics = np.repeat(np.arange(1, len(weights) + 1, dtype=np.int32), len(vocabulary))
    table = pa.table(
        {
            "topic": topics,
            "term": pa.array(vocabulary * len(weights), pa.string()),
            "weight": weights.ravel(),
        }
    )
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("weight"), "term")
    )
    return spark.createDataFrame(table).withColumn("term_rank", rank)

"""Language identification by Bayesian fusion of a record's text and source metadata:

    P(language | record) ~ P(text | language) * P(declared code | language) * P(language | host, domain, suffix)

The text term is naive Bayes on byte trigrams. The other two are estimated without labels, by summing the text
posteriors of all records per declared code and per host. Priors are smoothed hierarchically: host towards domain,
domain towards suffix (TLD), and suffix towards the whole corpus. As in a hierarchical Dirichlet process (Teh et al.
2006), each level propagates only about the logarithm of its counts, so one huge host cannot dominate its siblings'
priors. Counts are leave-one-out: each record's own contribution is excluded.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.llm import pages
from sluicebox.llm.columns import array_sum, let
from sluicebox.llm.corpus import prepare_lookup, row_key
from sluicebox.llm.tasks import (
    CHUNK_BYTES,
    Arrays,
    WorkerCachedBroadcast,
    map_texts,
    sum_arrays,
    iter_text_chunks,
    select_sanitized_text,
)
from sluicebox.llm.words import (
    SPACE,
    sliding_uint64,
    casefolded_bytes,
    hash_slots,
    segment_sums,
)
from sluicebox.operators.joins import join_aggregate
from sluicebox.runtime import collect_at_most, materialize

log = logging.getLogger(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
GRAM_BYTES = 3
GRAM_BITS = 16
UNSEEN_PROBABILITY = 0.01
OUTLIER_STDDEVS = 2.0
HOST_LEVELS = ("suffix", "domain", "host")


@dataclass
class TrigramModel:
    """Log probabilities of hashed trigrams, one row per language. The last row, ``und``, is uniform."""

    languages: list[str]
    log_probabilities: np.ndarray

    def worst_fits(self) -> np.ndarray:
        """Return, per language, the mean log probability below which a text is treated as an unknown language.

        The threshold is ``OUTLIER_STDDEVS`` per-trigram standard deviations below the language's own mean.
        """
        log_probs = self.log_probabilities.astype(float)
        means = np.vecdot(np.exp(log_probs), log_probs)
        return means - OUTLIER_STDDEVS * np.sqrt(
            np.vecdot(np.exp(log_probs), (log_probs - means[:, None]) ** 2)
        )


def fit_trigram_model(labelled: DataFrame) -> TrigramModel:
    """Fit a trigram model on ``(text, lang)`` rows with a known language. If there are none, it has only ``und``."""
    train_docs = labelled.filter(F.col("lang") != UNDETERMINED)
    languages = sorted(
        row.lang
        for row in collect_at_most(
            train_docs.select("lang").distinct(), MAX_LANGUAGES, "languages"
        )
    )
    shape = (len(languages) + 1, 2**GRAM_BITS)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(shape[0] * shape[1], np.int64)
        for chunk in iter_text_chunks(batches):
            slots, offsets = _hash_trigrams(chunk["text"])
            lang_indices = pc.index_in(
                chunk["lang"], pa.array(languages, pa.string())
            ).to_numpy()
            np.add.at(
                counts,
                slots + np.repeat(lang_indices << GRAM_BITS, np.diff(offsets)),
                1,
            )
        return counts

    counts = sum_arrays(
        select_sanitized_text(train_docs, "lang"), count_trigrams, shape
    )
    counts += (
        np.maximum(counts.sum(axis=1, keepdims=True), 1) * UNSEEN_PROBABILITY / shape[1]
    )
    return TrigramModel(
        [*languages, UNDETERMINED],
        np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32),
    )


def detect_languages(
    records: DataFrame,
    model: TrigramModel,
    wanted: Sequence[str] | None = None,
    min_confidence: float = 0.8,
    smoothing: float = 10.0,
    declared_trust: float = 0.8,
) -> DataFrame:
    """Return ``language``, ``confidence``, ``text_language`` and ``kept`` for each ``(doc_id, text, declared, host)``.

    ``smoothing`` is the pseudo-count, in records, that each estimate gives to its parent level. For a declared code,
    the parent assumes that a fraction ``declared_trust`` of declarations are correct. A record is kept if its language
    is known, is allowed by ``wanted`` and has a confidence of at least ``min_confidence``.

    A text without letters, including a null or empty one, is ``und`` with confidence 0. A text that resembles no known
    language is ``und`` with its posterior as the confidence. A null declared code or host is ignored. Ties are broken
    by language code order. Duplicate rows each get the same result, extra columns are ignored, and empty input yields
    an empty result.
    """
    languages = model.languages
    n_languages = len(model.languages)
    host = F.coalesce("host", F.lit(""))
    host_cols = {
        "host": host,
        "domain": pages.extract_domain(host),
        "suffix": pages.extract_tld(host),
    }
    with WorkerCachedBroadcast(
        records.sparkSession, lambda: (model.log_probabilities, model.worst_fits())
    ) as broadcast_model:
        scored = materialize(
            _with_text_likelihoods(records, broadcast_model).withColumns(host_cols)
        )
    record_counts = F.transform(
        "of_text", lambda prob: F.when(F.col("has_letters"), prob).otherwise(0.0)
    )

    def sum_vectors(vector: Column) -> Column:
        return F.array(*(F.sum(vector[i]) for i in range(n_languages)))

    def leave_one_out(counts_col: str) -> Column:
        return F.zip_with(
            counts_col,
            record_counts,
            lambda total, own_count: F.greatest(total - own_count, F.lit(0.0)),
        )

    with_counts = scored.withColumn("own", record_counts).fillna({"declared": ""})
    base_counts = materialize(
        with_counts.groupBy(*HOST_LEVELS, "declared").agg(
            sum_vectors(F.col("own")).alias("counts")
        )
    )
    totals = base_counts.select(
        *HOST_LEVELS,
        "declared",
        base_counts.agg(sum_vectors(F.col("counts"))).scalar().alias("all_counts"),
    )
    declared_counts = base_counts.groupBy("declared").agg(
        sum_vectors(F.col("counts")).alias("declared_counts")
    )
    totals = join_aggregate(totals, declared_counts, "declared")
    child_counts = base_counts
    for depth, level in reversed(list(enumerate(HOST_LEVELS, start=1))):
        level_counts = child_counts.groupBy(*HOST_LEVELS[:depth]).agg(
            sum_vectors(F.col("counts")).alias("counts")
        )
        totals = join_aggregate(
            totals,
            level_counts.withColumnRenamed("counts", f"{level}_counts"),
            HOST_LEVELS[:depth],
        )
        child_counts = level_counts.withColumn(
            "counts",
            F.transform("counts", lambda n: smoothing * F.log1p(n / smoothing)),
        )
    joined = with_counts.join(materialize(totals), [*HOST_LEVELS, "declared"])

    joined = joined.withColumn(
        "prior",
        _dirichlet_smooth(
            leave_one_out("all_counts"), F.lit([1 / n_languages] * n_languages), 1.0
        ),
    )
    for level in HOST_LEVELS:
        level_prior = _dirichlet_smooth(
            leave_one_out(f"{level}_counts"), F.col("prior"), smoothing
        )
        joined = joined.withColumn(
            "prior", F.when(F.col(level) != "", level_prior).otherwise(F.col("prior"))
        )

    def declared_prior(language: Column) -> Column:
        return F.when(language == F.col("declared"), declared_trust).otherwise(
            (1 - declared_trust) / n_languages
        )

    smoothed_counts = F.zip_with(
        leave_one_out("declared_counts"),
        F.lit(languages),
        lambda n, lang: n + smoothing * declared_prior(lang),
    )
    declared_likelihoods = F.zip_with(
        smoothed_counts,
        leave_one_out("all_counts"),
        lambda n, n_all: n / (n_all + smoothing),
    )
    text_host_scores = F.zip_with(
        "of_text", "prior", lambda likelihood, prior: likelihood * prior
    )
    is_declared = F.col("declared") != ""
    joint_scores = F.zip_with(
        text_host_scores,
        declared_likelihoods,
        lambda score, likelihood: F.when(is_declared, likelihood).otherwise(1) * score,
    )
    with_posterior = joined.withColumn("posterior", _normalize_weights(joint_scores))

    def argmax_language(probs_col: str) -> Column:
        best = F.element_at(
            F.lit(languages),
            F.array_position(probs_col, F.array_max(probs_col)).cast("int"),
        )
        return F.when(F.col("has_letters"), best).otherwise(UNDETERMINED)

    predictions = with_posterior.select(
        "doc_id",
        argmax_language("posterior").alias("language"),
        F.when(F.col("has_letters"), F.array_max("posterior"))
        .otherwise(0.0)
        .alias("confidence"),
        argmax_language("of_text").alias("text_language"),
    )
    allowed_languages = [
        language for language in languages[:-1] if wanted is None or language in wanted
    ]
    return predictions.withColumn(
        "kept",
        F.col("language").isin(allowed_languages)
        & (F.col("confidence") >= min_confidence),
    )


def pages_to_records(web_pages: DataFrame) -> DataFrame:
    """Convert ``(page_id, url, html)`` rows to :func:`detect_languages` input, with ``page_id`` as ``doc_id``."""
    return web_pages.select(
        F.col("page_id").alias("doc_id"),
        pages.extract_visible_text(F.col("html")).alias("text"),
        pages.extract_declared_language(F.col("html")).alias("declared"),
        pages.extract_host(F.col("url")).alias("host"),
    )


def documents_to_records(docs: DataFrame) -> DataFrame:
    """Convert documents to :func:`detect_languages` input, with ``lang`` as ``declared`` and ``source`` as ``host``."""
    return docs.select(
        "doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host")
    )


def filter_by_language(
    docs: DataFrame,
    model: TrigramModel | None = None,
    wanted: Sequence[str] | None = None,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Return the documents kept by :func:`detect_languages`, with all columns and the detected language in ``lang``.

    If no model is given, one is trained on the ``lang`` column, which is then not also used as the declared language.
    If the model has no known languages, a warning is logged and the documents are returned unchanged.
    """
    key = F.struct(row_key(docs, "source").alias("row"), docs["lang"])
    records = documents_to_records(docs.withColumn("doc_id", key))
    if model is None:
        model = fit_trigram_model(docs)
        records = records.withColumn("declared", F.lit(""))
    if model.languages == [UNDETERMINED]:
        log.warning(
            "no language is known, so no document is judged; label some, or give a fitted model"
        )
        return docs
    predictions = detect_languages(records, model, wanted, min_confidence)
    changed = predictions.filter(
        ~F.col("kept") | ~F.col("language").eqNullSafe(F.col("doc_id.lang"))
    )
    updates = prepare_lookup(
        changed.select("doc_id", "language", "kept").dropDuplicates(["doc_id"])
    )
    joined = docs.join(updates, key == updates["doc_id"], "left").filter(
        ~updates["kept"].eqNullSafe(False)
    )
    language = F.coalesce(updates["language"], docs["lang"]).alias("lang")
    return joined.select(
        *(language if name == "lang" else docs[f"`{name}`"] for name in docs.columns)
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slot of the trigram centred on each letter byte, and the per-text offsets."""
    data, offsets = casefolded_bytes(texts, keep_digits=False)
    starts = np.flatnonzero(data[1:] != SPACE)
    trigrams = sliding_uint64(data)[starts] & np.uint64(256**GRAM_BYTES - 1)
    return hash_slots(trigrams, GRAM_BITS), np.searchsorted(starts, offsets)


def _with_text_likelihoods(
    records: DataFrame,
    broadcast_model: WorkerCachedBroadcast[tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Compute ``of_text``, the per-language likelihoods normalized to sum to 1.

    Trigrams overlap, so each is weighted by one third. The score for ``und`` is floored at the outlier threshold of
    the most likely known language.
    """

    def score_chunk(chunk: pa.RecordBatch) -> Arrays:
        (slots, offsets), (log_probs, thresholds) = (
            _hash_trigrams(chunk["text"]),
            broadcast_model(),
        )
        log_likelihoods = np.stack(
            [segment_sums(row.take(slots), offsets) for row in log_probs], axis=1
        )
        log_likelihoods[:, -1] = np.maximum(
            log_likelihoods[:, -1],
            np.diff(offsets) * thresholds[log_likelihoods.argmax(axis=1)],
        )
        log_likelihoods /= GRAM_BYTES
        likelihoods = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        return {
            "of_text": likelihoods / likelihoods.sum(axis=1, keepdims=True),
            "has_letters": np.diff(offsets) > 0,
        }

    schema = "of_text array<double>, has_letters boolean"
    passthrough_cols = ("doc_id", "declared", "host")
    return map_texts(records, score_chunk, schema, passthrough_cols, CHUNK_BYTES // 4)


def _normalize_weights(weights: Column) -> Column:
    return let(
        weights,
        lambda values: let(
            array_sum(values), lambda total: F.transform(values, lambda x: x / total)
        ),
    )


def _dirichlet_smooth(counts: Column, prior: Column, concentration: float) -> Column:
    """Return the posterior mean given ``counts`` and a Dirichlet prior centred on ``prior``."""
    return _normalize_weights(
        F.zip_with(counts, prior, lambda n, prob: n + concentration * prob)
    )

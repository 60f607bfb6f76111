"""Frequent phrase mining with Toivonen's algorithm (1996), and collocation ranking.

Candidate phrases are mined from a sample of the corpus at a lowered support threshold. One full pass then counts the
candidates and their *negative border*: non-candidates that are single words, or whose prefix and suffix (one word
shorter) are both candidates. If no border phrase is frequent, no phrase beyond the border can be. A frequent border
phrase is a *failure*, and further passes count extensions of the failures until a pass produces none. The result is
exact regardless of the sample.

The border is never materialized: tasks detect border phrases on the fly. Candidates are broadcast as a Bloom filter of
bounded size, whose false positives only add candidates. A saturated filter therefore increases shuffle volume, but
does not increase memory usage or affect the result.
"""

import logging
import math
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.llm.corpus import prepare_lookup
from sluicebox.llm.phrase_counts import (
    TOTAL_WORDS_KEY,
    PhraseBloomFilter,
    count_phrases,
    filter_phrases,
)
from sluicebox.llm.tasks import (
    WorkerCachedBroadcast,
    small_arrow_batches,
    select_sanitized_text,
)
from sluicebox.operators.joins import union_all
from sluicebox.operators.ordering import top_k_per_group
from sluicebox.runtime import DEFAULT_SEED, frees_scratch, materialize

log = logging.getLogger(__name__)

Masks = list[np.ndarray]

# Maps set membership masks (one per phrase length) to masks of the phrases to count and of those on the border.
Scope = Callable[[Masks], tuple[Masks, Masks]]

SAMPLED_OCCURRENCES = 8
THRESHOLD_DECAY = 0.5
TEXT_BYTES_PER_GROUP = 2**24

COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')),
        '[^\x20\x09]+') AS words
    FROM documents),
counts AS (
    SELECT lang, words[i : i + size - 1] AS words, count(*) AS f
    FROM (SELECT lang, words, generate_subscripts(words, 1) AS i FROM pieces), range(1, 6) sizes(size)
    WHERE i + size - 1 <= len(words) GROUP BY 1, 2 HAVING f >= 100),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
cuts AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, tail.f AS r, n,
           (1000::HUGEINT * c.f * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) c JOIN totals USING (lang)
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM cuts WHERE NOT EXISTS (
    FROM (SELECT lang, f, array_to_string(words, ' ') AS whole FROM counts WHERE len(words) > 2) longer
    WHERE longer.lang = cuts.lang AND f >= a AND whole != phrase
      AND contains(' ' || whole || ' ', ' ' || phrase || ' '))
QUALIFY rank <= 2000"""


@frees_scratch
def frequent_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    sample_share: float | None = None,
    reach: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``(lang, phrase, n)`` for phrases of up to ``max_words`` words that reach ``min_count`` in a language.

    The empty phrase holds the total word count. Overlapping occurrences and duplicate rows are all counted. A null
    ``lang`` is treated as ``und``, null and empty texts contribute no words, extra columns are ignored, and empty input
    yields empty output. Long texts are processed in full, in chunks of a few megabytes.

    The remaining parameters affect only performance. By default the sample is sized to contain eight occurrences of the
    rarest frequent phrase. Each expansion pass extends failures by up to ``reach`` words.
    """
    if min(min_count, max_words, reach) < 1:
        raise ValueError("min_count, max_words and reach must be at least 1")
    spark = docs.sparkSession
    texts = select_sanitized_text(
        docs, F.make_valid_utf8(F.coalesce("lang", F.lit("und"))).alias("lang")
    )
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_groups = math.ceil(n_bytes / TEXT_BYTES_PER_GROUP)
    sample_fraction = min(
        SAMPLED_OCCURRENCES / min_count if sample_share is None else sample_share, 1
    )

    def sample_positions(ngram_hashes: list[np.ndarray]) -> Masks:
        is_sampled = (
            np.random.default_rng([seed, ngram_hashes[0].sum()]).random(
                len(ngram_hashes[0]), np.float32
            )
            < sample_fraction
        )
        return [is_sampled[: len(hashes)] for hashes in ngram_hashes]

    def run_full_pass(phrases: DataFrame, scope: Scope) -> tuple[DataFrame, DataFrame]:
        """Return the frequent phrases within the ``scope`` of ``phrases``, and the failures among them."""
        with WorkerCachedBroadcast(
            spark, partial(PhraseBloomFilter, *PhraseBloomFilter.of(phrases, max_words))
        ) as get_bloom_filter:

            def compute_masks(ngram_hashes: list[np.ndarray]) -> tuple[Masks, Masks]:
                return scope(
                    [get_bloom_filter().holds(hashes) for hashes in ngram_hashes[:-1]]
                    + [np.zeros(len(ngram_hashes[-1]), bool)]
                )

            frequent = materialize(
                count_phrases(
                    texts,
                    lambda hashes: compute_masks(hashes)[0],
                    max_words,
                    min_count,
                    n_groups,
                )
            )
            extensible = frequent.filter(
                (F.col("phrase") != TOTAL_WORDS_KEY)
                & (F.size(F.split("phrase", " ")) < max_words)
            )
            return frequent, materialize(
                filter_phrases(
                    extensible, lambda hashes: compute_masks(hashes)[1], max_words
                )
            )

    with small_arrow_batches(spark):
        candidates = count_phrases(
            texts,
            sample_positions,
            max_words,
            max(math.ceil(THRESHOLD_DECAY * sample_fraction * min_count), 1),
            n_groups,
        )
        frequent, failures = run_full_pass(
            materialize(candidates.filter(F.col("phrase") != TOTAL_WORDS_KEY)),
            with_negative_border,
        )
        pass_results = [frequent]
        while n_failures := failures.count():
            log.info(
                "pass %d left %d frequent phrases on the border",
                len(pass_results),
                n_failures,
            )
            frequent, failures = run_full_pass(
                failures, partial(extensions, reach=reach)
            )
            pass_results.append(frequent)
    return union_all(pass_results).distinct()


def with_negative_border(proposed: Masks) -> tuple[Masks, Masks]:
    """Return the scope of the first full pass: the candidate phrases and their negative border."""
    supported = [
        np.ones(len(proposed[0]), bool),
        *(shorter[:-1] & shorter[1:] for shorter in proposed[:-1]),
    ]
    border = [
        is_supported & ~is_candidate
        for is_candidate, is_supported in zip(proposed, supported)
    ]
    return [
        is_candidate | is_border for is_candidate, is_border in zip(proposed, border)
    ], border


def extensions(failed: Masks, reach: int) -> tuple[Masks, Masks]:
    """Return the scope of an expansion pass: failures extended by up to ``reach`` words.

    Extensions by exactly ``reach`` words form the new border.
    """
    distances = [np.full(len(failed[0]), reach + 1, np.int16)]
    for is_failure in failed[:-1]:
        subphrase_distance = np.where(is_failure, 0, distances[-1])
        distances.append(
            np.minimum(subphrase_distance[:-1], subphrase_distance[1:]) + 1
        )
    return [distance <= reach for distance in distances], [
        distance == reach for distance in distances
    ]


@frees_scratch
def collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    top: int = 2000,
    absorb_percent: int = 100,
) -> DataFrame:
    """Return the ``top`` multi-word phrases per language, ranked by their minimum lift over all split points.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts at the lowest-scoring split
    (the earliest on ties), and ``n`` is the total word count. The ``score`` is exactly floor(1000 * a * n / (l * r)).
    A phrase is excluded if a longer frequent phrase contains it and has at least ``absorb_percent`` percent of its
    count. Ranking ties are broken by count, then lexicographically. Nulls, duplicates and other edge cases are handled
    as in :func:`frequent_phrases`.
    """
    return rank_collocations(
        frequent_phrases(docs, min_count, max_words), top, absorb_percent
    )


def rank_collocations(
    counts: DataFrame, top: int = 2000, absorb_percent: int = 100
) -> DataFrame:
    """Score and rank the result of :func:`frequent_phrases`."""
    multiword = counts.withColumn("n_cuts", F.size(F.split("phrase", " ")) - 1).filter(
        "n_cuts > 0"
    )
    # Extending a phrase never increases its count, so checking one-word extensions finds every subsumed phrase.
    subphrase_expr = "explode(array(substring_index(phrase, ' ', n_cuts), substring_index(phrase, ' ', -n_cuts))) AS phrase"
    by_subphrase = (
        multiword.filter("n_cuts > 1")
        .selectExpr("lang", subphrase_expr, "n")
        .groupBy("lang", "phrase")
    )
    unsubsumed = multiword.join(
        by_subphrase.agg(F.max("n").alias("held")), ["lang", "phrase"], "left"
    ).filter(
        F.col("held").isNull() | (100 * F.col("held") < absorb_percent * F.col("n"))
    )
    splits = (
        unsubsumed.selectExpr(
            "lang", "phrase", "n AS a", "explode(sequence(1, n_cuts)) AS k", "n_cuts"
        )
        .selectExpr(
            "*",
            "substring_index(phrase, ' ', k) head",
            "substring_index(phrase, ' ', k - n_cuts - 1) tail",
        )
        .join(counts.selectExpr("lang", "phrase AS head", "n AS l"), ["lang", "head"])
        .join(counts.selectExpr("lang", "phrase AS tail", "n AS r"), ["lang", "tail"])
        .join(
            prepare_lookup(
                counts.filter(F.col("phrase") == TOTAL_WORDS_KEY).drop("phrase")
            ),
            "lang",
        )
        .withColumn(
            "score",
            F.expr(
                "1000 * CAST(a AS DECIMAL(19)) * n div (CAST(l AS DECIMAL(19)) * r)"
            ),
        )
    )
    min_score_splits = splits.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )
    scored = materialize(
        min_score_splits.select(
            "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
        )
    )
    ranked = top_k_per_group(
        scored, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], top
    )
    return ranked.select("lang", F.col("rank").cast("long"), *scored.columns[1:])

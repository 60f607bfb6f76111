"""Quality filters with thresholds derived from the corpus, per language and source. Uses only built-in expressions.

Each signal is summarised in a quantile sketch per language and source. Thresholds are Tukey fences around the group's
quartiles, so a clean group loses no documents, whereas a fixed percentile cutoff would always drop some.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.llm import quantile_sketch
from sluicebox.llm.columns import WORD_PATTERN, array_sum, let, sanitize_text
from sluicebox.llm.corpus import row_key, exclude_keys
from sluicebox.operators.joins import join_aggregate
from sluicebox.runtime import drop_materialized, materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
MIN_STABLE_WORDS = 100

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class QualitySignal(NamedTuple):
    """A ratio of two count columns. ``least_spread`` is a floor on the IQR, for when nearly all values are equal."""

    count: str
    per: str
    least_spread: float
    may_be_low: bool = True


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.25, may_be_low=False),
    "symbols": QualitySignal("n_symbols", "n_words", 0.02),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.02),
    "non_letters": QualitySignal("n_non_letters", "word_chars", 0.03),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.075),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.04),
}


def measure(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, a text ``digest``, the counts used by the signals, and ``base_failed``.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a 5-gram that occurs more than once. ``base_failed`` flags documents with fewer than 10 words or more
    than 20% repeated words.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = docs.select(
        "doc_id", "lang", "source", sanitize_text().alias("text")
    ).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(words, _count_repeated_words),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
    }
    count_columns = [count.cast("long").alias(name) for name, count in counts.items()]
    metrics = tokenized.select(
        "doc_id", "lang", "source", F.xxhash64(text).alias("digest"), *count_columns
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch per language, source and signal from the deduplicated texts that pass the base rules."""
    distinct_texts = metrics.filter(~F.col("base_failed")).drop("doc_id").distinct()
    ratios = distinct_texts.select(
        "lang",
        "source",
        *(_signal_ratio(signal).alias(name) for name, signal in SIGNALS.items())
    )
    unpivoted = ratios.unpivot(["lang", "source"], list(SIGNALS), "signal", "value")
    return quantile_sketch.build_sketches(
        unpivoted, "value", ["lang", "source", "signal"]
    )


def group_quartiles(sketches: DataFrame, min_texts: int = 50) -> DataFrame:
    """Compute ``quartiles``, a map from each signal to its lower and upper quartile, per language and source.

    A group with fewer than ``min_texts`` texts falls back to the merged sketch of its language, or to that of the
    whole corpus if the language also has too few.
    """

    def estimate_quartiles(name: str, by: list[str], min_values: int) -> DataFrame:
        estimates = quantile_sketch.estimate_quantiles(
            quantile_sketch.merge(sketches, by), by, {"lower": 0.25, "upper": 0.75}
        )
        return estimates.select(
            *by,
            F.when(F.col("n_values") >= min_values, F.struct("lower", "upper")).alias(
                name
            )
        )

    language_key = F.struct("lang", "signal").alias("key")
    by_group = estimate_quartiles(
        "of_group", ["lang", "source", "signal"], min_texts
    ).select("*", language_key)
    by_language = estimate_quartiles(
        "of_language", ["lang", "signal"], min_texts
    ).select(language_key, "of_language")
    with_fallbacks = join_aggregate(
        join_aggregate(by_group, by_language, "key"),
        estimate_quartiles("of_all", ["signal"], 0),
        "signal",
    )
    entry = F.struct("signal", F.coalesce("of_group", "of_language", "of_all"))
    return with_fallbacks.groupBy("lang", "source").agg(
        F.map_from_entries(F.collect_list(entry)).alias("quartiles")
    )


def apply_quality_thresholds(
    metrics: DataFrame, quartiles: DataFrame, fence: float = 4.0
) -> DataFrame:
    """Join each document to its group's quartiles, and add ``failed_signals`` and ``kept``.

    A signal fails if it lies more than ``fence`` interquartile ranges above the upper quartile or, unless it has
    ``may_be_low`` set, below the lower one. Ratios are noisy for short texts, so below 100 words the fences widen
    with the inverse square root of the word count.
    """
    group_key = F.struct("lang", "source").alias("group")
    joined = metrics.select("*", group_key).join(
        quartiles.select(group_key, "quartiles"), "group", "left"
    )
    iqr_multiplier = fence * F.sqrt(
        MIN_STABLE_WORDS
        / F.least(F.greatest("n_words", F.lit(1)), F.lit(MIN_STABLE_WORDS))
    )
    evaluated = joined.withColumn(
        "failed_signals", _failed_signals(SIGNALS, iqr_multiplier)
    )
    passed = ~F.col("base_failed") & (F.size("failed_signals") == 0)
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", passed.alias("kept"), "failed_signals"
    )


def evaluate_quality(
    docs: DataFrame, fence: float = 4.0, min_texts: int = 50
) -> DataFrame:
    """Return the counts, ``base_failed``, ``kept`` and ``failed_signals`` of each ``(doc_id, text, lang, source)`` row.

    Texts are read once and never shuffled. A null or empty text has counts of 0 and fails the base rules. A null
    language or source forms its own group. A value exactly on a threshold passes. Duplicate rows each get the same
    result. Extra columns are ignored, and empty input produces empty output.
    """
    metrics = materialize(measure(docs))
    sketches = materialize(sketch_signals(metrics))
    quartiles = materialize(group_quartiles(sketches, min_texts))
    drop_materialized(sketches)
    return apply_quality_thresholds(metrics, quartiles, fence)


def filter_by_quality(
    docs: DataFrame, fence: float = 4.0, min_texts: int = 50
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their original columns."""
    key = row_key(docs, "lang", "source")
    results = evaluate_quality(docs.withColumn("doc_id", key), fence, min_texts)
    return exclude_keys(docs, key, results.filter(~F.col("kept")).select("doc_id"))


def _signal_ratio(signal: QualitySignal) -> Column:
    return F.try_divide(signal.count, signal.per)


def _failed_signals(signals: Mapping[str, QualitySignal], reach: Column) -> Column:
    def is_outlier(name: str, signal: QualitySignal) -> Column:
        lower = F.col("quartiles")[name]["lower"]
        upper = F.col("quartiles")[name]["upper"]
        margin = reach * F.greatest(upper - lower, F.lit(signal.least_spread))
        too_high = _signal_ratio(signal) > upper + margin
        return (
            too_high
            if signal.may_be_low
            else too_high | (_signal_ratio(signal) < lower - margin)
        )

    return F.array_compact(
        F.array(
            *(
                F.when(is_outlier(name, signal), name)
                for name, signal in signals.items()
            )
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a ``REPEAT_WINDOW``-word window that occurs more than once.

    Duplicate windows are found by sorting and comparing neighbours. Most texts have none and skip the sort.
    """

    def count_covered_words(starts: Column) -> Column:
        newly_covered = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return array_sum(newly_covered, "int")

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_window = F.get(sorted_windows, i - 1)["window"]
            next_window = F.get(sorted_windows, i + 1)["window"]
            return entry["window"].eqNullSafe(prev_window) | entry["window"].eqNullSafe(
                next_window
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_words_in_duplicates(windows: Column) -> Column:
        indexed_windows = F.transform(
            windows,
            lambda window, i: F.struct(window.alias("window"), i.alias("start")),
        )
        has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_duplicates,
            let(
                let(F.sort_array(indexed_windows), find_duplicate_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    window_starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    all_windows = F.transform(
        window_starts,
        lambda start: F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)),
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(all_windows, count_words_in_duplicates)
    ).otherwise(0)

import random
import re
from collections import Counter

import numpy as np
import pytest

from sluicebox.llm import jobs, quality, quantile_sketch
from sluicebox.llm.corpus import read_documents
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    count_rows,
    documents,
    make_test_df,
    generate_text,
    table,
    words_of,
)
from tests.support import get_executed_plan


def reference_quality_stats(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "#\n", "c\t"], k=n)) for n in range(0, 90, 2)
    ]
    text_at_threshold = " ".join(map(str, [*range(45), *range(5)]))
    rows = EDGE_CASE_DOCUMENTS + [
        (i, text, "aa", "web")
        for i, text in enumerate([text_at_threshold, *repetitive_texts])
    ]
    quality_df = quality.evaluate_quality(documents(spark, rows))
    expected = Counter(
        (doc_id, *reference_quality_stats(text)) for doc_id, text, *_ in rows
    )
    assert (
        count_rows(quality_df, "doc_id", *quality.COUNT_COLUMNS, "base_failed")
        == expected
    )
    assert quality_df.where("kept IS NULL OR base_failed AND kept").isEmpty()


def test_filter_matches_iqr_fences_from_exact_quartiles(spark, small_dir):
    docs = read_documents(spark, small_dir)
    metrics = quality.measure(docs).where("NOT base_failed").toPandas()
    passed_base = metrics.merge(
        quality.evaluate_quality(docs).select("doc_id", "kept").toPandas()
    )
    is_first = ~passed_base.drop(columns="doc_id").duplicated()
    iqr_multiplier = 4 * np.sqrt(100 / passed_base.n_words.clip(upper=100))
    outlier_score = 0
    for signal in quality.SIGNALS.values():
        values = passed_base[signal.count] / passed_base[signal.per]
        deduplicated = values.where(is_first)
        lower, upper = (deduplicated.quantile(level, "lower") for level in (0.25, 0.75))
        for groups in (
            deduplicated.groupby(passed_base.lang),
            deduplicated.groupby([passed_base.lang, passed_base.source]),
        ):
            lower, upper = (
                groups.transform("quantile", level, "lower").where(
                    groups.transform("count") >= 50, fallback
                )
                for level, fallback in ((0.25, lower), (0.75, upper))
            )
        deviation = (
            values - upper
            if signal.may_be_low
            else np.maximum(values - upper, lower - values)
        )
        outlier_score = np.maximum(
            outlier_score,
            deviation / iqr_multiplier / (upper - lower).clip(signal.least_spread),
        )
    # The IQR multiplier amplifies the sketches' small quartile error, so scores close to 1 may go either way.
    is_unambiguous = abs(outlier_score - 1) > 0.2
    assert (
        is_unambiguous.mean() > 0.97
        and (passed_base.kept == (outlier_score <= 1))[is_unambiguous].all()
        and not passed_base.kept.all()
    )


def test_thresholds_are_per_source_with_language_fallback(spark):
    def make_text_with_symbols(seed: int) -> str:
        return generate_text(seed).replace(" ka", " | ka")

    rows = [(i, generate_text(i), "aa", "novels") for i in range(300)]
    rows += [
        (i, make_text_with_symbols(i).replace(" lo", " | lo"), "aa", "tables")
        for i in range(300, 360)
    ]
    symbol_heavy_text = make_text_with_symbols(999).replace(" lo", " | lo")
    rows += [
        (400 + i, symbol_heavy_text, "aa", source)
        for i, source in enumerate(["novels", "tables", "tiny", None])
    ]
    # Without deduplication, these copies would dominate their source's quartiles.
    rows += [(500, generate_text(998).upper(), "aa", "novels")] * 400
    docs = documents(spark, rows)
    filtered_df = quality.filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert count_rows(filtered_df, "doc_id") == Counter(
        (i,) for i in [*range(360), 401]
    )


def test_merged_sketches_stay_within_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 3000), np.zeros(500))
    df = make_test_df(
        spark,
        [(i % 7, float(value)) for i, value in enumerate(values)],
        "part int, x double",
    )
    merged = quantile_sketch.merge(
        quantile_sketch.build_sketches(df, "x", ["part"]), []
    )
    levels = {"low": 0.1, "middle": 0.5, "high": 0.99}
    actual = quantile_sketch.estimate_quantiles(merged, [], levels).first()
    expected = np.quantile(values, list(levels.values()), method="lower")
    assert list(actual) == pytest.approx(
        [len(values), *expected], rel=quantile_sketch.RELATIVE_ERROR
    )


def test_job_agrees_with_quality_labels(spark, small_dir):
    results = (
        jobs.document_quality(spark, small_dir)
        .toPandas()
        .merge(table(small_dir, "labels"))
    )
    passed_base = results[~results.base_failed]
    assert passed_base.kept[passed_base.quality == 1].mean() > 0.99
    assert passed_base.kept[passed_base.quality == 0].mean() < 0.1


def test_measure_uses_no_python_udfs_or_shuffle(spark):
    plan = get_executed_plan(quality.measure(documents(spark, EDGE_CASE_DOCUMENTS[:3])))
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_empty_input_returns_empty_output(spark):
    assert quality.evaluate_quality(documents(spark, [])).isEmpty()

import logging
import random
import re
from collections import Counter

import pytest

from sluicebox.llm import jobs, phrase_counts
from sluicebox.llm.collocations import (
    COLLOCATIONS_SQL,
    collocations,
    frequent_phrases,
    rank_collocations,
)
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, count_rows, documents, generate_text
from tests.support import assert_matches_sql

ROWS = [
    *EDGE_CASE_DOCUMENTS[:5],
    *EDGE_CASE_DOCUMENTS[6:],
    *(
        (doc_id, generate_text(doc_id, 300, lang), lang, "web")
        for doc_id in range(12)
        for lang in ("aa", "bb")
    ),
    *(
        (50 + i, "Salt\tAND pepper mill of old, É é; la la la la la la la", None, None)
        for i in range(7)
    ),
    (60, "salt and\vpepper salt and sugar\x1c\xa0x", "und", None),
]


def count_ngrams(rows, min_count, max_words=5) -> dict[tuple[str, str], int]:
    counts = Counter()
    for _, text, lang, _ in rows:
        for clause in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", clause)
            counts[lang or "und", ""] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang or "und", " ".join(words[i : i + size]))
                    for i in range(len(words) - size + 1)
                )
    return {key: n for key, n in counts.items() if n >= min_count}


def reference_collocations(rows, min_count, top_k, absorb_percent) -> Counter:
    counts, scored = count_ngrams(rows, min_count), []
    for (lang, phrase), count in counts.items():
        words, total = phrase.split(" "), counts[lang, ""]
        superphrase_counts = [
            n
            for (other_lang, other_phrase), n in counts.items()
            if other_lang == lang and f" {phrase} " in f" {other_phrase} "
        ]
        if (
            len(words) > 1
            and sum(100 * n >= absorb_percent * count for n in superphrase_counts) == 1
        ):
            split_counts = [
                [counts[lang, " ".join(part)] for part in (words[:k], words[k:])]
                for k in range(1, len(words))
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 1000 * count * total // (pair[0] * pair[1]),
            )
            scored.append(
                (
                    lang,
                    phrase,
                    count,
                    left,
                    right,
                    total,
                    1000 * count * total // (left * right),
                )
            )
    rank_by_lang, ranked = Counter(), Counter()
    for lang, *rest in sorted(scored, key=lambda row: (-row[-1], -row[2], row[1])):
        rank_by_lang[lang] += 1
        ranked[lang, rank_by_lang[lang], *rest] += rank_by_lang[lang] <= top_k
    return +ranked


def collect_mined_counts(docs, *args, **kwargs) -> dict[tuple[str, str], int]:
    rows = frequent_phrases(docs, *args, **kwargs).collect()
    assert len(rows) == len({row[:2] for row in rows})
    return {row[:2]: row.n for row in rows}


@pytest.mark.parametrize(
    ("share", "reach", "n_expansions"),
    [(1, 1, 0), (0, 1, 4), (0, 2, 2), (0.2, 1, None)],
)
def test_counts_are_exact_for_any_sample_fraction(
    spark, caplog, share, reach, n_expansions
):
    with caplog.at_level(logging.INFO, "sluicebox.llm.collocations"):
        assert collect_mined_counts(
            documents(spark, ROWS), 4, sample_share=share, reach=reach
        ) == count_ngrams(ROWS, 4)
    assert n_expansions in (
        None,
        sum("on the border" in message for message in caplog.messages),
    )


def test_saturated_filter_does_not_change_counts(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "PHRASES_PER_CELL", 10**9)
    assert collect_mined_counts(
        documents(spark, EDGE_CASE_DOCUMENTS), 2
    ) == count_ngrams(EDGE_CASE_DOCUMENTS, 2)


def test_counts_are_exact_with_three_aggregation_levels(spark):
    def select_all(levels):
        return [hashes == hashes for hashes in levels]

    texts = (
        documents(spark, ROWS[-12:])
        .selectExpr("coalesce(lang, 'und') AS lang", "text")
        .repartition(5)
    )
    counts_df = phrase_counts.count_phrases(
        texts, select_all, 2, 2, n_groups=2 * phrase_counts.FAN_OUT**2
    )
    assert sorted((row[:2], row.n) for row in counts_df.collect()) == sorted(
        count_ngrams(ROWS[-12:], 2, 2).items()
    )


def test_counts_phrases_across_batch_boundaries(spark):
    rows = [
        (
            1,
            " ".join(
                random.Random(3).choices("ab", k=phrase_counts.WORDS_PER_BATCH + 2)
            ),
            "aa",
            None,
        )
    ]
    assert collect_mined_counts(
        documents(spark, rows), 100, max_words=3
    ) == count_ngrams(rows, 100, 3)


@pytest.mark.parametrize(("top", "percent"), [(2000, 100), (5, 40)])
def test_ranking_matches_brute_force(spark, top, percent):
    actual = collocations(
        documents(spark, ROWS), min_count=3, top=top, absorb_percent=percent
    )
    assert count_rows(actual) == reference_collocations(ROWS, 3, top, percent)


def test_scores_are_exact_beyond_64_bits(spark):
    total = 9 * 10**14 + 7
    left = 3 * 10**13 + 1
    right = 7 * 10**12 + 3
    count = 5 * 10**12 + 9
    rows = [
        ("aa", "", total),
        ("aa", "x", left),
        ("aa", "y", right),
        ("aa", "x y", count),
    ]
    ranked = rank_collocations(
        spark.createDataFrame(rows, "lang string, phrase string, n long")
    )
    assert count_rows(ranked) == {
        (
            "aa",
            1,
            "x y",
            count,
            left,
            right,
            total,
            1000 * count * total // (left * right),
        ): 1
    }


def test_empty_or_blank_input_returns_no_rows(spark):
    for rows in ([], EDGE_CASE_DOCUMENTS[:3]):
        assert collocations(documents(spark, rows)).count() == 0


def test_job_matches_sql(spark, small_dir):
    assert_matches_sql(
        jobs.phrase_collocations(spark, small_dir), COLLOCATIONS_SQL, small_dir
    )

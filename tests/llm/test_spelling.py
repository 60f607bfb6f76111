"""Tests for spelling variant grouping. All words and misspellings are synthetic."""

import itertools
import random
import re
from collections import Counter
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from sluicebox.llm import jobs
from sluicebox.llm.spelling import spelling_groups, word_occurrences
from sluicebox.llm.tries import trie_paths
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    count_rows,
    documents,
    make_test_df,
    table,
)


def is_one_edit_apart(left: str, right: str) -> bool:
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


def reference_corrections(words, min_length=6, min_count=5, ratio=5) -> Counter:
    counts = {
        word: n
        for word, n in Counter(words).items()
        if n >= min_count and len(word) >= min_length
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best_match = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: other
        for word, other in best_match.items()
        if counts[other] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return Counter(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


def extract_words(texts) -> list[str]:
    return [
        word.encode().lower().decode()
        for text in texts
        for word in re.findall("[A-Za-z\xc0-\xff]+", text or "")
    ]


def test_trie_nodes_map_one_to_one_to_prefixes(spark):
    rng = random.Random(1)
    stems = ["", "x" * 70]
    words = sorted(
        {
            rng.choice(stems) + "".join(rng.choices("ab￮\U0001f600", k=n % 7))
            for n in range(900)
        }
    )
    ids = list(itertools.accumulate((len(word) + 1 for word in words), initial=0))
    words_df = make_test_df(spark, list(zip(ids, words)), "id long, word string")
    paths = dict(trie_paths(words_df, F.col("word"), "path").collect())
    nodes = {
        (word[:depth], node)
        for word_id, word in zip(ids, words)
        for depth, node in enumerate(paths[word_id])
    }
    assert {prefix for prefix, _ in nodes} == {
        word[:depth] for word in words for depth in range(len(word) + 1)
    }
    assert (
        len(nodes)
        == len({prefix for prefix, _ in nodes})
        == len({node for _, node in nodes})
    )


def test_dense_vocabulary_matches_brute_force(spark):
    rng = random.Random(2)
    spellings = [
        "".join(rng.choices("aab\xe9\U0001f600", k=rng.randint(0, 6)))
        for _ in range(500)
    ]
    words = [word for word in spellings for _ in range(rng.choice([1, 1, 2, 4, 8, 16]))]
    words_df = make_test_df(spark, [(word,) for word in [*words, None]], "word string")
    assert count_rows(
        spelling_groups(words_df, min_length=0, min_count=2, ratio=2)
    ) == reference_corrections(words, 0, 2, 2)


def test_corrections_resolve_transitively_and_ties_break_alphabetically(spark):
    counts = {
        "mariner": 625,
        "marinor": 625,
        "marinr": 125,
        "marinrr": 25,
        "marrinrr": 5,
        "harbour": 5,
        "harbor": 4,
    }
    words_df = make_test_df(
        spark, [(word,) for word in Counter(counts).elements()], "word string"
    )
    assert sorted(map(tuple, spelling_groups(words_df).collect())) == [
        ("harbour", None, "harbour", 5, 0, None),
        ("mariner", None, "mariner", 625, 3, None),
        ("marinor", None, "marinor", 625, 3, None),
        ("marinr", "mariner", "mariner", 125, 3, 625),
        ("marinrr", "mariner", "mariner", 25, 4, 625),
        ("marrinrr", "marinrr", "mariner", 5, 1, 25),
    ]


def test_handles_edge_case_documents_and_very_long_words(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS[:5],
        *EDGE_CASE_DOCUMENTS[6:],
        (1, f"{'x' * 19_999} " * 2 + "ÉCOLE École éCOLE×2", None, None),
    ]
    groups = spelling_groups(
        word_occurrences(documents(spark, rows)), min_length=3, min_count=1, ratio=2
    )
    assert count_rows(groups) == reference_corrections(
        extract_words(row[1] for row in rows), 3, 1, 2
    )


def test_empty_input_returns_no_rows(spark):
    assert spelling_groups(word_occurrences(documents(spark, []))).count() == 0


def test_rejects_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="ratio"):
        spelling_groups(word_occurrences(documents(spark, [])), ratio=1)


def test_job_matches_brute_force(spark, tiny_dir):
    assert count_rows(jobs.spelling_variants(spark, tiny_dir)) == reference_corrections(
        extract_words(table(tiny_dir, "documents").text)
    )

"""Tests for benchmark decontamination. The benchmark items defined here are synthetic."""

import difflib
import itertools
import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluicebox.llm import decontamination, jobs, latent_space
from sluicebox.llm.corpus import read_corpus_table
from tests.conftest import data_folder
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    count_rows,
    documents,
    make_test_df,
    generate_text,
    table,
)

ITEM_SCHEMA = "item_id long, text string, answer string"


def make_contaminated_text(seed: int, words: list[str]) -> str:
    return f"{generate_text(seed, 90 + seed % 16)} {' '.join(words)} {generate_text(-seed - 10**6, 70)}"


def replace_every_nth_word(text: str, n: int) -> list[str]:
    """Return the words of the text with every nth word replaced by a placeholder."""
    return [f"other{i}" if i % n == 1 else word for i, word in enumerate(text.split())]


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), max_size=14)] * 2)
def test_longest_common_subsequence_and_substring_match_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for i, right_word in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_word == right_word
                else max(row[-1], prev_row[i + 1])
            )
    masks = decontamination.position_masks(left)
    assert decontamination.common_subsequence(masks, len(left), right) == row[-1]
    longest_match = difflib.SequenceMatcher(None, left, right).find_longest_match()
    assert decontamination.longest_run(masks, right) == longest_match.size


def test_terms_ignore_case_and_punctuation_and_passages_cover_all_words():
    long_prefix = "a" * 16
    words = latent_space.hash_terms(
        pa.array(
            [
                f"Straße, “É”-{long_prefix}b",
                "?",
                f"STRASSE é {long_prefix}B {long_prefix}c é é é",
            ]
        )
    )
    assert (
        words.of_text(0).tolist() == words.of_text(2)[:3].tolist()
        and len(set(words.hashes)) == 4
    )
    passages = latent_space.split_passages(words, 4)
    assert list(zip(passages.owners, passages.starts)) == [
        (0, 0),
        (2, 0),
        (2, 2),
        (2, 3),
    ]
    assert np.sort(passages.counts).tolist() == [
        [0, 1, 1, 1],
        [1, 1, 1, 1],
        [0, 1, 1, 2],
        [0, 0, 1, 3],
    ]


def test_randomized_svd_matches_exact_svd(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 4)) @ rng.normal(size=(4, 40)) + rng.normal(
        0, 0.05, (300, 40)
    )
    matrix_df = make_test_df(
        spark,
        [(range(40), row) for row in matrix.tolist()],
        "terms array<int>, weights array<float>",
    )
    values, vectors = latent_space.randomized_svd(matrix_df, 4, seed=1)
    exact = np.linalg.svd(matrix)
    assert values == pytest.approx(exact.S[:4], rel=1e-3)
    assert abs(exact.Vh[:4] @ vectors[:40]) == pytest.approx(np.eye(4), abs=1e-2)


def test_job_matches_brute_force_search(spark, dirty_dir):
    def normalize(text: str | None) -> str:
        return " ".join(re.findall(r"[^\W_]+", (text or "").casefold()))

    items = [
        (item_id, normalize(text))
        for item_id, text in table(dirty_dir, "benchmark").itertuples(index=False)
    ]
    docs = [
        (doc_id, normalize(text))
        for doc_id, text, *_ in table(dirty_dir, "documents").itertuples(index=False)
    ]
    expected = Counter(
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    )
    assert (
        len(expected) > 10
        and count_rows(jobs.benchmark_leaks(spark, dirty_dir), "doc_id", "item_id")
        == expected
    )


def test_handles_paraphrases_answers_and_edge_cases(spark):
    question = generate_text(7000, 40)
    long_item = generate_text(7001, 400)
    items = [
        (1, question, "Forty two"),
        (1, question, "Forty two"),
        (None, long_item, None),
    ]
    items += [(3, None, None), (4, "", "x"), (5, "Two words", None)]
    half_replaced = replace_every_nth_word(question, 2)
    shuffled = random.Random(0).sample(question.split(), 40)
    cases = {
        1: question.upper().split(),
        2: replace_every_nth_word(question, 4),
        3: [*half_replaced, "forty-two!"],
        4: long_item.split()[200:230],
        5: half_replaced,
        6: shuffled,
        7: ["forty", "two"],
    }
    rows = [
        (doc_id, make_contaminated_text(doc_id, words))
        for doc_id, words in cases.items()
    ]
    docs = documents(spark, [*rows, rows[0], (None, question), *EDGE_CASE_DOCUMENTS])
    leaks_df = decontamination.find_leaks(
        docs, make_test_df(spark, items, ITEM_SCHEMA), block_bytes=2000
    )
    expected = [(1, 1), (1, 1), (2, 1), (3, 1), (4, None), (None, 1), (1004, 5)]
    assert count_rows(leaks_df, "doc_id", "item_id") == Counter(expected)


def test_short_items_require_answer_or_exact_match(spark):
    answer = generate_text(7100, 20)
    standalone_answer = generate_text(7101, 20)
    items = [
        (1, "Who wrote it?", answer),
        (2, "Name the red moon", None),
        (3, "How many?", "Six"),
    ]
    items += [(4, None, standalone_answer)]
    cases = {
        1: f"Who wrote it? Answer: {answer}",
        2: "NAME the red, moon",
        3: "How many? Six.",
        4: standalone_answer,
        5: "Who wrote it?",
        6: "Name the big red moon",
        7: "How many? Ten.",
    }
    rows = [
        (doc_id, make_contaminated_text(doc_id, [text]))
        for doc_id, text in cases.items()
    ] + [(8, "Name the"), (9, "red moon")]
    leaks_df = decontamination.find_leaks(
        documents(spark, rows), make_test_df(spark, items, ITEM_SCHEMA)
    )
    assert count_rows(leaks_df, "doc_id", "item_id") == Counter(
        [(1, 1), (2, 2), (3, 3), (4, 4)]
    )


def test_recall_holds_with_many_more_items_than_dimensions(spark):
    items = [(i, generate_text(10_000 + i, 18 + i % 40), None) for i in range(2500)]
    rows = [
        (
            i,
            make_contaminated_text(
                i,
                (
                    replace_every_nth_word(items[i][1], 5)
                    if i % 2
                    else items[i][1].split()
                ),
            ),
        )
        for i in range(200)
    ]
    docs = documents(spark, rows + [(i, generate_text(i)) for i in range(200, 400)])
    matches = set(
        count_rows(
            decontamination.find_leaks(docs, make_test_df(spark, items, ITEM_SCHEMA)),
            "doc_id",
            "item_id",
        )
    )
    assert {(i, i) for i in range(0, 200, 2)} <= matches <= {
        (i, i) for i in range(200)
    } and len(matches) >= 195


def drop_rare_words(text: str, keep_fraction: float) -> list[str]:
    """Keep the given fraction of words, shortest (most frequent) first, and replace the rest with placeholders."""
    words = text.split()
    kept_indices = sorted(range(len(words)), key=lambda i: len(words[i]))[
        : math.ceil(keep_fraction * len(words))
    ]
    return [word if i in kept_indices else f"other{i}" for i, word in enumerate(words)]


def test_exhaustive_mode_finds_all_leaks_at_match_thresholds(spark):
    items = [
        (
            i,
            generate_text(20_000 + i, 30 + i),
            "Forty two" if i % 2 else generate_text(30_000 + i, 5),
        )
        for i in range(40)
    ]
    rows = []
    for i, text, answer in items:
        cases = [
            text.split()[i : i + 13],
            drop_rare_words(text, 0.65),
            [*drop_rare_words(text, 0.4), answer],
        ]
        rows += [
            (3 * i + leak_type, make_contaminated_text(3 * i + leak_type, words))
            for leak_type, words in enumerate(cases)
        ]
    docs = documents(spark, rows + [(i, generate_text(i)) for i in range(200, 300)])
    leaks_df = decontamination.find_leaks(
        docs, make_test_df(spark, items, ITEM_SCHEMA), exhaustive=True
    )
    assert count_rows(leaks_df, "doc_id", "item_id") == Counter(
        (doc_id, doc_id // 3) for doc_id, _ in rows
    )


def test_latent_search_has_90_percent_recall_per_weak_leak_type(spark):
    data_dir = str(data_folder("sf0.1"))
    rng = random.Random(0)
    base_docs = [
        text.split() for text in table(data_dir, "documents").text if len(text) > 900
    ]

    def sample_excerpt(text: str, n_words: int) -> list[str]:
        return text.split()[rng.randint(0, max(len(text.split()) - n_words, 0)) :][
            :n_words
        ]

    leak_builders = [
        lambda text: sample_excerpt(text, 13),
        lambda text: sample_excerpt(text, rng.randint(13, 20)),
        lambda text: drop_rare_words(text, 0.7),
        lambda text: drop_rare_words(text, 0.45)[:-6] + text.split()[-6:],
    ]
    leaks = [
        build_leak(text)
        for text in table(data_dir, "benchmark").text
        for _ in range(3)
        for build_leak in leak_builders
    ]
    rows = [
        (i, " ".join([*base_docs[i][: 40 + i % 17], *leak, *base_docs[i][60:]]))
        for i, leak in enumerate(leaks)
    ]
    docs = documents(spark, rows)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    space = decontamination.fit_latent_space(docs, benchmark)

    def count_leaks_by_type(
        search_space: decontamination.LatentSpace, **options
    ) -> Counter:
        leaks_df = decontamination.find_leaks(docs, benchmark, search_space, **options)
        return count_rows(leaks_df.select("doc_id").distinct().selectExpr("doc_id % 4"))

    latent_counts = count_leaks_by_type(space)
    exhaustive_counts = count_leaks_by_type(space, exhaustive=True)
    assert (
        all(
            n >= 550 and 0.9 * n <= latent_counts[leak_type] <= n
            for leak_type, n in exhaustive_counts.items()
        )
        and len(exhaustive_counts) == 4
    )
    assert not count_leaks_by_type(replace(space, basis=0 * space.basis))


def test_common_short_item_does_not_drop_documents(spark, caplog):
    rows = [
        (i, f"{generate_text(i, 40)} the {generate_text(-i, 9)}") for i in range(1, 40)
    ] + 30 * [(0, make_contaminated_text(0, ["red moon"]))]
    items = make_test_df(spark, [(1, "the", None), (2, "Red moon", None)], ITEM_SCHEMA)
    assert count_rows(
        decontamination.drop_contaminated(documents(spark, rows), items), "doc_id"
    ) == Counter(zip(range(1, 40)))
    assert "too common" in caplog.text


@pytest.mark.parametrize("n_distinct", [4, 8, 16])
def test_exhaustive_mode_matches_brute_force_window_scan(n_distinct):
    rng = random.Random(n_distinct)

    def make_random_texts(count: int, max_words: int) -> list[str]:
        lengths = rng.choices(range(max_words + 1), k=count)
        return [
            " ".join(f"w{rng.randrange(n_distinct)}" for _ in range(length))
            for length in lengths
        ]

    block = pa.table(
        {
            "item_id": range(40),
            "text": make_random_texts(40, 30),
            "answer": make_random_texts(40, 5),
        }
    )
    uniform_idf = np.ones(latent_space.N_TERMS, np.float32)
    zero_space = decontamination.LatentSpace(
        uniform_idf, np.zeros(len(uniform_idf), int), 0 * uniform_idf[:1, None]
    )
    docs = pa.array(make_random_texts(30, 200))
    index = decontamination.ItemIndex(
        block, zero_space, decontamination.MatchRules(), exhaustive=True
    )
    words = latent_space.hash_terms(docs)
    expected = {}
    for doc_idx, (item_idx, item_id) in itertools.product(
        range(len(docs)), enumerate(index._ids)
    ):
        if evidence := index._confirm(
            words.of_text(doc_idx), item_idx, range(len(words.of_text(doc_idx)))
        ):
            expected.setdefault((doc_idx, item_id), evidence["start_word"])
    doc_indices, columns = index.leaks(docs)
    actual = sorted(
        zip(zip(doc_indices.tolist(), columns["item_id"]), columns["start_word"])
    )
    assert actual and actual == sorted(expected.items())


def test_empty_tables_have_no_leaks(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS[:5])
    empty_benchmark = make_test_df(spark, [], ITEM_SCHEMA)
    assert count_rows(
        decontamination.drop_contaminated(docs, empty_benchmark)
    ) == count_rows(docs)
    assert decontamination.find_leaks(documents(spark, []), empty_benchmark).isEmpty()


@pytest.mark.parametrize("gram_columns", [0, latent_space.GRAM_COLUMNS])
def test_latent_space_matches_eigendecomposition_over_all_passages(
    spark, monkeypatch, gram_columns
):
    monkeypatch.setattr(decontamination, "GRAM_COLUMNS", gram_columns)
    texts = [generate_text(i, 400) for i in range(120)]
    item = generate_text(7, 40)
    docs = documents(spark, list(enumerate(texts)))
    benchmark = make_test_df(spark, [(1, item, None)], ITEM_SCHEMA)
    space = decontamination.fit_latent_space(docs, benchmark)

    def compute_mean_gram(corpus: list[str], width: int) -> np.ndarray:
        passages = latent_space.split_passages(
            latent_space.hash_terms(pa.array(corpus)), width
        )
        rows = np.zeros((len(passages.terms), len(space.basis)))
        np.add.at(
            rows,
            (np.c_[: len(rows)], space.columns[passages.terms]),
            passages.weights(space.idf),
        )
        rows[:, 0] = 0
        return rows.T @ rows / len(rows)

    gram = compute_mean_gram(texts, 16) + compute_mean_gram([item], 64)
    components = space.basis[:, :10].astype(float)
    rayleigh_quotients = np.diag(components.T @ gram @ components) / np.diag(
        components.T @ components
    )
    assert rayleigh_quotients == pytest.approx(
        np.linalg.eigvalsh(gram)[:-11:-1], rel=1e-3
    )


def test_prefiltering_reduces_work_without_changing_matches(monkeypatch):
    items = [[f"item{item}word{i}" for i in range(30)] for item in range(20)]
    block = pa.table(
        {
            "item_id": range(20),
            "text": [" ".join(words) for words in items],
            "answer": [""] * 20,
        }
    )
    terms = latent_space.hash_terms(block["text"].combine_chunks()).hashes >> np.uint64(
        64 - latent_space.TERM_BITS
    )
    columns = np.zeros(latent_space.N_TERMS, int)
    basis = np.zeros((601, 20), np.float32)
    columns[terms], basis[1:] = np.arange(1, 601), np.eye(20).repeat(
        30, axis=0
    ) / math.sqrt(30)
    space = decontamination.LatentSpace(
        np.ones(len(columns), np.float32), columns, basis
    )
    docs = pa.array(
        [
            make_contaminated_text(seed, items[seed % 20][: 11 if seed % 20 else 13])
            for seed in range(100)
        ]
    )
    op_counts = Counter()
    original_lcs = decontamination.common_subsequence
    original_embed = space.embed
    monkeypatch.setattr(
        decontamination,
        "common_subsequence",
        lambda *args: op_counts.update(compared=1) or original_lcs(*args),
    )
    monkeypatch.setattr(
        space,
        "embed",
        lambda passages: op_counts.update(embedded=len(passages.terms))
        or original_embed(passages),
    )

    def search() -> tuple[list, dict, Counter]:
        op_counts.clear()
        doc_indices, matches = decontamination.ItemIndex(
            block, space, decontamination.MatchRules()
        ).leaks(docs)
        return doc_indices.tolist(), matches, op_counts.copy()

    *prefiltered, prefiltered_ops = search()
    monkeypatch.setattr(decontamination, "TERM_SCORES", 0)
    monkeypatch.setattr(decontamination.ItemIndex, "_may_hold", lambda *_: True)
    *baseline, baseline_ops = search()
    assert prefiltered == baseline and baseline[0] == [0, 20, 40, 60, 80]
    assert (
        prefiltered_ops["compared"] < baseline_ops["compared"] / 5
        and prefiltered_ops["embedded"] < baseline_ops["embedded"] / 3
    )

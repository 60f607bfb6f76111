"""Tests that chunking very long texts preserves results and keeps memory usage low. All text here is synthetic."""

import itertools
import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluicebox.llm import decontamination, latent_space, phrase_counts, simhash
from sluicebox.llm.words import STRETCH_BYTES, chunk_texts
from tests.llm.corpora import documents, generate_text, words_of
from tests.llm.test_collocations import count_ngrams
from tests.llm.test_simhash import fingerprint_by_hand

LONG_TEXT_BYTES = 20_000_000


@pytest.fixture(scope="module")
def long_text() -> str:
    page = generate_text(1, 20_000) + " "
    return page * (LONG_TEXT_BYTES // len(page))


def measure_peak_memory(func: Callable) -> tuple:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_ngrams(text: str, n_words: int) -> list[list[str]]:
    words = words_of(text)
    return [words[i : i + n_words] for i in range(max(len(words) - n_words + 1, 1))]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("ab\xe9\x1c\x85 \n\v", max_size=40), max_size=4),
    st.integers(0, 4),
    st.integers(1, 20),
)
def test_every_ngram_appears_in_exactly_one_chunk(texts, overlap_words, chunk_size):
    actual = [[] for _ in texts]
    chunks = list(chunk_texts(pa.array(texts, pa.string()), overlap_words, chunk_size))
    for chunk in chunks:
        for ngrams, text in zip(
            actual[chunk.rows], chunk.texts.to_pylist(), strict=True
        ):
            ngrams += make_ngrams(text, overlap_words + 1)
    assert actual == [make_ngrams(text, overlap_words + 1) for text in texts]
    for chunk, next_chunk in itertools.pairwise(chunks):
        assert chunk.texts[-1].as_py().endswith(chunk.shared) and next_chunk.texts[
            0
        ].as_py().startswith(chunk.shared)
        assert len(words_of(chunk.shared)) == (
            overlap_words if chunk.rows == next_chunk.rows else 0
        )


def test_simhash_of_long_texts_matches_reference():
    gap = " " * 2 * STRETCH_BYTES
    texts = [
        "short one",
        generate_text(2, 250_000),
        gap,
        "",
        f"a{gap}b{gap}c",
        "x" * 2 * STRETCH_BYTES + " a b c d",
        generate_text(3),
    ]
    assert simhash._simhash(pa.array(texts), 4).view(np.uint64).tolist() == list(
        map(fingerprint_by_hand, texts)
    )


def test_simhash_memory_does_not_grow_with_text_length(long_text):
    shorter, longer = (pa.array([long_text[: n * STRETCH_BYTES]]) for n in (2, 8))
    peaks = [
        measure_peak_memory(lambda: simhash._simhash(texts, 4))[1]
        for texts in (shorter, longer)
    ]
    assert peaks[1] < 1.1 * peaks[0]


def test_concatenated_passage_batches_match_unbatched_passages(monkeypatch):
    monkeypatch.setattr(latent_space, "PASSAGES_AT_ONCE", 7)
    words = latent_space.hash_terms(
        pa.array([generate_text(n, n) for n in (0, 3, 100, 16, 0, 17, 333, 5)])
    )
    for expected, *batches in zip(
        latent_space.split_passages(words, 16),
        *latent_space.iter_passage_batches(words, 16),
    ):
        assert np.array_equal(expected, np.concatenate(batches))


def test_finds_leaks_at_chunk_boundary_and_text_end_with_bounded_memory(long_text):
    items = [" ".join(f"term{item}x{n}" for n in range(30)) for item in range(3)]
    texts = pa.array(
        [f"{long_text[: STRETCH_BYTES - 100]} {items[0]} {long_text} {items[2]}"]
    )
    rng = np.random.default_rng(0)
    n_terms = latent_space.N_TERMS
    basis = rng.standard_normal((4096, 256), np.float32) / 16
    space = decontamination.LatentSpace(
        np.ones(n_terms, np.float32), np.arange(n_terms) % len(basis), basis
    )
    block = pa.table({"item_id": range(3), "text": items, "answer": [""] * 3})
    index = decontamination.ItemIndex(block, space, decontamination.MatchRules())
    (_, matches), peak = measure_peak_memory(lambda: index.leaks(texts))
    assert (
        matches["item_id"] == [0, 2]
        and matches["longest_run"] == [30, 30]
        and min(matches["cosine"]) > 0.6
    )
    assert peak < 4 * LONG_TEXT_BYTES


def test_phrases_spanning_chunk_boundary_are_counted_once(spark):
    line = (
        "Salt and pepper mill of old,and "
        + " ".join(40 * letter for letter in "abcdefg")
        + " "
    )
    rows = [
        (1, line * (2 * phrase_counts.CHUNK_BYTES // len(line) + 9), "aa", None),
        (2, line, "aa", None),
    ]
    texts = documents(spark, rows).select("lang", "text")
    counts_df = phrase_counts.count_phrases(
        texts, lambda levels: [level == level for level in levels], 5, 1, n_groups=1
    )
    assert {row[:2]: row.n for row in counts_df.collect()} == count_ngrams(rows, 1)

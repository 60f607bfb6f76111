import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sluicebox.llm import corpus, tasks
from sluicebox.llm.words import WordCache, split_words
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, count_rows, documents, words_of


@settings(deadline=None, database=None)
@given(st.lists(st.text("aé \t\n\x0b\x1c ", max_size=8), max_size=6))
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    flat_words = words.distinct.take(words.index).to_pylist()
    assert [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(words_of, texts))


def test_word_cache_computes_only_misses_and_evicts_newer_half():
    computed = []

    def compute_lengths(words: pa.Array) -> pa.Array:
        computed.extend(words.to_pylist())
        return pa.array(map(len, words.to_pylist()), pa.int64())

    cache = WordCache(compute_lengths, capacity=60)
    for words in (["a", "bb"], ["ccc", "a"], ["dddd", "ccc"], ["bb", "ccc"]):
        assert cache(pa.array(words)).to_pylist() == list(map(len, words))
    assert computed == ["a", "bb", "ccc", "dddd", "ccc"]


def test_sum_arrays_aggregates_in_two_levels_across_multiple_stripes(spark):
    size = tasks.STRIPE_CELLS + 5

    def count_ids(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % size, minlength=size)
            for batch in batches
        )

    assert (
        tasks.sum_arrays(
            spark.range(3 * size, numPartitions=5), count_ids, (size,), fan_in=2
        )
        == 3
    ).all()


def test_map_texts_decodes_invalid_utf8_as_replacement_character(spark):
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    result = tasks.map_texts(
        docs, lambda batch: {"seen": batch["text"].to_pylist()}, "seen string"
    )
    assert result.first().seen == "a�b"


def test_exclude_keys_matches_with_and_without_broadcast(spark, monkeypatch):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    key = corpus.row_key(docs)
    excluded_keys = docs.filter("doc_id IS NULL OR source IS NULL").select(key)
    expected = count_rows(docs.dropna(subset=["doc_id", "source"]))
    assert count_rows(corpus.exclude_keys(docs, key, excluded_keys)) == expected
    monkeypatch.setattr(corpus, "BROADCAST_KEYS", 0)
    assert count_rows(corpus.exclude_keys(docs, key, excluded_keys)) == expected

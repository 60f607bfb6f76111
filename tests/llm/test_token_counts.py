from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluicebox.llm import jobs
from sluicebox.llm.token_counts import (
    PrefixTokenCounter,
    count_tokens,
    longest_prefix,
    tokens_in_prefix,
)
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, count_rows, documents, table

MODEL_PATH = jobs.tokenizer_path(jobs.PIECE_MODEL)
FRAGMENTS = (
    *"aelnst =-*./\r\n\t0\0▁é́中\U0001f600\U0010ffff",
    "   ",
    "tion",
    "inter",
    "====",
    "</s>",
    "ция",
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL_PATH)


@pytest.fixture(scope="module")
def counter():
    return PrefixTokenCounter(Path(MODEL_PATH).read_bytes())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
        | st.text(max_size=12),
        min_size=1,
    )
)
def test_prefix_counts_match_sentencepiece(library, counter, texts):
    counts, _ = counter.tables(pa.array(texts))
    assert counts.tolist() == [
        len(library.encode(text[:n])) for text in texts for n in range(len(text) + 1)
    ]


@pytest.mark.parametrize("unit", [" ", "-", "a", "ab", "*/", " \r"])
def test_long_repeats_merge_left_to_right(library, counter, unit):
    text = unit * 70 + "x"
    assert counter.tables(pa.array([text]))[0].tolist() == [
        len(library.encode(text[:n])) for n in range(len(text) + 1)
    ]


def test_job_counts_match_sentencepiece(spark, dirty_dir, library):
    result = (
        jobs.token_counts(spark, dirty_dir)
        .toPandas()
        .merge(table(dirty_dir, "documents").fillna({"text": ""}))
    )
    assert result.n_tokens.tolist() == list(
        map(len, library.encode(result.text.tolist()))
    )
    assert result.n_bytes.tolist() == [len(text.encode()) for text in result.text]
    assert result.over_limit.equals(result.n_tokens > 4096) and result.over_limit.any()
    for row in result[result.over_limit].itertuples():
        count_within, count_over = (
            len(library.encode(row.text[: row.chars_within + extra]))
            for extra in (0, 1)
        )
        assert count_within <= 4096 < count_over


def test_counts_tokens_for_edge_case_and_empty_input(spark, library):
    counts_df = count_tokens(documents(spark, EDGE_CASE_DOCUMENTS), MODEL_PATH)
    expected = Counter(
        (doc_id, len(library.encode(text or "")))
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    )
    assert count_rows(counts_df, "doc_id", "n_tokens") == expected
    assert count_tokens(documents(spark, []), MODEL_PATH).isEmpty()


def test_stored_prefix_table_supports_lookups(spark, library):
    text = "international cooperation"
    counts = [len(library.encode(text[:n])) for n in range(len(text) + 1)]
    assert counts[12] > counts[13] == 1
    counts_df = count_tokens(
        documents(spark, [(1, text)]), MODEL_PATH, budgets=[0, 1, 99], keep_table=True
    )
    prefix_tokens = F.col("prefix_tokens")
    lookups = [
        longest_prefix(prefix_tokens, F.lit(1)),
        *(tokens_in_prefix(prefix_tokens, F.lit(n)) for n in (12, 999)),
    ]
    result = counts_df.select(prefix_tokens, "chars_within", *lookups).first()
    assert tuple(result) == (counts, [0, 13, len(text)], 13, counts[12], counts[-1])

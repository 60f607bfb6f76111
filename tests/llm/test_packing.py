import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluicebox.llm import jobs, packing
from tests.llm.corpora import count_rows, make_test_df

COSTS = {4: 6.0, 8: 9.0, 16: 20.0}
LENGTH_SCHEMA = "doc_id long, n_tokens long"


def test_best_fit_picks_lowest_cost_per_token_then_shrinks_sequences():
    # Size 9 only fits capacity 16, and size 5 is added to that sequence. Size 4 starts a capacity-8 sequence,
    # which shrinks to 4 because size 2 fills the first sequence instead.
    assert packing.pack_best_fit([9, 5, 4, 2], COSTS) == (
        [0, 0, 1, 0],
        [0, 9, 0, 14],
        [16, 4],
    )
    assert packing.pack_best_fit([3, 3, 3, 3], COSTS) == (
        [0, 0, 1, 1],
        [0, 3, 0, 3],
        [8, 8],
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=40))
def test_best_fit_matches_linear_scan(sizes):
    free_space, expected = [], []
    for i, size in enumerate(sizes):
        if not any(free >= size for free in free_space):
            cost_per_token = {
                length: cost / min(length, sum(sizes[i:]))
                for length, cost in COSTS.items()
                if length >= size
            }
            free_space.append(min(reversed(cost_per_token), key=cost_per_token.get))
        expected.append(
            min(
                (free, sequence_id)
                for sequence_id, free in enumerate(free_space)
                if free >= size
            )[1]
        )
        free_space[expected[-1]] -= size
    assert packing.pack_best_fit(sizes, COSTS)[0] == expected


def test_packs_every_token_exactly_once_with_edge_case_rows(spark):
    rows = [
        (i, int(n)) for i, n in enumerate(np.random.default_rng(0).integers(1, 20, 300))
    ]
    rows += [(None, 7), (None, 7), (300, 1000), (5, 99)] + [(301, 3)] * 700
    lengths_df = make_test_df(
        spark, [*rows, (400, None), (401, 0), (402, -5)], LENGTH_SCHEMA
    )
    packed_df = packing.pack(lengths_df, COSTS, shard_pieces=300)
    chunks = (
        packed_df.toPandas()
        .fillna({"doc_id": -1})
        .sort_values(["sequence_id", "position"])
    )
    assert chunks.n_tokens.sum() == sum(n for _, n in rows) and len(chunks) == sum(
        -(-n // 16) for _, n in rows
    )
    assert sorted(chunks["copy"][chunks.doc_id == 301]) == list(range(700))
    assert sorted(chunks.doc_start[chunks.doc_id == 300]) == list(range(0, 1000, 16))
    assert (chunks.sequence_id[chunks.doc_id == 301] // 2**32).nunique() > 1

    tokens_by_sequence = chunks.groupby("sequence_id").n_tokens
    assert chunks.position.equals(tokens_by_sequence.cumsum() - chunks.n_tokens)
    assert chunks.sequence_tokens.equals(tokens_by_sequence.transform("sum"))
    assert chunks.capacity.tolist() == [
        min(c for c in COSTS if c >= n_tokens) for n_tokens in chunks.sequence_tokens
    ]
    assert count_rows(
        packing.pack(lengths_df.repartition(3), COSTS, shard_pieces=300)
    ) == count_rows(packed_df)


def test_job_keeps_padding_below_one_percent(spark, small_dir):
    sequences = (
        jobs.packed_sequences(spark, small_dir)
        .toPandas()
        .drop_duplicates("sequence_id")
    )
    assert (
        sequences.sequence_tokens.sum() / sequences.capacity.sum() > 0.99
        and sequences.capacity.nunique() > 2
    )


def test_empty_input_returns_empty_output_and_empty_costs_raise(spark):
    assert packing.pack(make_test_df(spark, [], LENGTH_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="at least one length"):
        packing.pack(make_test_df(spark, [], LENGTH_SCHEMA), {})

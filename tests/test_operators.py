"""Tests for the general-purpose operators: ordering, joins, sampling, features, hooks and training passes."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluicebox.operators import (
    blocks,
    features,
    hooks,
    joins,
    ordering,
    sampling,
    transactions,
)
from sluicebox.plans import custom
from sluicebox.session import session_settings
from sluicebox.sources.tables import read_table
from tests.support import assert_same_rows, get_executed_plan, make_points_df

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which half of the rows share one key."""
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 1000) AS key", "hash(id) AS value"
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from([None, "a", "a", "a", "b"]), st.integers(-9, 9)),
        max_size=60,
    )
)
def test_running_sums_match_window_function(spark, pairs):
    df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], "id long, key string, value long"
    )
    expected_df = df.selectExpr(
        "*", "sum(value) OVER (PARTITION BY key ORDER BY value DESC, id)"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        actual_df = ordering.running_sums(
            df, [F.desc("value"), "id"], ["key"], total=F.col("value")
        )
        assert_same_rows(actual_df.collect(), expected_df.collect())


def test_row_numbers_span_range_partitions_for_hot_key(spark, lopsided):
    with session_settings(spark, NO_COALESCE_CONF):
        numbered_df = ordering.row_numbers(lopsided, ["id"], "place", ["key"], start=0)
        assert numbered_df.where("key = 0 AND place = id / 2").count() == 30_000
        assert "SinglePartition" not in get_executed_plan(numbered_df)


def test_group_ranks_match_with_and_without_hot_key(lopsided):
    orders = {"up": ["id"], "down": [F.desc("id")]}
    skewed_df, uniform_df = (
        ordering.group_ranks(df, ["key"], orders)
        for df in (lopsided, lopsided.where("key > 0"))
    )
    assert skewed_df.where("key = 0 AND up + down = 30001").count() == 30_000
    assert_same_rows(
        skewed_df.where("key = 1").collect(), uniform_df.where("key = 1").collect()
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_handles_small_and_large_k(lopsided, k):
    top_df = ordering.top_k_per_group(lopsided, ["key"], ["id"], k).where("key = 0")
    assert sorted((row.rank, row.id) for row in top_df.collect()) == [
        (i + 1, 2 * i) for i in range(k)
    ]


def test_top_k_applies_limit_before_shuffle(lopsided):
    plan = get_executed_plan(ordering.top_k_per_group(lopsided, ["key"], ["id"], 3))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_exact_quantiles_match_numpy(spark, lopsided):
    probabilities = [0, 0.123, 0.5, 1]
    with session_settings(spark, NO_COALESCE_CONF):
        for column in ("key", "id"):
            assert np.allclose(
                ordering.exact_quantiles(lopsided, column, probabilities),
                lopsided.toPandas()[column].quantile(probabilities),
            )
    assert ordering.exact_quantiles(lopsided.limit(0), "id", [0.5]) == [None]


def test_with_totals_uses_skew_join_for_hot_key(spark, lopsided):
    with session_settings(spark, LARGE_TABLE_CONF):
        totals_df = joins.with_totals(lopsided, ["key"], n=F.count("*"))
        assert "skew=true" in get_executed_plan(totals_df)
    assert totals_df.where("key = 0 AND n = 30000").count() == 30_000


def test_blocked_join_matches_inner_join(spark):
    left_df = spark.range(90).selectExpr("id AS a", "greatest(id % 9, 6) AS key")
    right_df = spark.range(200).selectExpr(
        "id AS b", "if(id < 99, greatest(id % 8, 6), 9) AS key"
    )
    joined_df = joins.blocked_join(left_df, right_df, "key", block_rows=16)
    assert_same_rows(
        joined_df.collect(),
        left_df.join(right_df, "key").select(joined_df.columns).collect(),
    )


def test_splits_have_exact_sizes_under_any_partitioning(spark):
    df = spark.range(1003)
    split_rows = sampling.random_split(df, "id").collect()
    assert sum(not row.is_test for row in split_rows) == 752
    assert_same_rows(
        sampling.random_split(df.repartition(5), "id").collect(), split_rows
    )
    assert (
        sampling.flag_top_fraction(
            spark.range(25), [F.desc("id")], 0.1, "last", half_up=True
        )
        .where("last")
        .count()
        == 3
    )


def test_resampling_is_uniform(spark):
    counts = (
        sampling.resample_rows(spark.range(10), "id", 20_000)
        .groupBy("id")
        .count()
        .toPandas()["count"]
    )
    assert counts.sum() == 20_000 and counts.between(1850, 2150).all()


def test_standard_scaler_round_trip(spark):
    df = spark.createDataFrame(
        [(1.0, 0.1), (2.0, 0.1), (6.0, 0.1)], "x double, flat double"
    )
    scaler = features.fit_standard_scaler(df, df.columns, sample=True)
    scaled_df = df.withColumns({name: scaler.scaled(name) for name in df.columns})
    assert_same_rows(
        scaled_df.collect(), [((x - 3) / math.sqrt(7), 0.0) for x in (1, 2, 6)]
    )
    assert_same_rows(
        scaled_df.select(*map(scaler.restored, df.columns)).collect(), df.collect()
    )


def test_label_and_one_hot_encoding_follow_first_appearance(spark):
    df = spark.createDataFrame(
        [(1, "z"), (2, None), (3, "a"), (4, "z")], "id long, colour string"
    )
    codes_df = features.label_codes(df, "colour", first_seen="id")
    assert dict(
        codes_df.select("colour", features.one_hot(F.col("code"), 2)).collect()
    ) == {"z": [1, 0], "a": [0, 1]}


def test_tree_aggregation_merges_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MERGE_FAN_IN", 2)
    vectors = np.random.default_rng(0).normal(size=(50, 3))
    with blocks.TrainingRows(
        make_points_df(spark, vectors), min_rows_per_task=1
    ) as rows:
        totals = rows.sum(
            lambda block: {"n": len(block["id"]), "sums": block["vector"].sum(axis=0)}
        )
        offset_sums = rows.sum_each(
            lambda block: list(block["vector"].sum(axis=0)), lambda i, total: i + total
        )
    assert totals["n"] == 50 and np.allclose(totals["sums"], vectors.sum(axis=0))
    assert np.allclose(offset_sums, vectors.sum(axis=0) + [0, 1, 2])


def test_training_state_survives_cache_clear(spark):
    with blocks.TrainingRows(spark.range(100)) as rows:
        rows.rewrite(lambda block: {"id": block["id"] + 1})
        sum_before = rows.sum(lambda block: block["id"].sum())
        spark.catalog.clearCache()
        assert rows.sum(lambda block: block["id"].sum()) == sum_before == 5050


def test_value_and_row_hooks_skip_failures(spark):
    df = spark.createDataFrame([("2",), ("x",), (None,), ("0",)], "text string")
    result_df, failures_df = hooks.map_values(df, "text", int, "n", "int")
    assert dict(result_df.collect()) == {
        "2": 2,
        None: None,
        "0": 0,
    } and failures_df.collect() == [("ValueError", 1)]
    result_df, failures_df = hooks.map_values(
        df.coalesce(1), "text", {"2": 2, "x": "no number", "0": 0}.get, "n", "int"
    )
    assert result_df.count() == 3 and failures_df.collect() == [("ArrowInvalid", 1)]
    result_df, failures_df = hooks.flat_map_rows(
        df, lambda row: ({"i": i} for i in range(int(row["text"]))), "i int"
    )
    assert sorted(result_df.collect()) == [(0,), (1,)] and dict(
        failures_df.collect()
    ) == {"ValueError": 1, "TypeError": 1}


def test_group_hooks_aggregate_and_enforce_max_group_rows(lopsided):
    reduced_df, _ = hooks.group_reduce(
        lopsided, ["key"], "id", lambda a, b: a + b, "total"
    )
    assert (
        joins.with_totals(reduced_df, ["key"], wanted=F.sum("id"))
        .where("total = wanted")
        .count()
        == 60_000
    )

    def count_rows(group):
        return pd.DataFrame({"n": [len(group)]})

    assert hooks.group_apply(
        lopsided.where("key < 2"), ["key"], count_rows, "n long"
    ).rows.orderBy("n").collect() == [(60,), (30_000,)]
    with pytest.raises(ValueError, match="key=0"):
        hooks.group_apply(lopsided, ["key"], count_rows, "n long", max_group_rows=1000)


def test_group_hooks_skip_failing_group_and_count_its_rows(spark):
    df = spark.createDataFrame(
        [("a", 2), ("a", 3), ("b", 0), ("b", 0), ("b", 5), (None, 1)],
        "key string, x long",
    )
    result_df, failures_df = hooks.group_reduce(
        df, ["key"], "x", lambda a, b: a * b * b // b, "product"
    )
    assert_same_rows(result_df.collect(), [("a", 2, 6), ("a", 3, 6), (None, 1, 1)])
    assert failures_df.collect() == [("ZeroDivisionError", 3)]
    result_df, failures_df = hooks.group_apply(
        df, ["key"], lambda group: pd.DataFrame({"y": [6 // min(group.x)]}), "y long"
    )
    assert sorted(result_df.collect()) == [(3,), (6,)] and failures_df.collect() == [
        ("ZeroDivisionError", 3)
    ]


def test_hook_examples_match_pandas(spark, small_dir):
    findings = (
        custom.hook_examples(spark, small_dir)
        .toPandas()
        .set_index(["finding", "subject"])
        .value
    )
    sales = (
        read_table(spark, small_dir, "retail_lines")
        .where(transactions.is_sale())
        .toPandas()
    )
    assert (
        findings["pack_size"].to_dict()
        == sales.groupby("stock_code").quantity.agg(np.gcd.reduce).to_dict()
    )
    assert findings["spellings_of_product"].sum() == sales.description.nunique()
    assert (
        findings["skipped_mail_files"].sum() > 0
        and len(findings["record_week"]) >= sales.country.nunique()
    )

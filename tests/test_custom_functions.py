"""Tests for user-defined aggregators and table functions. All emails and addresses are synthetic."""

import statistics
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sluicebox.operators import hooks
from sluicebox.operators.aggregators import Aggregator, group_transform
from sluicebox.plans import custom
from sluicebox.sources.outputs import OutputFolder
from tests.support import assert_matches_sql, assert_same_rows


def test_stddev_aggregates_hot_key_in_batches(spark):
    def checked_update(state, values):
        assert len(values) <= 10_000
        return state.update(values)

    df = spark.range(90_000, numPartitions=5).selectExpr(
        "if(id % 3 > 0, NULL, id % 2) AS key", "1e9 + id % 77 AS x"
    )
    result_df, failures_df = group_transform(
        df, ["key"], ["x"], replace(custom.MEAN_AND_SD, update=checked_update), "own"
    )
    actual = result_df.groupBy("key", "own.sd").count().collect()
    groups = {
        key: [i % 77 for i in range(90_000) if (None if i % 3 else i % 2) == key]
        for key in (None, 0, 1)
    }
    assert_same_rows(
        actual,
        [
            (key, statistics.stdev(values), len(values))
            for key, values in groups.items()
        ],
    )
    assert failures_df.isEmpty()


def test_multi_column_aggregator_supports_custom_state_and_reports_failures(spark):
    ratio = Aggregator(
        lambda: {"x": 0, "y": 0},
        lambda state, x, y: {
            "x": state["x"] + int(x.sum()),
            "y": state["y"] + int(y.sum()),
        },
        lambda left, right: {name: left[name] + right[name] for name in left},
        lambda state: "no number" if state["x"] < 0 else state["x"] / state["y"],
        "double",
    )
    input_rows = [
        ("a", 1, 1),
        ("a", 2, 3),
        ("a", 9, None),
        ("b", 1, 0),
        ("b", 1, 0),
        ("c", None, 1),
        ("d", -1, 1),
    ]
    df = spark.createDataFrame(input_rows, "key string, x long, y long")
    result_df, failures_df = group_transform(df, ["key"], ["x", "y"], ratio, "ratio")
    assert_same_rows(
        result_df.collect(),
        [(*row, 0.75) for row in input_rows[:3]] + [("c", None, 1, None)],
    )
    assert dict(failures_df.collect()) == {"ZeroDivisionError": 2, "ArrowInvalid": 1}


def test_price_deviations_match_sql(spark, dirty_dir):
    assert_matches_sql(
        custom.price_deviations(spark, dirty_dir),
        custom.PRICE_DEVIATIONS_SQL,
        dirty_dir,
    )


@pytest.mark.parametrize(
    ("keep_empty", "unmatched"), [(False, []), (True, [("none", 0, None)])]
)
def test_table_function_preserves_outer_columns_and_counts_failures(
    spark, keep_empty, unmatched
):
    def generate_shares(n, total):
        return ({"share": total // (3 - i)} for i in range(n))

    df = spark.createDataFrame(
        [("two", 2), ("none", 0), ("late failure", 4), ("null", None)],
        "name string, n int",
    )
    table_function = hooks.make_table_function(generate_shares, "share int", keep_empty)
    result_df, failures_df = hooks.expand_rows(
        df.withColumn("total", F.lit(6)), table_function, "n", "total"
    )
    assert_same_rows(
        result_df.drop("total").collect(), [("two", 2, 2), ("two", 2, 3), *unmatched]
    )
    assert dict(failures_df.collect()) == {"ZeroDivisionError": 1, "TypeError": 1}


def test_sql_table_function_extracts_mail_recipients(spark, make_tables, tmp_path):
    text = "To: A@example.org,\r\n\tBee <b@example.org>\r\nCc: c@example.org\r\n\r\nTo: body@example.org"
    data_dir = make_tables(
        mail_files=[("one", text), ("unreadable", None), ("empty", "")]
    )
    expected = [
        ("one", "To", "a@example.org"),
        ("one", "To", "b@example.org"),
        ("one", "Cc", "c@example.org"),
    ]
    assert_same_rows(
        custom.mail_recipients(spark, data_dir, str(tmp_path)).collect(), expected
    )
    assert OutputFolder(spark, str(tmp_path)).read_report(
        "skipped_files"
    ).collect() == [("AttributeError", 1)]

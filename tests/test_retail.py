import datetime as dt
import json
from pathlib import Path
from urllib.parse import urlparse

import pytest

from sluicebox.plans import customers, retail, retail_sql
from sluicebox.runtime import make_scratch_path
from sluicebox.sources.files import read_csv
from sluicebox.sources.outputs import OutputFolder
from sluicebox.sources.tables import SchemaError
from tests.support import assert_matches_sql, assert_same_rows

JOB_SQL_PAIRS = [
    (retail.clean_export, retail_sql.CLEAN_LINES),
    (retail.column_profile, retail_sql.COLUMN_PROFILE),
    (retail.odd_line_audit, retail_sql.ANOMALOUS_LINES),
    (retail.line_histograms, retail_sql.LINE_HISTOGRAMS),
    (retail.missing_customer_box_stats, retail_sql.MISSING_CUSTOMER_BOX_STATS),
    (retail.line_features, retail_sql.LINE_FEATURES),
    (retail.frequent_itemsets, retail_sql.FREQUENT_ITEMSETS),
    (retail.product_rules, retail_sql.PRODUCT_RULES),
    (retail.product_set_rules, retail_sql.PRODUCT_SET_RULES),
    (customers.feature_table, retail_sql.CUSTOMER_FEATURES),
    (customers.scaled_features, retail_sql.CUSTOMER_SCALED_FEATURES),
]
parametrize_jobs = pytest.mark.parametrize(
    ("job", "sql"), JOB_SQL_PAIRS, ids=[job.__name__ for job, _ in JOB_SQL_PAIRS]
)

# This timestamp does not exist in the session time zone because it falls in the daylight saving gap.
DST_GAP_TIMESTAMP = dt.datetime(2023, 3, 12, 2, 30)

EDGE_CASE_LINES = [
    ("1", "a", ' say "hi",\r\nplease\t', 2, DST_GAP_TIMESTAMP, 1.1, 7, "X"),
    ("1", "a", ' say "hi",\r\nplease\t', 2, DST_GAP_TIMESTAMP, 1.1, 7, "X"),
    ("1", "m", "", 1, DST_GAP_TIMESTAMP, 0.1, 7, None),
    ("1", "M", "manual", 1, DST_GAP_TIMESTAMP, 60_000.0, 7, "NA"),
    (
        "2",
        "b",
        "écru\r\\N",
        1001,
        dt.datetime(2023, 6, 10, 23, 59, 59, 999_999),
        10.0,
        7,
        "",
    ),
    ("2", "c", None, 1, dt.datetime(2023, 6, 11), 3.0, 7, "X"),
    ("3", "b", "#lone", 3, dt.datetime(2023, 6, 9), 2.5, 8, "X"),
    ("4", "b", "\\N", 4, dt.datetime(2023, 1, 1), 2.5, None, "X"),
    ("4", "b", "free", 4, dt.datetime(2023, 1, 1), 0.0, None, "X"),
    ("C5", "b", "back", -4, dt.datetime(2023, 1, 2), 2.5, 2**62 + 1, "X"),
    ("A6", "B", "debt", 1, dt.datetime(2023, 1, 3), -9.0, 2**62, "X"),
]


@parametrize_jobs
def test_job_matches_sql(spark, dirty_dir, job, sql):
    assert_matches_sql(job(spark, dirty_dir), sql, dirty_dir)


@parametrize_jobs
def test_job_matches_sql_on_edge_cases(spark, make_tables, job, sql):
    data_dir = make_tables(retail_lines=EDGE_CASE_LINES)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(
    "job", [retail.product_rules, retail.line_histograms, customers.scaled_features]
)
def test_empty_input_returns_no_rows(spark, make_tables, job):
    assert job(spark, make_tables(retail_lines=[])).collect() == []


def test_rerun_replaces_export(spark, make_tables, tmp_path):
    first_df = retail.clean_export(
        spark, make_tables(retail_lines=EDGE_CASE_LINES), str(tmp_path)
    )
    second_df = retail.clean_export(
        spark, make_tables(retail_lines=EDGE_CASE_LINES[:2]), str(tmp_path)
    )
    output = OutputFolder(spark, str(tmp_path))
    assert (first_df.count(), second_df.count()) == (5, 2)
    assert_same_rows(
        read_csv(spark, output.latest("clean_lines"), second_df.schema).collect(),
        second_df.collect(),
    )
    assert {row.n_rows for row in output.read_report("missing_values").collect()} == {2}


def test_export_preserves_special_characters_in_descriptions(
    spark, make_tables, tmp_path
):
    clean_df = retail.clean_export(
        spark, make_tables(retail_lines=EDGE_CASE_LINES), str(tmp_path)
    )
    written_df = read_csv(
        spark, OutputFolder(spark, str(tmp_path)).latest("clean_lines"), clean_df.schema
    )
    quoted = ("1", "a", 'say "hi",\r\nplease')
    assert sorted(written_df.collect()) == [
        quoted,
        quoted,
        ("1", "m", ""),
        ("2", "b", "écru\r\\N"),
        ("4", "b", "\\N"),
    ]


def test_product_rules_match_expected_and_leave_no_intermediate_tables(
    spark, make_tables
):
    baskets = ["ab", "ab", "abc", "ac", "de"]
    lines = [
        (str(i), "x", item, 1, DST_GAP_TIMESTAMP, 1.0)
        for i, basket in enumerate(baskets)
        for item in basket
    ]
    scratch_dir = Path(urlparse(make_scratch_path(spark, "probe")).path).parent
    paths_before = set(scratch_dir.iterdir())
    assert_same_rows(
        retail.product_rules(spark, make_tables(retail_lines=lines)).collect(),
        [
            (["d"], "e", 1, 0.2, 1.0, 5.0, 1),
            (["e"], "d", 1, 0.2, 1.0, 5.0, 1),
            (["b"], "a", 3, 0.6, 1.0, 1.25, 3),
            (["c"], "a", 2, 0.4, 1.0, 1.25, 3),
            (["b", "c"], "a", 1, 0.2, 1.0, 1.25, 3),
        ],
    )
    assert len(set(scratch_dir.iterdir()) - paths_before) == 1


def test_schema_mismatch_fails_before_writing_output(spark, tmp_path):
    spark.sql("SELECT 1 AS invoice_no").write.parquet(
        str(tmp_path / "retail_lines.parquet")
    )
    with pytest.raises(
        SchemaError,
        match="invoice_no should be string but is int; stock_code .* missing",
    ):
        retail.clean_export(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_rules_are_published_by_descending_lift(spark, small_dir, tmp_path):
    rules_df = retail.product_rules(
        spark, small_dir, str(tmp_path), min_support=0.02, min_confidence=0.7
    )
    schema = rules_df.schema.toDDL().replace("ARRAY<STRING>", "STRING")
    written_rows = [
        row
        for part in sorted(tmp_path.glob("rules/*/*.csv"))
        for row in read_csv(spark, str(part), schema).collect()
    ]
    assert [row.lift_rank for row in written_rows] == sorted(
        row.lift_rank for row in written_rows
    )
    assert_same_rows(
        [(json.loads(row[0]), *row[1:]) for row in written_rows], rules_df.collect()
    )


def test_recency_uses_as_of_date_and_anonymous_sales_are_written_separately(
    spark, make_tables, tmp_path
):
    features_df = customers.feature_table(
        spark,
        make_tables(retail_lines=EDGE_CASE_LINES),
        str(tmp_path),
        as_of="2023-06-20",
    )
    assert {row.customer_id: row.recency_days for row in features_df.collect()} == {
        7: 10,
        8: 11,
    }
    anonymous_df = spark.read.parquet(
        OutputFolder(spark, str(tmp_path)).latest("anonymous_sales")
    )
    assert [row.invoice_no for row in anonymous_df.collect()] == ["4"]


def test_scaling_accepts_published_features_as_input(spark, tiny_dir, tmp_path):
    customers.feature_table(spark, tiny_dir, str(tmp_path))
    assert_matches_sql(
        customers.scaled_features(spark, str(tmp_path)),
        retail_sql.CUSTOMER_SCALED_FEATURES,
        tiny_dir,
    )

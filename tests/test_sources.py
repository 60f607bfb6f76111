import datetime as dt
import json
import os
import zipfile
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException, PythonException

from sluicebox import cli, runtime
from sluicebox.sources import stored
from sluicebox.sources.files import read_json_records
from sluicebox.sources.gml import ingest_graphs
from sluicebox.sources.outputs import OutputFolder
from sluicebox.sources.stored import MergeOnReadTable
from sluicebox.sources.workbooks import read_workbooks

SHEET_SCHEMA = "code string, n int, at timestamp_ntz"


@pytest.fixture
def workbook(tmp_path):
    """Write an XLSX file with edge cases and return a glob that matches it.

    Covers the 1904 date system, shared, rich and inline strings, missing cells and rows, an error cell and cells
    without references.
    """
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    header = "".join(
        f'<c t="inlineStr"><is><t>{name}</t></is></c>' for name in ("code", "n", "at")
    )
    rows = [
        header,
        '<c r="A2"><v>1001.0</v></c><c r="B2"><v>1.2E1</v></c><c r="C2"><v>1.499999</v></c>',
        '<c r="A3" t="s"><v>0</v></c><c r="C3" t="e"><v>#N/A</v></c>',
        "",
        '<c r="A5" t="s"><v>1</v></c><c r="B5"/>',
    ]
    sheets = '<workbookPr date1904="1"/><sheets><sheet name="Data" r:id="a"/></sheets>'
    shared_strings = "<si><r><t> é&amp;</t></r><r><t>_x000D_\n_x005F_x0041_</t></r></si><si><t/></si>"
    sheet_data = "".join(f"<row>{row}</row>" for row in rows)
    parts = {
        "xl/workbook.xml": f'<workbook {xmlns} xmlns:r="relations">{sheets}</workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="/xl/s.xml"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst {xmlns}>{shared_strings}</sst>",
        "xl/s.xml": f"<worksheet {xmlns}><sheetData>{sheet_data}</sheetData></worksheet>",
    }
    with zipfile.ZipFile(tmp_path / "book.xlsx", "w") as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return str(tmp_path / "*.xlsx")


def test_workbook_cells_are_cast_to_schema(spark, workbook):
    assert read_workbooks(spark, workbook, "Data", SHEET_SCHEMA).collect() == [
        ("1001", 12, dt.datetime(1904, 1, 2, 12)),
        (" é&\r\n_x0041_", None, None),
        ("", None, None),
    ]


@pytest.mark.parametrize(
    ("sheet", "schema", "complaint"),
    [("Lines", SHEET_SCHEMA, " has no sheet"), ("Data", "code string", ": header")],
)
def test_invalid_workbook_error_includes_file_name(
    spark, workbook, sheet, schema, complaint
):
    with pytest.raises(PythonException, match=f"book.xlsx{complaint}"):
        read_workbooks(spark, workbook, sheet, schema).collect()


def test_gml_parser_ignores_strings_and_comments(spark, tmp_path):
    (tmp_path / "a.gml").write_text(
        'Creator "node [ id 1 ]"\n# node [ id 2 ]\ngraph[ node[label "id 3 ]" id -9223372036854775808]\n'
        "edge\n[\n target 9223372036854775807\tsource 4 ] edge [ source 4 target 4 ] edge [ source 4 target 4 ] ]"
    )
    output = OutputFolder(spark, str(tmp_path / "out"))
    assert ingest_graphs(str(tmp_path / "*.gml"), output).count() == 4
    assert spark.read.parquet(output.latest("nodes")).collect() == [("a.gml", -(2**63))]
    assert spark.read.parquet(output.latest("edges")).collect() == [
        ("a.gml", 4, 2**63 - 1),
        *[("a.gml", 4, 4)] * 2,
    ]


def test_reads_json_records_from_single_objects_and_arrays(spark, tmp_path):
    (tmp_path / "nested").mkdir()
    (tmp_path / "one.json").write_text(json.dumps({"n": 1}, indent=2))
    (tmp_path / "nested" / "many.json").write_text(
        json.dumps([{"n": 2}, {"n": 3}], indent=2)
    )
    assert sorted(
        row.n
        for row in read_json_records(
            spark, str(tmp_path), "n int", whole_files=True
        ).collect()
    ) == [1, 2, 3]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    output.write_parquet("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        output.write_parquet(
            "numbers",
            spark.range(9).selectExpr("if(id < 8, id, raise_error('broken')) AS id"),
        )
    assert spark.read.parquet(output.latest("numbers")).count() == 3


def test_drop_materialized_ignores_external_tables(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "theirs"))
    materialized_df = runtime.materialize(spark.range(2))
    external_df = spark.read.parquet(str(tmp_path / "theirs"))
    materialized_file = Path(urlparse(materialized_df.inputFiles()[0]).path)
    assert materialized_file.is_relative_to(
        urlparse(runtime.get_checkpoint_dir(spark)).path
    )
    runtime.drop_materialized(materialized_df, external_df)
    assert not materialized_file.exists() and external_df.count() == 2


def test_frees_scratch_drops_intermediate_tables_and_keeps_result(spark):
    input_df = runtime.materialize(spark.range(3))
    scratch_files = []

    def materialize_copy(df):
        scratch_files.extend((copy_df := runtime.materialize(df)).inputFiles())
        return copy_df

    @runtime.frees_scratch
    def union_copies(df):
        left_df, right_df = runtime.map_concurrently(
            spark, runtime.frees_scratch(materialize_copy), [df, df]
        )
        return left_df.union(right_df)

    assert union_copies(input_df).count() == 6 and input_df.count() == 3
    assert scratch_files and not any(
        Path(urlparse(file).path).exists() for file in scratch_files
    )


def test_small_batch_prunes_partitions_by_key(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), "id long, value long", ["id"], n_buckets=4
    )
    table.merge(spark.range(1).selectExpr("id", "0L AS value"))
    (target_bucket,) = tmp_path.glob("bucket=*")
    table.merge(spark.range(100).selectExpr("id", "1L AS value"))
    assert len(list(tmp_path.glob("bucket=*"))) == 4
    # Corrupt the other partitions so that the test fails if they are read.
    for file in set(tmp_path.glob("*/*.parquet")) - set(target_bucket.iterdir()):
        file.write_bytes(b"broken")
    table.merge(spark.range(1).selectExpr("id", "2L AS value"))
    assert table.read(among=spark.range(1)).collect() == [(0, 2)]


def test_compaction_bounds_bytes_read_per_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "WRITES_BEFORE_COMPACTION", 2)
    table = MergeOnReadTable(
        spark, str(tmp_path), "id long, value long", ["id"], n_buckets=2
    )
    sizes = []
    for batch_id in range(7):
        table.merge(
            spark.range(batch_id, 500).selectExpr("id", f"id * {batch_id + 1} AS value")
        )
        sizes.append(
            sum(
                os.path.getsize(urlparse(file).path)
                for file in table.history().inputFiles()
            )
        )
    assert max(sizes[3:]) <= 1.1 * sizes[2]

    table.upsert(spark.range(500).selectExpr("id", "0L AS value"), 99)
    table.compact(pending_version=99)
    assert sorted(table.read().collect()) == [
        (i, i * min(i + 1, 7)) for i in range(500)
    ]


def measure_bytes_read(spark, action) -> int:
    """Return the number of bytes that an action reads, according to Hadoop's file system statistics.

    The statistics exclude vectored reads and include read-ahead, so vectored I/O is disabled and the buffer kept small.
    Every split reads its file's footer, so files are split by size only, as in a large table, and not by core count.
    """

    def get_total_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    conf_overrides = {
        "parquet.hadoop.vectored.io.enabled": False,
        "io.file.buffer.size": 512,
        "fs.file.impl.disable.cache": True,
        "spark.sql.files.minPartitionNum": 1,
    }
    for setting in conf_overrides.items():
        spark.conf.set(*setting)
    try:
        bytes_before = get_total_bytes_read()
        action()
        return get_total_bytes_read() - bytes_before
    finally:
        for name in conf_overrides:
            spark.conf.unset(name)


def test_merge_reads_under_half_a_percent_of_bytes_added_by_unrelated_keys(
    spark, tmp_path
):
    """The batch has two distant key ranges, so it reads the same number of pages in both tables, plus every footer."""
    bytes_read, sizes = [], []
    for n_keys in (400_000, 3_200_000):
        table = MergeOnReadTable(
            spark,
            str(tmp_path / str(n_keys)),
            "id long, value long",
            ["id"],
            n_buckets=2,
        )
        table.upsert(spark.range(n_keys).selectExpr("id", "xxhash64(id) AS value"), 0)
        batch_df = spark.range(24).selectExpr(
            f"5000 + id + id div 12 * {n_keys * 3 // 4} AS id", "0L AS value"
        )
        bytes_read.append(measure_bytes_read(spark, lambda: table.merge(batch_df)))
        sizes.append(
            sum(file.stat().st_size for file in Path(table.path).glob("*/*.parquet"))
        )
        assert sorted(table.read(batch_df.select("id")).collect()) == batch_df.collect()
    assert (
        0 < bytes_read[0] < sizes[0] / 10
        and bytes_read[1] - bytes_read[0] < (sizes[1] - sizes[0]) / 200
    )


@pytest.mark.parametrize("max_listed", [3, 100])
@pytest.mark.parametrize(
    "key", ["id", "string(id)", "timestampadd(HOUR, id, TIMESTAMP_NTZ'2001-04-01')"]
)
def test_lookup_finds_all_keys_above_and_below_max_listed_keys(
    spark, tmp_path, monkeypatch, key, max_listed
):
    monkeypatch.setattr(stored, "MAX_LISTED_KEYS", max_listed)
    df = spark.range(60).selectExpr(f"{key} AS key", "id AS value")
    table = MergeOnReadTable(
        spark, str(tmp_path), f"key {df.dtypes[0][1]}, value long", ["key"], n_buckets=3
    )
    table.upsert(df, 0)
    keys_df = df.selectExpr("if(value % 2 = 0, key, NULL) AS key")
    assert sorted(row.value for row in table.read(keys_df).collect()) == list(
        range(0, 60, 2)
    )
    assert table.read(keys_df.limit(0)).isEmpty()


def test_cli_lists_and_runs_jobs(spark, tiny_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main([])
    assert "retail.product_rules" in capsys.readouterr().out
    cli.main(
        [
            "retail.line_histograms",
            tiny_dir,
            "--output",
            str(tmp_path),
            "--set",
            "n_bins=4",
        ]
    )
    assert (
        spark.read.parquet(OutputFolder(spark, str(tmp_path)).latest("result")).count()
        == 12
    )
    with pytest.raises(SystemExit):
        cli.main(["retail.line_histograms", tiny_dir, "--set", "bins=4"])

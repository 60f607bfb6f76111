"""Parse flat GML graph files with regular expressions, reading one file per row and using no Python UDFs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.runtime import materialize
from sluicebox.sources.outputs import OutputFolder

_STRING_OR_COMMENT_PATTERN = r'"[^"]*"|(?m:^[ \t]*#.*$)'
_BLOCK_PATTERN = r"\b(?:node|edge)\s*\[[^\[\]]*\]"


def read_gml_blocks(spark: SparkSession, path_glob: str) -> DataFrame:
    """Return ``(file_name, kind, node_id, target_id)`` for each node and edge block in the matching files."""
    files = spark.read.text(path_glob, wholetext=True)
    cleaned_text = F.regexp_replace("value", _STRING_OR_COMMENT_PATTERN, " ")
    blocks = files.select(
        "_metadata.file_name",
        F.explode(F.regexp_extract_all(cleaned_text, F.lit(_BLOCK_PATTERN), 0)),
    )
    is_node = F.col("col").startswith("node")
    return blocks.select(
        "file_name",
        F.when(is_node, "node").otherwise("edge").alias("kind"),
        F.when(is_node, _extract_integer("id"))
        .otherwise(_extract_integer("source"))
        .alias("node_id"),
        F.when(~is_node, _extract_integer("target")).alias("target_id"),
    )


def ingest_graphs(path_glob: str, output: OutputFolder) -> DataFrame:
    """Write the matching files to ``nodes`` and ``edges`` Parquet tables, keyed by file name, and return the blocks."""
    blocks = materialize(read_gml_blocks(output.spark, path_glob))
    output.write_parquet(
        "nodes", blocks.filter("kind = 'node'").select("file_name", "node_id")
    )
    output.write_parquet(
        "edges",
        blocks.filter("kind = 'edge'").selectExpr(
            "file_name", "node_id src", "target_id dst"
        ),
    )
    return blocks


def _extract_integer(key: str) -> Column:
    return F.regexp_extract("col", rf"\b{key}\s+([+-]?\d+)", 1).try_cast("long")

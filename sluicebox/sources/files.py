"""Readers for delimited text, JSON records and directories of raw files."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluicebox.operators.ordering import row_numbers
from sluicebox.runtime import resolve_hadoop_path, materialize

# RFC 4180 quoting, preserving surrounding whitespace and full timestamp precision.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Spark reads a quoted empty string as null unless nullValue is set to something else. These two code points
# are Unicode noncharacters reserved for internal use, so they should not occur in real data.
_NULL_SENTINEL = "\ufdd0\ufdd1"


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by this library, preserving line breaks and distinguishing nulls from empty strings."""
    return spark.read.options(
        **CSV_OPTIONS, multiLine=True, nullValue=_NULL_SENTINEL
    ).csv(path, schema)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str,
    sep: str = ",",
    header: bool = True,
    quoted: bool = True,
) -> DataFrame:
    """Read one record per line, applying the schema by position. Malformed fields become null.

    With ``quoted=False``, quotes are treated as literals, so an unbalanced quote cannot consume later fields.
    """
    quote_options = {"quote": '"', "escape": '"'} if quoted else {"quote": ""}
    return spark.read.options(
        sep=sep, header=header, mode="PERMISSIVE", **quote_options
    ).csv(path, schema)


def read_numbered_lines(
    spark: SparkSession, path: str, schema: str, sep: str, header: bool
) -> DataFrame:
    """Read delimited files that have no key, generating a 1-based row number as the schema's first column."""
    key_field, *data_fields = StructType.fromDDL(schema).fields
    records = read_delimited(spark, path, StructType(data_fields).toDDL(), sep, header)
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    numbered = row_numbers(
        materialize(records.withColumn("_place", position)), ["_place"], key_field.name
    )
    return numbered.select(key_field.name, *records.columns)


def read_json_records(
    spark: SparkSession, path: str, schema: StructType | str, whole_files: bool = False
) -> DataFrame:
    """Read JSON Lines or, with ``whole_files``, recursively read files that each contain one object or array."""
    return spark.read.options(
        multiLine=whole_files, recursiveFileLookup=whole_files
    ).json(path, schema)


def scan_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Return ``(file_path, file_bytes)`` for every file with the given extension. Paths are relative to ``folder``."""
    file_system, root = resolve_hadoop_path(spark, folder)
    prefix = file_system.makeQualified(root).toString().rstrip("/") + "/"
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*.{extension}", recursiveFileLookup=True
    )
    return reader.load(folder).select(
        F.substr("path", F.lit(len(prefix) + 1)).alias("file_path"),
        F.col("content").alias("file_bytes"),
    )


def scan_mail_tree(
    spark: SparkSession, root: str, folder_names: Sequence[str]
) -> DataFrame:
    """Return ``(file_path, raw_text)`` for files whose parent directory, at any depth, is in ``folder_names``.

    Paths start with the root directory's name, and ``raw_text`` is null for invalid UTF-8. DataFrame readers treat
    names with a leading underscore as hidden, but mail archives store sent mail in ``_sent_mail``. As a workaround,
    each depth is read with its own glob that names the folders explicitly and matches the files directly.
    """
    file_system, root_path = resolve_hadoop_path(spark, root)
    if not file_system.exists(root_path):
        raise FileNotFoundError(root)
    prefix = (
        file_system.makeQualified(root_path).getParent().toString().rstrip("/") + "/"
    )

    def has_matches(pattern: str) -> bool:
        return (
            len(file_system.globStatus(resolve_hadoop_path(spark, pattern)[1]) or ())
            > 0
        )

    files = spark.createDataFrame([], "file_path string, raw_text string")
    for depth in itertools.count():
        parent_glob = root.rstrip("/") + "/*" * depth
        if not has_matches(f"{parent_glob}/*/*"):
            return files
        if has_matches(pattern := f"{parent_glob}/{{{','.join(folder_names)}}}/*"):
            matched_files = (
                spark.read.format("binaryFile")
                .load(pattern, recursiveFileLookup=True)
                .select(
                    F.substr("path", F.lit(len(prefix) + 1)).alias("file_path"),
                    F.try_validate_utf8(F.col("content").cast("string")),
                )
            )
            # The glob also matches subdirectories, whose files are either read at a later depth or out of scope.
            files = files.union(
                matched_files.filter(F.size(F.split("file_path", "/")) == depth + 3)
            )

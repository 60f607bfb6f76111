"""Read one sheet from each of many XLSX workbooks.

Python tasks only extract cell values as strings. Type casting happens afterwards, in Spark expressions.
"""

import io
import itertools
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StructType,
    TimestampNTZType,
)

from sluicebox.functions.dates import SECONDS_PER_DAY, from_epoch_seconds

# Serial day number of 1970-01-01 in Excel's 1900 and 1904 date systems.
_EPOCH_SERIAL_1900 = 25_569
_EPOCH_SERIAL_1904 = 24_107

_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")
_ROWS_PER_BATCH = 10_000


def read_workbooks(
    spark: SparkSession, pattern: str, sheet: str, schema: str
) -> DataFrame:
    """Read the data rows of the named sheet from all workbooks that match a glob pattern.

    The job fails with the file path if a workbook lacks the sheet or its header does not match the schema.
    Missing cells are null, and timestamps are rounded to the second.
    """
    fields = StructType.fromDDL(schema).fields
    header = [field.name for field in fields]

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                yield from _iter_record_batches(path, content.as_py(), sheet, header)

    files_df = spark.read.format("binaryFile").load(pattern).select("path", "content")
    raw_df = files_df.mapInArrow(
        parse_workbooks, "cells array<string>, epoch_serial long"
    )
    return raw_df.select(
        *(
            _cast_cell(F.col("cells")[i], f.dataType).alias(f.name)
            for i, f in enumerate(fields)
        )
    )


def _cast_cell(cell: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (TimestampNTZType, DateType)):
        epoch_days = cell.cast("double") - F.col("epoch_serial")
        return from_epoch_seconds(F.floor(epoch_days * SECONDS_PER_DAY + 0.5)).cast(
            data_type
        )
    if isinstance(data_type, IntegralType):
        return F.coalesce(
            cell.try_cast(data_type), cell.cast("decimal(38,0)").cast(data_type)
        )
    return cell.cast(data_type)


def _iter_record_batches(
    path: str, content: bytes, sheet: str, header: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    sheet_paths = _get_sheet_paths(archive, workbook)
    if sheet not in sheet_paths:
        raise ValueError(f"{path} has no sheet {sheet!r}, only {list(sheet_paths)}")
    is_1904 = any(
        node.get("date1904") in ("1", "true")
        for node in workbook.iterfind("{*}workbookPr")
    )
    epoch_serial = _EPOCH_SERIAL_1904 if is_1904 else _EPOCH_SERIAL_1900

    rows = _iter_sheet_rows(archive, sheet_paths[sheet])
    header_row = next(rows, {})
    if list(header_row.values()) != list(header):
        raise ValueError(
            f"{path}: header {list(header_row.values())} does not match {list(header)}"
        )
    while chunk := list(itertools.islice(rows, _ROWS_PER_BATCH)):
        cells = pa.array(
            [[row.get(column) for column in header_row] for row in chunk],
            pa.list_(pa.string()),
        )
        yield pa.record_batch(
            {"cells": cells, "epoch_serial": pa.repeat(epoch_serial, len(chunk))}
        )


def _get_sheet_paths(
    archive: zipfile.ZipFile, workbook: ElementTree.Element
) -> dict[str, str]:
    """Map each sheet name to its path in the archive."""
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {
        node.get("Id"): posixpath.join("xl", node.get("Target")).lstrip("/")
        for node in relationships
    }
    return {
        node.get("name"): targets[
            next(value for key, value in node.items() if key.endswith("}id"))
        ]
        for node in workbook.iterfind("{*}sheets/{*}sheet")
    }


def _iter_sheet_rows(
    archive: zipfile.ZipFile, sheet_path: str
) -> Iterator[dict[int, str]]:
    """Yield each non-empty row as a mapping from column number to cell text."""
    shared_strings = []
    if "xl/sharedStrings.xml" in archive.namelist():
        shared_strings = [
            _parse_rich_text(item)
            for item in ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
        ]
    for _, node in ElementTree.iterparse(archive.open(sheet_path)):
        if node.tag.endswith("}row"):
            row, column = {}, 0
            for cell in node:
                column = _parse_column_number(cell.get("r", "")) or column + 1
                if (text := _parse_cell_text(cell, shared_strings)) is not None:
                    row[column] = text
            node.clear()
            if row:
                yield row


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cell_text(
    cell: ElementTree.Element, shared_strings: Sequence[str]
) -> str | None:
    cell_type = cell.get("t", "n")
    for child in cell:
        if child.tag.endswith("}is"):
            return _parse_rich_text(child)
        if child.tag.endswith("}v") and child.text is not None and cell_type != "e":
            if cell_type == "s":
                return shared_strings[int(child.text)]
            return child.text.removesuffix(".0") if cell_type == "n" else child.text
    return None


def _parse_rich_text(element: ElementTree.Element) -> str:
    runs = itertools.chain(element.iterfind("{*}t"), element.iterfind("{*}r/{*}t"))
    return _ESCAPED_CHARACTER.sub(
        lambda match: chr(int(match[1], 16)), "".join(run.text or "" for run in runs)
    )

"""Readers and writers: Parquet tables, delimited and JSON files, workbooks, graphs, media and databases."""

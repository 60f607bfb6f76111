"""Schemas and readers for the corpus tables, and helpers for joining operator results back to their rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.runtime import materialize, repartition_if_small
from sluicebox.sources.tables import require_columns

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

BROADCAST_KEYS = 500_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet``, validating its schema before any rows are scanned."""
    return require_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), SCHEMAS[name], name
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if needed to use all cores."""
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def doc_id_bucket(modulus: int) -> Column:
    """Return the CRC-32 of the ``doc_id`` string modulo ``modulus``, which other tools can reproduce. Null ids map to -1."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus, F.lit(-1))


def row_key(docs: DataFrame, *extra_cols: str) -> Column:
    """Build a compact, non-null join key that distinguishes rows by id, text and any ``extra_cols``.

    Operators only propagate ``doc_id``, so callers can substitute this key for it and join the results back.
    """
    extra_hash_inputs = [
        expr for name in extra_cols for expr in (docs[name].isNull(), docs[name])
    ]
    return F.struct(
        docs["doc_id"], F.xxhash64(docs["text"], *extra_hash_inputs).alias("digest")
    )


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table for a join, broadcasting it if it is small to avoid shuffling the texts."""
    table = materialize(df)
    return F.broadcast(table) if table.count() <= BROADCAST_KEYS else table


def exclude_keys(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``key`` against the single-column ``excluded_keys``, keeping all columns of ``docs``."""
    keys = prepare_lookup(excluded_keys.toDF("key").distinct())
    return docs.join(keys, key == keys["key"], "left_anti")

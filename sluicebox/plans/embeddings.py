"""Jobs that build a nearest-neighbour index over embeddings and search it with query vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.arrays import valid_vector_or_null
from sluicebox.operators.neighbours.index import build_index
from sluicebox.operators.sampling import flag_top_fraction
from sluicebox.runtime import DEFAULT_SEED, frees_scratch, materialize
from sluicebox.sources.models import load_model, save_model
from sluicebox.sources.outputs import OutputFolder
from sluicebox.sources.tables import read_table

EMBEDDING_LENGTH = 64
INDEX_NAME = "embedding_index"

NEAREST_INDEXED_SQL = f"""
WITH sound AS (
    SELECT vec_id, embedding::DOUBLE[] AS v,
           row_number() OVER (ORDER BY vec_id DESC) <= count(*) OVER () // 10 AS is_probe
    FROM embeddings
    WHERE len(embedding) = {EMBEDDING_LENGTH} AND len([x FOR x IN embedding IF isfinite(x)]) = {EMBEDDING_LENGTH}
), measured AS (
    SELECT a.vec_id AS probe_id, b.vec_id AS neighbour_id, list_distance(a.v, b.v) AS distance
    FROM sound a, sound b WHERE a.is_probe AND NOT b.is_probe
)
SELECT probe_id, row_number() OVER (PARTITION BY probe_id ORDER BY distance, neighbour_id) AS neighbour_rank,
       neighbour_id, distance
FROM measured QUALIFY neighbour_rank <= 5"""


@frees_scratch
def index_and_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    recall: float = 0.93,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Save an index of the first 90% of embeddings by ID, and find the k nearest neighbours of the remaining 10% in it.

    A ``recall`` of 1 makes the search exact.
    """
    output = OutputFolder(spark, output_dir)
    vectors = materialize(
        flag_top_fraction(
            _read_vectors(spark, data_dir), [F.desc("id")], 0.1, "is_probe"
        )
    )
    save_model(
        output,
        INDEX_NAME,
        build_index(vectors.filter("NOT is_probe"), EMBEDDING_LENGTH, seed=seed),
    )
    return _search_index(output, vectors.filter("is_probe"), k, recall, seed)


def search_stored_index(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    k: int = 5,
    recall: float = 0.93,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find the k nearest neighbours of each embedding in ``data_dir`` in an index saved by :func:`index_and_search`."""
    return _search_index(
        OutputFolder(spark, store_dir), _read_vectors(spark, data_dir), k, recall, seed
    )


def _search_index(
    store: OutputFolder, queries: DataFrame, k: int, recall: float, seed: int
) -> DataFrame:
    return (
        load_model(store, INDEX_NAME)
        .search(queries, k, recall, seed=seed)
        .withColumnRenamed("id", "probe_id")
    )


def _read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    vector = valid_vector_or_null(F.col("embedding"), EMBEDDING_LENGTH).alias("vector")
    return (
        read_table(spark, data_dir, "embeddings")
        .select(F.col("vec_id").alias("id"), vector)
        .dropna()
    )

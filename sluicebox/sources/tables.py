"""Schemas and readers for the job input tables, each stored as ``NAME.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluicebox.runtime import resolve_hadoop_path

# Categorical feature columns of a fungus specimen, in schema order.
FUNGUS_TRAITS = (
    "cap_shape",
    "cap_surface",
    "cap_color",
    "bruises",
    "odor",
    "gill_attachment",
    "gill_spacing",
    "gill_size",
    "gill_color",
    "stalk_shape",
    "stalk_root",
    "stalk_surface_above_ring",
    "stalk_surface_below_ring",
    "stalk_color_above_ring",
    "stalk_color_below_ring",
    "veil_type",
    "veil_color",
    "ring_number",
    "ring_type",
    "spore_print_color",
    "population",
    "habitat",
)

# The nine score columns of a tissue sample, in schema order.
BIOPSY_SCORES = (
    "clump_thickness",
    "cell_size_uniformity",
    "cell_shape_uniformity",
    "marginal_adhesion",
    "epithelial_cell_size",
    "bare_nuclei",
    "bland_chromatin",
    "normal_nucleoli",
    "mitoses",
)

SCHEMAS = {
    "retail_lines": (
        "invoice_no string, stock_code string, description string, quantity int, "
        "invoice_date timestamp_ntz, unit_price double, customer_id bigint, country string"
    ),
    "fungus_cases": (
        "specimen_id bigint, poisonous_or_edible string, "
        + ", ".join(f"{trait} string" for trait in FUNGUS_TRAITS)
    ),
    "biopsy_cases": (
        "case_id bigint, group_no int, sample_id bigint, diagnosis string, "
        + ", ".join(f"{score} int" for score in BIOPSY_SCORES)
    ),
    "mail_files": "file_path string, raw_text string",
    "forum_comments": (
        "comment_id bigint, created_utc bigint, channel string, author string, score int, body string"
    ),
    "lexicon": (
        "term string, is_stop boolean, word_class string, entity_type string, valence double, "
        "word_vector array<float>"
    ),
    "listens": "user_id bigint, artist_id bigint, weight int",
    "friendships": "user_id bigint, friend_id bigint",
    "artists": "artist_id bigint, artist_name string",
    "message_log": "sent_at timestamp_ntz, from_id bigint, to_id bigint, from_name string, to_name string",
    "media_files": (
        "file_path string, file_bytes binary, class_label int, "
        "audio_tags struct<artist: string, song: string, album: string, release_year: string>, "
        "text_cells array<struct<y: int, x: int, score: double, d0: double, d1: double, d2: double, "
        "d3: double, angle: double>>, "
        "faces array<struct<x1: int, y1: int, x2: int, y2: int, embedding: array<float>>>"
    ),
    "agent_steps": (
        "run_id bigint, episode_no int, step_no int, obs array<double>, action_no int, reward double, "
        "next_obs array<double>, done boolean"
    ),
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_columns(df: DataFrame, schema: str, name: str = "input") -> DataFrame:
    """Select the columns of a DDL schema, raising a single error that lists every missing or mistyped column."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    errors = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
    ]
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    return df.select(*expected_types)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, validating its schema before any rows are scanned."""
    return require_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), SCHEMAS[name], name
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table exists in ``data_dir``."""
    file_system, path = resolve_hadoop_path(spark, f"{data_dir}/{name}.parquet")
    return file_system.exists(path)

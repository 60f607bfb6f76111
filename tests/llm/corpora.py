"""Small test corpora and helpers. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "aa": "ka lo mi nu pe ra si tu va ze do fi ga hu ja ko le mo ni po".split(),
    "bb": "sch ung ber ich ach ein ver öst gen tz äu pf ür ek wih orb yx umb elb ach".split(),
}

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key count kept row language component n_tokens words features fold segment".split()
)


def generate_text(seed: int, n_words: int = 150, lang: str = "aa") -> str:
    """Generate sentences of synthetic words, about a third of which are short and frequent."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    lengths = rng.choices([1, 2, 3], k=n_words)
    words = [
        "".join(rng.choices(syllables if n > 1 else syllables[:6], k=n))
        for n in lengths
    ]
    return "\n".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    )


EDGE_CASE_DOCUMENTS = [
    (1001, None, "aa", "web"),
    (1002, "", "aa", "web"),
    (1003, " \t\r\n\v\f ", None, None),
    (1004, "Two words", "aa", None),
    (
        1005,
        "É x\x1cy \U0001f600 é <|endoftext|> </s> a\0b ▁z 12.5% İ\nsame\n\nsame\n \n ",
        None,
        "web",
    ),
    (1006, generate_text(6, 60_000), "aa", "web"),
    (1007, "x" * 20_000, "aa", "web"),
    (1008, generate_text(8), "aa", "web"),
    (1008, generate_text(8), "aa", "web"),
    (1008, generate_text(9), None, None),
    (None, generate_text(10), "aa", "web"),
    (None, generate_text(8), "aa", "web"),
]


def make_test_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with at most two partitions and extra columns that expose name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_cols = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(arrow_table).coalesce(2).withColumns(extra_cols)


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return make_test_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words_of((text or "").encode().lower().decode())


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row, optionally restricted to ``columns``."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))

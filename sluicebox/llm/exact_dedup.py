"""Skew-tolerant exact deduplication using only built-in DataFrame functions.

A text with a unique digest has no duplicates and is never shuffled. All other texts are aggregated in three stages:

1. each task deduplicates the rows it reads;
2. the partial results are merged by digest and salt, which spreads a heavily duplicated text across many tasks;
3. the per-salt results, at most ``n_salts`` per text, are merged.

Every stage includes the full text in its grouping key. The digest is only used to distribute rows, so hash collisions
never merge different texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.llm.corpus import prepare_lookup
from sluicebox.operators.ordering import top_k_per_group
from sluicebox.runtime import frees_scratch, materialize

Transform = Callable[[Column], Column]

N_SALTS = 64

DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of a binary column as lowercase hex."""
    return F.sha2(content, 256)


@frees_scratch
def duplicate_groups(
    docs: DataFrame,
    normalise: Transform | None = None,
    digest: Transform = sha256,
    n_salts: int = N_SALTS,
) -> DataFrame:
    """Group identical texts and return each row's ``keep_id``, ``group_size``, ``kept`` flag and ``digest``.

    Texts are compared byte for byte, after applying ``normalise`` if given; null is treated as an empty string. Exactly
    one row per group is kept: the one with the largest id, with ties broken arbitrarily. Null ids sort lowest. Texts
    of any length are compared in full, extra columns are ignored, and empty input yields an empty result.
    """
    keyed = _with_salted_key(docs, normalise, digest, n_salts)
    row_keys = materialize(
        keyed.drop("content").withColumn("row", F.monotonically_increasing_id())
    )
    duplicate_keys = _duplicate_salted_keys(row_keys)
    candidates = keyed.join(
        prepare_lookup(duplicate_keys.select("route")), "route", "left_semi"
    )
    groups = materialize(_aggregate_duplicates(candidates, n_salts))

    groups_by_key = materialize(
        duplicate_keys.join(groups.filter("variant = 1").drop("content"), "digest")
    )
    assigned = row_keys.join(groups_by_key, ["digest", "route"], "left").filter(
        "is_ambiguous IS NOT TRUE"
    )
    if not (collisions := groups.filter("is_ambiguous")).isEmpty():
        by_content = candidates.join(collisions, ["digest", "content"]).drop("content")
        assigned = assigned.unionByName(
            materialize(
                by_content.withColumn("row", -1 - F.monotonically_increasing_id())
            )
        )

    max_id_rows = assigned.filter(
        "group_size IS NOT NULL AND doc_id <=> keep_id"
    ).groupBy("digest", "variant")
    kept_rows = max_id_rows.agg(F.min("row").alias("row")).select(
        "row", F.lit(True).alias("is_keeper")
    )
    return assigned.join(kept_rows, "row", "left").selectExpr(
        "doc_id",
        "if(group_size IS NULL, doc_id, keep_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(is_keeper, group_size IS NULL) AS kept",
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Transform | None = None,
    digest: Transform = sha256,
    n_salts: int = N_SALTS,
) -> DataFrame:
    """Keep the row with the largest id in each :func:`duplicate_groups` group, with all columns unchanged."""
    keyed = _with_salted_key(
        docs, normalise, digest, n_salts, F.struct(docs["*"]).alias("record")
    )
    duplicate_keys = prepare_lookup(_duplicate_salted_keys(keyed).select("route"))
    deduped = keyed.join(duplicate_keys, "route", "left_semi").withColumn(
        "salt", F.spark_partition_id() % n_salts
    )
    for group_cols in (["digest", "salt", "content"], ["digest", "content"]):
        deduped = top_k_per_group(deduped, group_cols, [F.desc("doc_id")], 1)
    return (
        keyed.join(duplicate_keys, "route", "left_anti")
        .select("record.*")
        .union(deduped.select("record.*"))
    )


def _with_salted_key(
    docs: DataFrame,
    normalise: Transform | None,
    digest: Transform,
    n_salts: int,
    *extra_cols: Column,
) -> DataFrame:
    """Compute each row's ``content``, ``digest`` and ``route``, a join key made by salting the digest with the id."""
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(
        "doc_id",
        (normalise(text) if normalise else text).cast("binary").alias("content"),
        *extra_cols,
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(n_salts))
    return rows.withColumn("digest", digest(F.col("content"))).withColumn(
        "route", F.xxhash64("digest", salt)
    )


def _duplicate_salted_keys(keyed: DataFrame) -> DataFrame:
    """Return the distinct ``(digest, route)`` pairs of digests that occur in more than one row."""
    key_counts = keyed.groupBy("digest", "route").count()
    totals = key_counts.withColumn(
        "total", F.sum("count").over(Window.partitionBy("digest"))
    )
    return materialize(totals.filter("total > 1").select("digest", "route"))


def _aggregate_duplicates(candidates: DataFrame, n_salts: int) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for each distinct text, retaining the text only on a digest collision.

    Spark runs the first aggregation map-side and again after the shuffle, which covers the first two stages.
    All rows in a task share a salt, so each task shuffles each text only once.
    """
    salted = candidates.withColumn("salt", F.spark_partition_id() % n_salts).groupBy(
        "digest", "salt", "content"
    )
    partials = salted.agg(
        F.max("doc_id").alias("best"), F.count("*").alias("n")
    ).repartition("digest")
    groups = partials.groupBy("digest", "content").agg(
        F.max("best").alias("keep_id"), F.sum("n").alias("group_size")
    )
    digest_window = Window.partitionBy("digest")
    flagged = groups.withColumns(
        {
            "variant": F.rank().over(digest_window.orderBy("content")),
            "is_ambiguous": F.count("*").over(digest_window) > 1,
        }
    )
    return flagged.withColumn(
        "content", F.when(F.col("is_ambiguous"), F.col("content"))
    )

"""Group rare spellings under frequent words at edit distance 1.

Every prefix of a word is a node in a forward trie, and every suffix is a node in a trie of the reversed words. Each
word is indexed by the (prefix, suffix) node pair around every letter that could be deleted and every gap where one
could be inserted. Two words share a pair if and only if one edit at that position turns one into the other. Neighbors
are therefore found from integer keys alone, without comparing strings or enumerating word pairs.
"""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.llm.tries import trie_paths
from sluicebox.operators.ordering import running_sums
from sluicebox.runtime import materialize_next_state, frees_scratch, materialize

# Matches runs of ASCII letters and characters in the upper quarter of Latin-1.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"


def word_occurrences(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return ``(doc_id, word)`` for each regex match, with A to Z lowercased. Null and empty texts yield no rows."""
    matches = docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("run"),
    )
    translated = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    lowercased = F.when(
        F.octet_length("run") == F.length("run"), F.lower("run")
    ).otherwise(translated)
    return matches.select("doc_id", lowercased.alias("word"))


@frees_scratch
def spelling_groups(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each word that meets ``min_length`` and ``min_count``.

    Words are neighbors if they differ by one inserted, deleted or substituted code point. A word's ``form`` is its most
    frequent neighbor (ties broken by code-point order) if that is at least ``ratio`` times as frequent, and null
    otherwise. ``root`` is the end of the chain of forms. Duplicate rows are all counted, null words and extra columns
    are ignored, and empty input returns an empty result. Cost is linear in word length, even for very long words.
    """
    if ratio <= 1:
        raise ValueError(
            "the ratio must be above 1, or two words could be each other's form"
        )
    counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    n_prefixes = F.length("word") + 1
    with_offsets = running_sums(
        materialize(counts.filter(F.col("n") >= min_count)), ["word"], upto=n_prefixes
    )
    words = materialize(
        with_offsets.select((F.col("upto") - n_prefixes).alias("id"), "word", "n")
    )

    neighbors = materialize(find_edit_neighbors(build_node_pairs(words)))
    forms = neighbors.filter(F.col("best_n") >= ratio * F.col("n")).selectExpr(
        "id", "best_id AS form_id", "best_n AS form_n"
    )
    resolved = (
        words.join(neighbors.select("id", "n_near"), "id", "left")
        .join(
            _join_word_by_id(
                _join_word_by_id(_with_roots(forms), words, "form"), words, "root"
            ),
            "id",
            "left",
        )
        .withColumns(
            {"root": F.coalesce("root", "word"), "n_near": F.zeroifnull("n_near")}
        )
    )
    return resolved.select("word", "form", "root", "n", "n_near", "form_n")


def build_node_pairs(words: DataFrame) -> DataFrame:
    """Build the index: one ``(prefix, suffix, id, n)`` row per gap in a word and per deleted letter (``is_skipped``).

    Deleting any letter in a run of identical letters gives the same word, so ``opens_run`` flags only the first.
    """
    forward = trie_paths(words, F.col("word"), "forward")
    backward = trie_paths(words, F.reverse("word"), "backward")
    paths = (
        words.join(forward, "id")
        .join(backward, "id")
        .withColumn("letters", F.split("word", ""))
    )
    positions = paths.selectExpr(
        "*",
        "size(forward) - 1 AS size",
        "explode(sequence(0, 2 * size(forward) - 2)) AS place",
    )
    return positions.selectExpr(
        "*", "int(place div 2) AS cut", "place % 2 AS width"
    ).selectExpr(
        "forward[cut] AS prefix",
        "backward[size - cut - width] AS suffix",
        "id",
        "n",
        "width = 1 AS is_skipped",
        "width = 1 AND NOT get(letters, cut) <=> get(letters, cut - 1) AS opens_run",
    )


def find_edit_neighbors(pairs: DataFrame) -> DataFrame:
    """Return ``n_near``, ``best_id`` and ``best_n`` for each word that shares a node pair with another word.

    There are no hot keys: a pair is shared by at most one word per letter of the alphabet, plus one with no letter at
    that position.
    """
    full_frame = Window.unboundedPreceding, Window.unboundedFollowing
    pair_window = (
        Window.partitionBy("prefix", "suffix")
        .orderBy(F.desc("n"), "id")
        .rowsBetween(*full_frame)
    )
    rank_key = F.struct((-F.col("n")).alias("rarity"), "id")
    shared_pairs = pairs.withColumns(
        {
            "n_sharers": F.count("*").over(pair_window),
            "n_skipped": F.count_if("is_skipped").over(pair_window),
            "n_longer": F.count_if("opens_run").over(pair_window),
            "first": F.nth_value(rank_key, 1).over(pair_window),
            "second": F.nth_value(rank_key, 2).over(pair_window),
        }
    ).filter("n_sharers > 1")
    word_stats = shared_pairs.groupBy("id", "n").agg(
        F.expr(
            "sum(if(is_skipped, if(opens_run, n_sharers, n_skipped) - 1, n_longer)) AS n_near"
        ),
        F.expr("min(if(first.id = id, second, first)) AS best"),
    )
    return word_stats.selectExpr(
        "id", "n", "n_near", "best.id AS best_id", "-best.rarity AS best_n"
    )


def _with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root_id`` by pointer doubling. Counts grow geometrically along a chain, so few iterations are needed."""
    state = forms.withColumn("root_id", F.col("form_id"))
    while True:
        joined = state.join(
            state.selectExpr("id AS root_id", "root_id AS beyond"), "root_id", "left"
        )
        update_exprs = (
            "coalesce(beyond, root_id) AS root_id",
            "beyond IS NOT NULL AS has_moved",
        )
        state = materialize_next_state(
            state, joined.selectExpr(*forms.columns, *update_exprs)
        )
        if state.filter("has_moved").isEmpty():
            return state.drop("has_moved")


def _join_word_by_id(df: DataFrame, words: DataFrame, col_name: str) -> DataFrame:
    return df.join(
        words.selectExpr(f"id AS {col_name}_id", f"word AS {col_name}"),
        f"{col_name}_id",
    )

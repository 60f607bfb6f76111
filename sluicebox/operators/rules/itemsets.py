"""Frequent itemsets and association rules, built on MLlib's parallel FP-growth."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.numeric import ratio_at_least
from sluicebox.operators.joins import join_aggregate, with_totals
from sluicebox.operators.ordering import row_numbers
from sluicebox.runtime import (
    materialize_next_state,
    frees_scratch,
    materialize,
    shuffle_width,
)


@dataclass(frozen=True)
class Itemsets:
    """Frequent itemsets as ``(itemset, n_baskets)`` rows, each itemset sorted, plus the total basket count."""

    table: DataFrame
    n_baskets: int

    def share(self, count_col: str) -> Column:
        """Return a basket count column as a fraction of all baskets (its support)."""
        return F.col(count_col) / max(self.n_baskets, 1)


def mine_itemsets(
    memberships: DataFrame, min_support: float, n_baskets: int | None = None
) -> Itemsets:
    """Find all itemsets, of any size, whose support is at least ``min_support``.

    ``memberships`` must contain distinct ``(basket, item)`` rows. Pass ``n_baskets``, if known, to skip a count.
    Infrequent items are dropped before grouping by basket, which bounds basket size by the mean size divided by the
    minimum support. FP-growth keeps a tree of all distinct baskets in memory, so each basket is first pruned to the
    items that form a frequent pair within it. No other item can contribute to a larger frequent itemset.
    """
    if not 0 < min_support <= 1:
        raise ValueError(f"min_support must lie in (0, 1], not {min_support}")
    n_baskets = (
        memberships.select("basket").distinct().count()
        if n_baskets is None
        else n_baskets
    )
    if not n_baskets:
        return Itemsets(
            memberships.groupBy(F.array("item")).count().toDF("itemset", "n_baskets"), 0
        )
    min_count = math.ceil(Fraction(str(min_support)) * n_baskets)

    frequent_items = materialize(
        memberships.groupBy("item").count().filter(F.col("count") >= min_count)
    )
    itemsets = frequent_items.selectExpr(
        "array(item) AS itemset", "count AS n_baskets"
    ).filter("itemset[0] IS NOT NULL")
    baskets = paired_items(
        memberships.join(frequent_items, "item", "left_semi"), min_count
    )
    if n_remaining := baskets.count():
        # Subtract 0.5 so that floating-point error cannot push FP-growth's threshold above min_count.
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / n_remaining,
            numPartitions=shuffle_width(memberships),
        )
        mined = fp_growth.fit(baskets).freqItemsets.filter(
            (F.col("freq") >= min_count) & (F.size("items") > 1)
        )
        itemsets = itemsets.union(mined.selectExpr("sort_array(items)", "freq"))
    return Itemsets(materialize_next_state(baskets, itemsets), n_baskets)


@frees_scratch
def paired_items(memberships: DataFrame, min_count: int) -> DataFrame:
    """Prune each basket to the ``items`` that form a frequent pair (in at least ``min_count`` baskets) within it."""
    baskets = materialize(
        memberships.groupBy("basket").agg(
            F.sort_array(F.collect_list("item")).alias("items")
        )
    )
    exploded = baskets.selectExpr("*", "posexplode(items) AS (place, one)")
    pairs = exploded.selectExpr(
        "basket", "one", "explode(slice(items, place + 2, size(items))) AS other"
    )
    frequent_pairs = materialize(
        pairs.groupBy("one", "other").count().filter(F.col("count") >= min_count)
    )
    retained = pairs.join(frequent_pairs, ["one", "other"], "left_semi").selectExpr(
        "basket", "explode(array(one, other)) item"
    )
    return (
        retained.distinct()
        .groupBy("basket")
        .agg(F.collect_list("item").alias("items"))
        .select("items")
    )


def association_rules(
    itemsets: Itemsets, min_confidence: float, single_consequent: bool = True
) -> DataFrame:
    """Generate the rules that meet ``min_confidence``, with support, confidence, lift, leverage and conviction."""
    counts = itemsets.table
    consequents = (
        F.transform("itemset", lambda item: F.array(item))
        if single_consequent
        else _subsets("itemset")
    )
    rules = (
        counts.withColumn("consequent", F.explode(consequents))
        .select(
            F.array_except("itemset", "consequent").alias("antecedent"),
            "consequent",
            "n_baskets",
        )
        .join(counts.toDF("antecedent", "n_antecedent"), "antecedent")
        .filter(
            ratio_at_least(F.col("n_baskets"), F.col("n_antecedent"), min_confidence)
        )
        .join(counts.toDF("consequent", "n_consequent"), "consequent")
    )
    support = itemsets.share("n_baskets")
    consequent_support = itemsets.share("n_consequent")
    confidence = F.col("n_baskets") / F.col("n_antecedent")
    return rules.select(
        "antecedent",
        "consequent",
        "n_baskets",
        support.alias("support"),
        confidence.alias("confidence"),
        (confidence / consequent_support).alias("lift"),
        (support - itemsets.share("n_antecedent") * consequent_support).alias(
            "leverage"
        ),
        F.try_divide(1 - consequent_support, 1 - confidence).alias("conviction"),
    )


def rank_by_lift(rules: DataFrame) -> DataFrame:
    """Add ``lift_rank``, the rank by descending lift rounded to nine decimals. Ties share the lowest rank."""
    numbered = row_numbers(
        rules.withColumn("_level", F.round("lift", 9)), [F.desc("_level")], "_place"
    )
    return with_totals(numbered, ["_level"], lift_rank=F.min("_place")).drop(
        "_level", "_place"
    )


def _subsets(array_col: str) -> Column:
    """Return the power set of an array column, preserving element order within each subset."""
    return F.aggregate(
        array_col,
        F.array(F.slice(array_col, 1, 0)),
        lambda acc, item: F.concat(
            acc, F.transform(acc, lambda subset: F.array_append(subset, item))
        ),
    )

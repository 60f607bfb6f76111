"""Retail jobs on raw invoice lines: profiling, cleaning and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.dates import calendar_fields
from sluicebox.functions.numeric import round_to_cents
from sluicebox.operators import profiling, transactions
from sluicebox.operators.rules.itemsets import (
    association_rules,
    mine_itemsets,
    rank_by_lift,
)
from sluicebox.plans import check_data
from sluicebox.runtime import frees_scratch, map_concurrently, materialize
from sluicebox.sources.outputs import OutputFolder
from sluicebox.sources.tables import read_table


def column_profile(
    spark: SparkSession, data_dir: str, table: str = "retail_lines"
) -> DataFrame:
    """Compute the missing count, distinct count and value range of every column in a raw table."""
    return profiling.column_profile(read_table(spark, data_dir, table))


def odd_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalous raw lines to review before cleaning, with the reasons each was flagged."""
    return transactions.find_anomalous_lines(
        read_table(spark, data_dir, "retail_lines")
    )


def line_histograms(spark: SparkSession, data_dir: str, n_bins: int = 50) -> DataFrame:
    """Compute histograms of unit price, quantity and amount over all raw lines."""
    lines = read_table(spark, data_dir, "retail_lines").withColumn(
        "amount", transactions.line_amount()
    )
    bin_counts = profiling.histograms(
        lines, ["unit_price", "quantity", "amount"], n_bins
    )
    return bin_counts.withColumnRenamed("n", "n_lines")


def missing_customer_box_stats(
    spark: SparkSession,
    data_dir: str,
    max_quantity: int = 50,
    max_total: float = 1000.0,
) -> DataFrame:
    """Compute box plot statistics for sales with and without a customer ID, excluding large purchases."""
    lines = read_table(spark, data_dir, "retail_lines")
    is_anonymous = F.when(transactions.is_sale(), F.isnull("customer_id"))
    quantity_counts = (
        lines.filter(F.col("quantity") < max_quantity)
        .groupBy("quantity", is_anonymous)
        .count()
        .dropna()
    )
    invoices = lines.groupBy("invoice_no").agg(
        round_to_cents(F.sum(transactions.line_amount())).alias("total"),
        F.create_map(
            F.lit(True),
            F.count_if(is_anonymous),
            F.lit(False),
            F.count_if(~is_anonymous),
        ).alias("sales"),
    )
    invoice_totals = invoices.filter(F.col("total") < max_total).select(
        F.lit("invoice_total"), "total", F.explode("sales")
    )
    value_counts = invoice_totals.union(
        quantity_counts.select(F.lit("quantity"), "*")
    ).toDF("measure", "value", "missing_customer", "n")
    return profiling.box_stats(
        value_counts.filter("n > 0"),
        "value",
        ["measure", "missing_customer"],
        count="n",
    )


def line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every raw line with its amount, calendar fields and invoice totals."""
    lines = transactions.with_invoice_totals(
        read_table(spark, data_dir, "retail_lines")
    )
    return lines.select(
        "invoice_no",
        "stock_code",
        "customer_id",
        "quantity",
        "unit_price",
        transactions.line_amount().alias("amount"),
        "invoice_items",
        "invoice_quantity",
        "invoice_total",
        *(
            field.alias(name)
            for name, field in calendar_fields(F.col("invoice_date"), "sale").items()
        ),
    )


def clean_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the lines that are valid for basket analysis to the CSV dataset ``clean_lines``."""
    lines = read_table(spark, data_dir, "retail_lines")
    output = OutputFolder(spark, output_dir)
    output.report(missing_values=profiling.missing_by_column(lines))
    return output.export_csv("clean_lines", transactions.get_basket_lines(lines))


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.03
) -> DataFrame:
    """Mine all product itemsets with support of at least ``min_support``."""
    itemsets = mine_itemsets(
        _deduplicate_basket_items(_read_basket_items(spark, data_dir)), min_support
    )
    return itemsets.table.select(
        "itemset",
        F.size("itemset").alias("n_items"),
        "n_baskets",
        itemsets.share("n_baskets").alias("support"),
    )


@frees_scratch
def product_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = 0.01,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Mine single-consequent association rules and write them to the CSV dataset ``rules`` by descending lift."""
    basket_items = _read_basket_items(spark, data_dir)
    distinct_items, expected = map_concurrently(
        spark,
        lambda func: func(basket_items),
        [_deduplicate_basket_items, _compute_basket_counts],
    )
    n_baskets, _, n_null_items = actual = _compute_basket_counts(distinct_items)
    check_data(
        actual == expected,
        f"expected {expected[:2]} baskets and items, but built {actual[:2]}",
    )
    check_data(not n_null_items, f"{n_null_items} baskets are empty")
    mined_rules = association_rules(
        mine_itemsets(distinct_items, min_support, n_baskets), min_confidence
    )
    flattened_rules = mined_rules.withColumn("consequent", F.col("consequent")[0]).drop(
        "leverage", "conviction"
    )
    rules = materialize(rank_by_lift(flattened_rules))
    sorted_rules = rules.orderBy("lift_rank", "antecedent", "consequent")
    OutputFolder(spark, output_dir).write_csv(
        "rules", sorted_rules.withColumn("antecedent", F.to_json("antecedent"))
    )
    return rules


def product_set_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.03,
    min_confidence: float = 0.7,
) -> DataFrame:
    """Mine association rules that allow multi-item consequents, with leverage and conviction."""
    itemsets = mine_itemsets(
        _deduplicate_basket_items(_read_basket_items(spark, data_dir)), min_support
    )
    return association_rules(itemsets, min_confidence, single_consequent=False).drop(
        "n_baskets"
    )


def _read_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    basket_lines = transactions.get_basket_lines(
        read_table(spark, data_dir, "retail_lines")
    )
    return basket_lines.selectExpr("invoice_no AS basket", "description AS item")


def _deduplicate_basket_items(clean: DataFrame) -> DataFrame:
    return materialize(clean.distinct())


def _compute_basket_counts(lines: DataFrame) -> tuple[int, int, int]:
    """Return the counts of distinct baskets, distinct items and lines with a null item."""
    return tuple(
        lines.agg(
            F.count_distinct("basket"),
            F.count_distinct("item"),
            F.count_if(F.isnull("item")),
        ).first()
    )

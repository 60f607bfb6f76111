"""Invoice lines: cleaning, auditing, and the features of the customers behind them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.functions.numeric import round_to_cents
from sluicebox.functions.text import strip
from sluicebox.operators.joins import join_aggregate, with_totals
from sluicebox.runtime import materialize

# Stock codes that stand for fees and postage rather than for products.
FEE_CODES = ("AMAZONFEE", "M", "POST", "DOT", "B")
CANCELLATION_PREFIX = "C"
ADJUSTMENT_PREFIX = "A"
LIFECYCLE_DAYS = 90

# The figures of a line that are summarised per customer, with their types.
_MEASURES = {"items": "long", "quantity": "long", "amount": "double", "hour": "int"}

CUSTOMER_SCHEMA = (
    "customer_id long, n_invoices long, n_lines long, total_quantity long, price_sum double, spend double, "
    + "".join(
        f"{name}_mean double, {name}_sd double, {name}_min {kind}, {name}_max {kind}, {name}_range {kind}, "
        for name, kind in {**_MEASURES, "gap": "int"}.items()
    )
    + "first_date date, last_date date, recency_days int, is_new boolean, is_lost boolean"
)


def line_amount() -> Column:
    """What a line costs, unrounded."""
    return F.col("quantity") * F.col("unit_price")


def is_sale() -> Column:
    """Whether a line sells a described product, rather than cancelling, adjusting or charging a fee."""
    return (
        ~F.col("invoice_no").startswith(CANCELLATION_PREFIX)
        & ~F.col("invoice_no").startswith(ADJUSTMENT_PREFIX)
        & (F.col("quantity") > 0)
        & (F.col("unit_price") > 0)
        & ~F.col("stock_code").isin(*FEE_CODES)
        & F.col("description").isNotNull()
    )


def with_invoice_totals(lines: DataFrame) -> DataFrame:
    """Add ``invoice_items``, ``invoice_quantity`` and ``invoice_total`` over all lines of the invoice."""
    totals = lines.groupBy("invoice_no").agg(
        F.count("*").alias("invoice_items"),
        F.sum("quantity").alias("invoice_quantity"),
        round_to_cents(F.sum(line_amount())).alias("invoice_total"),
    )
    return join_aggregate(lines, totals, "invoice_no")


def get_basket_lines(lines: DataFrame, min_lines: int = 2) -> DataFrame:
    """The sale lines, with trimmed descriptions, of invoices that have enough lines before any filtering."""
    short = lines.groupBy("invoice_no").count().filter(F.col("count") < min_lines)
    kept = join_aggregate(lines.filter(is_sale()), short, "invoice_no", "left_anti")
    return kept.select(
        "invoice_no", "stock_code", strip(F.col("description")).alias("description")
    )


def find_anomalous_lines(
    lines: DataFrame,
    max_quantity: int = 1000,
    max_price: float = 1000,
    max_amount: float = 10_000,
    max_invoice: float = 50_000,
) -> DataFrame:
    """The lines that fail a plausibility check, with the names of those checks in ``reasons``."""
    checks = {
        "adjustment": F.col("invoice_no").startswith(ADJUSTMENT_PREFIX),
        "bulk": F.col("quantity") > max_quantity,
        "cancellation": F.col("invoice_no").startswith(CANCELLATION_PREFIX),
        "high_price": F.col("unit_price") > max_price,
        "large_amount": round_to_cents(line_amount()) > max_amount,
        "large_invoice": F.col("invoice_total") > max_invoice,
        "negative_price": F.col("unit_price") < 0,
        "negative_quantity": F.col("quantity") < 0,
    }
    reasons = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    audited = with_invoice_totals(lines).select(
        *lines.columns, reasons.alias("reasons")
    )
    return audited.filter(F.size("reasons") > 0)


def customer_features(lines: DataFrame, as_of: str | None = None) -> DataFrame:
    """Size, spend, timing and lifecycle features of each customer with a sale, from raw lines.

    Statistics run over a customer's sale lines, each carrying the totals of its whole invoice, so a long
    invoice weighs more. Recency counts to the date ``as_of``, by default the day after the last sale.
    """
    purchases = _aggregate_purchases(lines)
    n = F.col("n_lines")
    means = {
        f"{name}_mean": F.sum(n * F.col(name).cast("double")) / F.sum(n)
        for name in _MEASURES
    }

    def statistics(name: str) -> list[Column]:
        variance = F.try_divide(
            F.sum(n * (F.col(name) - F.col(f"{name}_mean")) ** 2), F.sum(n) - 1
        )
        return _build_stat_columns(
            name, F.min(f"{name}_mean"), F.sqrt(variance), F.min(name), F.max(name)
        )

    profile = (
        with_totals(
            purchases,
            ["customer_id"],
            n_invoices=F.count_distinct("invoice_no"),
            **means,
        )
        .groupBy("customer_id", "n_invoices")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_lines", "total_quantity", "price_sum", "spend")
            ),
            *(figure for name in _MEASURES for figure in statistics(name)),
        )
    )
    start, end = purchases.agg(F.min("day"), F.max("day")).first()
    today = F.lit(as_of).cast("date") if as_of else F.date_add(F.lit(end), 1)
    lifecycle = {
        "recency_days": F.datediff(today, "last_date"),
        "is_new": F.datediff(F.lit(end), "first_date") < LIFECYCLE_DAYS,
        "is_lost": F.datediff("last_date", F.lit(start)) < LIFECYCLE_DAYS,
    }
    return profile.join(
        _compute_purchase_gap_stats(purchases), "customer_id"
    ).withColumns(lifecycle)


def _aggregate_purchases(lines: DataFrame) -> DataFrame:
    """The sale lines of known customers, summed by invoice and hour, with the totals of the whole invoice.

    The lines are read once and reduced before any shuffle; every later step works on these sums.
    """
    buyer = F.when(is_sale(), F.col("customer_id")).alias("customer_id")
    when = F.to_date("invoice_date").alias("day"), F.hour("invoice_date").alias("hour")
    parts = materialize(
        lines.groupBy("invoice_no", buyer, *when).agg(
            F.count("*").alias("n_lines"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("unit_price").alias("price_sum"),
            F.sum(line_amount()).alias("spend"),
        )
    )
    invoices = parts.groupBy("invoice_no").agg(
        F.sum("n_lines").alias("items"),
        F.sum("total_quantity").alias("quantity"),
        round_to_cents(F.sum("spend")).alias("amount"),
    )
    return materialize(
        join_aggregate(parts.dropna(subset=["customer_id"]), invoices, "invoice_no")
    )


def _build_stat_columns(
    name: str, mean: Column, sd: Column, low: Column, high: Column
) -> list[Column]:
    """Where all values are equal, the mean is that value and the deviation 0, free of floating-point error."""
    mean = F.when(low < high, mean).otherwise(low)
    sd = F.when(low < high, sd).when(sd.isNotNull(), 0.0)
    figures = {"mean": mean, "sd": sd, "min": low, "max": high, "range": high - low}
    return [figure.alias(f"{name}_{suffix}") for suffix, figure in figures.items()]


def _compute_purchase_gap_stats(purchases: DataFrame) -> DataFrame:
    """Statistics of the days between a customer's consecutive lines, and their first and last date.

    All lines of a day but the first have gap 0, so it is enough to order a customer's days, of which the
    calendar allows few, rather than their lines.
    """
    days = purchases.groupBy("customer_id", "day").agg(F.sum("n_lines").alias("n"))
    previous = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    gap = F.col("gap")
    same_day = F.when(F.col("n") > 1, 0)
    n_gaps = F.sum("n") - 1
    total = F.coalesce(F.sum(gap), F.lit(0)).cast("double")
    squares = F.coalesce(F.sum(gap.cast("long") * gap), F.lit(0)).cast("double")
    variance = F.try_divide(n_gaps * squares - total * total, n_gaps * (n_gaps - 1.0))
    statistics = _build_stat_columns(
        "gap",
        F.try_divide(total, n_gaps),
        F.sqrt(variance),
        F.min(F.least(gap, same_day)),
        F.max(F.greatest(gap, same_day)),
    )
    return (
        days.withColumn("gap", F.datediff("day", previous))
        .groupBy("customer_id")
        .agg(
            *statistics,
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )

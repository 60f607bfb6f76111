"""Ranks, running sums, quantiles and forward fills that avoid sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.operators.joins import join_aggregate, with_totals
from sluicebox.runtime import materialize, compute_rows_per_task

Order = Sequence[Column | str]


def running_sums(
    df: DataFrame, order_by: Order, by: Sequence[str] = (), **sums: Column
) -> DataFrame:
    """Add the cumulative sum of each expression within each group, including the current row.

    Rows are range-partitioned, summed within each partition, and offset by the totals of preceding partitions.
    The partitioned data is materialized first, so a retried task cannot see different range boundaries.
    """
    terms = {f"_term_{name}": expr for name, expr in sums.items()}
    repartitioned = df.withColumns(terms).repartitionByRange(*by, *order_by)
    ranged = materialize(repartitioned.withColumn("_range", F.spark_partition_id()))
    ranged = ranged.withColumn("_group", F.struct(F.isnull("_range"), *by))

    totals = ranged.groupBy("_range", "_group").agg(
        *(F.sum(term).alias(term) for term in terms)
    )
    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = [
        F.sum(f"_term_{name}").over(offset_window).alias(f"_offset_{name}")
        for name in sums
    ]
    # Safe to broadcast: only groups that cross a partition boundary have offsets, so there are fewer than partitions.
    offsets = F.broadcast(
        totals.select("_range", "_group", *offset_cols).dropna(thresh=3)
    )

    window = (
        Window.partitionBy("_range", *by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sum_cols = {
        name: F.sum(f"_term_{name}").over(window)
        + F.coalesce(f"_offset_{name}", F.lit(0))
        for name in sums
    }
    return (
        ranged.join(offsets, ["_range", "_group"], "left")
        .withColumns(sum_cols)
        .select(*df.columns, *sums)
    )


def row_numbers(
    df: DataFrame,
    order_by: Order,
    output_col: str,
    by: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers within each group. ``order_by`` should end in a unique key to break ties."""
    numbered = running_sums(df, order_by, by, **{output_col: F.lit(1)})
    return numbered.withColumn(output_col, F.col(output_col) + (start - 1))


def group_ranks(
    df: DataFrame, by: Sequence[str], orderings: Mapping[str, Order]
) -> DataFrame:
    """Add a per-group row number for each ordering, using a window if all groups are small, else range partitioning."""
    n_rows, max_group_size = (
        df.groupBy(*by).count().agg(F.sum("count"), F.max("count")).first()
    )
    if not n_rows or max_group_size <= compute_rows_per_task(df.sparkSession, n_rows):
        window = Window.partitionBy(*by)
        return df.withColumns(
            {
                name: F.row_number().over(window.orderBy(*order))
                for name, order in orderings.items()
            }
        )
    for name, order in orderings.items():
        df = row_numbers(df, order, name, by).withColumn(name, F.col(name).cast("int"))
    return df


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top k rows of each group, ranked from 1.

    Up to ``windowGroupLimitThreshold``, Spark keeps only k rows per group and input partition before the shuffle.
    For larger k, fall back to range-partitioned row numbering.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
        return ranked.filter(F.col(rank_col) <= k)
    return (
        row_numbers(df, order_by, rank_col, by)
        .filter(F.col(rank_col) <= k)
        .withColumn(rank_col, F.col(rank_col).cast("int"))
    )


def trailing_mean(
    df: DataFrame,
    column: str,
    order_by: Order,
    n: int,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the moving average of a column over the current row and up to n - 1 preceding rows in its group."""
    numbered = materialize(row_numbers(df, order_by, "_place", by))
    window_ends = F.explode(F.sequence("_place", F.col("_place") + n - 1))
    means = (
        numbered.withColumn("_place", window_ends)
        .groupBy(*by, "_place")
        .agg(F.avg(column).alias(output_col))
    )
    return numbered.join(means, [*by, "_place"]).select(*df.columns, output_col)


def quantiles_of_counts(
    counts: DataFrame, probabilities: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Return exact, linearly interpolated quantiles and ``n_values`` for each group of ``(value, n)`` rows."""
    cumulative = with_totals(
        running_sums(counts, ["value"], by, upto=F.col("n")), by, n_values=F.sum("n")
    )

    def value_at(index: Column) -> Column:
        return F.max(
            F.when(
                (F.col("upto") - F.col("n") <= index) & (index < F.col("upto")),
                F.col("value"),
            )
        )

    def quantile(probability: float) -> Column:
        position = (F.col("n_values") - 1) * float(probability)
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return low + (high - low) * (position - F.floor(position))

    return cumulative.groupBy(*by, "n_values").agg(
        *(quantile(p).alias(name) for name, p in probabilities.items())
    )


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Return exact quantiles of a column, ignoring nulls. Each is None if the column has no non-null values."""
    counts = (
        df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n")).dropna()
    )
    named_probabilities = {f"level_{i}": p for i, p in enumerate(probabilities)}
    row = quantiles_of_counts(counts, named_probabilities).first()
    return [row[name] if row else None for name in named_probabilities]


def with_latest_marked_position(
    df: DataFrame,
    key: str,
    position_col: str,
    is_marked: Column,
    output_col: str,
    bucket_size: int = 4096,
) -> DataFrame:
    """Add the latest marked position at or before each row's position, per key (an as-of lookup).

    Positions must be integers. Rows are windowed within buckets of ``bucket_size`` positions, and one aggregate
    row per bucket forward-fills the result into later buckets.
    """
    bucketed = df.withColumns(
        {
            "_stretch": F.floor(F.col(position_col) / bucket_size),
            "_mark": F.when(is_marked, F.col(position_col)),
        }
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_marks = (
        bucketed.groupBy(key, "_stretch")
        .agg(F.max("_mark").alias("_last"))
        .select(
            key, "_stretch", F.max("_last").over(preceding_window).alias("_carried")
        )
    )
    latest_in_bucket = F.max("_mark").over(
        Window.partitionBy(key, "_stretch").orderBy(position_col)
    )
    joined = join_aggregate(bucketed, preceding_marks, [key, "_stretch"])
    return joined.select(
        *df.columns, F.coalesce(latest_in_bucket, "_carried").alias(output_col)
    )

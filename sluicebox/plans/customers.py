"""Jobs that aggregate invoice lines into per-customer features and build feature vectors for clustering.

The clustering jobs accept either a directory of raw invoice lines or the output directory of :func:`feature_table`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.numeric import fill_non_finite, log_offset
from sluicebox.operators import profiling, transactions
from sluicebox.operators.features import Scaler, fit_standard_scaler
from sluicebox.runtime import frees_scratch
from sluicebox.sources.files import read_csv
from sluicebox.sources.outputs import OutputFolder
from sluicebox.sources.tables import has_table, read_table, require_columns

# Feature table columns that are excluded from clustering.
UNCLUSTERED_COLUMNS = ("customer_id", "spend", "is_new", "is_lost")

# Right-skewed features, which are log-transformed before clustering.
SKEWED_FEATURES = (
    "n_invoices",
    "n_lines",
    "total_quantity",
    "price_sum",
    "items_mean",
    "items_sd",
    "quantity_mean",
    "quantity_sd",
    "amount_mean",
    "amount_sd",
    "gap_mean",
    "gap_sd",
)


@frees_scratch
def feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Write size, spend, timing and lifecycle features to the CSV dataset ``customer_features``.

    Sales with a null customer ID are written to ``anonymous_sales``. Recency is measured relative to ``as_of``,
    which defaults to the day after the last sale.
    """
    lines = read_table(spark, data_dir, "retail_lines")
    output = OutputFolder(spark, output_dir)
    output.report(
        missing_values=profiling.missing_by_column(lines),
        date_range=lines.agg(
            F.min("invoice_date").alias("earliest"),
            F.max("invoice_date").alias("latest"),
        ),
    )
    output.write_parquet(
        "anonymous_sales",
        lines.filter(transactions.is_sale() & F.isnull("customer_id")),
    )
    features = transactions.customer_features(lines, as_of)
    return output.export_csv(
        "customer_features", require_columns(features, transactions.CUSTOMER_SCHEMA)
    )


def scaled_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each customer's clustering features before and after standardisation.

    The scaler parameters are written to ``scaling`` so that the transform can be inverted.
    """
    prepared, scaler = _prepare_features_and_scaler(spark, data_dir)
    OutputFolder(spark, output_dir).write_json("scaling", scaler.to_frame(spark))
    feature_structs = F.arrays_zip(
        F.lit(list(scaler.offsets)).alias("feature"),
        F.array(*scaler.offsets).alias("prepared"),
        scaler.vector().alias("z"),
    )
    return prepared.select("customer_id", F.inline(feature_structs))


def load_customer_vectors(
    spark: SparkSession, data_dir: str, features: Sequence[str] | None = None
) -> DataFrame:
    """Return ``(id, vector)`` for each customer, with the selected standardised features (all by default)."""
    prepared, scaler = _prepare_features_and_scaler(spark, data_dir)
    if unknown := set(features or ()) - set(scaler.offsets):
        raise ValueError(f"unknown customer features: {sorted(unknown)}")
    return prepared.select(
        F.col("customer_id").alias("id"), scaler.vector(features).alias("vector")
    )


def _prepare_features_and_scaler(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Scaler]:
    prepared = _prepare_features(spark, data_dir)
    return prepared, fit_standard_scaler(prepared, prepared.columns[1:])


@frees_scratch
def _prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features as finite doubles in column name order, with skewed features log-transformed.

    Rounding removes floating-point noise caused by summation order, so identical customers get identical vectors.
    """
    features = _read_features(spark, data_dir)
    dtypes = {
        name: dtype
        for name, dtype in sorted(features.dtypes)
        if name not in UNCLUSTERED_COLUMNS
    }

    def to_numeric(name: str) -> Column:
        value = (F.unix_date(name) if dtypes[name] == "date" else F.col(name)).cast(
            "double"
        )
        return F.round(
            fill_non_finite(log_offset(value) if name in SKEWED_FEATURES else value), 12
        ).alias(name)

    return features.select("customer_id", *map(to_numeric, dtypes))


def _read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    if has_table(spark, data_dir, "retail_lines"):
        return transactions.customer_features(
            read_table(spark, data_dir, "retail_lines")
        )
    return read_csv(
        spark,
        OutputFolder(spark, data_dir).latest("customer_features"),
        transactions.CUSTOMER_SCHEMA,
    )

"""Usage examples for each of the hooks that run user-defined Python functions."""

import email.parser
import email.utils
import math
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators import hooks
from sluicebox.operators.aggregators import Aggregator, group_transform
from sluicebox.operators.joins import union_all
from sluicebox.operators.transactions import is_sale
from sluicebox.runtime import repartition_if_small
from sluicebox.sources.outputs import OutputFolder
from sluicebox.sources.tables import read_table

PRICE_DEVIATIONS_SQL = """
SELECT invoice_no, stock_code, unit_price, avg(unit_price) OVER product AS mean_price,
       stddev_samp(unit_price) OVER product AS price_sd, (unit_price - mean_price) / nullif(price_sd, 0) AS deviation
FROM retail_lines WHERE unit_price > 0 WINDOW product AS (PARTITION BY stock_code)"""


class Moments(NamedTuple):
    """Running count, mean and sum of squared deviations.

    Merging avoids catastrophic cancellation (Chan, Golub and LeVeque 1979).
    """

    n: int = 0
    mean: float = 0.0
    squares: float = 0.0

    def update(self, values: np.ndarray) -> Self:
        """Return the moments updated with a batch of values."""
        mean = values[0] + (values - values[0]).mean()
        return self.merge(Moments(len(values), mean, ((values - mean) ** 2).sum()))

    def merge(self, other: Self) -> Self:
        """Return the combined moments of two partial aggregates."""
        weight = other.n / (self.n + other.n)
        delta = other.mean - self.mean
        sum_squares = self.squares + other.squares + delta**2 * self.n * weight
        return Moments(self.n + other.n, self.mean + delta * weight, sum_squares)

    def finish(self) -> dict:
        """Return the mean and the sample standard deviation, which is ``None`` for fewer than two values."""
        return {
            "mean": self.mean,
            "sd": math.sqrt(self.squares / (self.n - 1)) if self.n > 1 else None,
        }


MEAN_AND_SD = Aggregator(
    Moments,
    Moments.update,
    Moments.merge,
    Moments.finish,
    "struct<mean: double, sd: double>",
)


def fold_spelling(description: str) -> str:
    """Normalise a product name by stripping accents, case-folding and collapsing whitespace."""
    decomposed = unicodedata.normalize("NFKD", description)
    return " ".join(
        "".join(char for char in decomposed if not unicodedata.combining(char))
        .casefold()
        .split()
    )


def weekly_peaks(days: pd.DataFrame) -> pd.DataFrame:
    """Return the days on which a country's rolling seven-day sales reached a new maximum."""
    rolling_units = (
        days.set_index(pd.to_datetime(days["day"]))["units"]
        .sort_index()
        .rolling("7D")
        .sum()
    )
    peaks = rolling_units.cummax().drop_duplicates()
    return pd.DataFrame(
        {
            "subject": [f"{days['country'][0]} {day:%F}" for day in peaks.index],
            "value": peaks.to_numpy(int),
        }
    )


def recipient_domains(file: dict) -> Iterator[dict]:
    """Yield the domain and year for each To recipient of an email. Raises on missing text or an invalid date."""
    headers = email.parser.HeaderParser().parsestr(file["raw_text"])
    year = email.utils.parsedate_to_datetime(headers["Date"]).year
    for _, address in email.utils.getaddresses(headers.get_all("To", [])):
        yield {"subject": f"{address.rpartition('@')[2]} {year}"}


def listed_recipients(raw_text: str) -> Iterator[dict]:
    """Yield each address in an email's To, Cc and Bcc headers, including folded lines. Raises if the text is null."""
    headers = email.parser.HeaderParser().parsestr(raw_text.lstrip())
    for header in ("To", "Cc", "Bcc"):
        for _, address in email.utils.getaddresses(
            [" ".join(line.split()) for line in headers.get_all(header, [])]
        ):
            if "@" in address:
                yield {"header": header, "address": address.lower()}


def price_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each positive price within its product, using a user-defined aggregator."""
    lines = read_table(spark, data_dir, "retail_lines").select(
        "invoice_no", "stock_code", "unit_price"
    )
    with_stats, _ = group_transform(
        lines.where("unit_price > 0"),
        ["stock_code"],
        ["unit_price"],
        MEAN_AND_SD,
        "own",
    )
    z_score_expr = "try_divide(unit_price - own.mean, own.sd) AS deviation"
    return with_stats.selectExpr(
        *lines.columns, "own.mean AS mean_price", "own.sd AS price_sd", z_score_expr
    )


def mail_recipients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the recipient addresses of every email with a UDTF called from SQL. Failed files are reported."""
    spark.udtf.register(
        "listed_recipients",
        hooks.make_table_function(listed_recipients, "header string, address string"),
    )
    query = "SELECT file_path, listed.* FROM {files}, LATERAL listed_recipients(raw_text) AS listed"
    recipients, failures = hooks.split_failures(
        spark.sql(
            query, files=repartition_if_small(read_table(spark, data_dir, "mail_files"))
        )
    )
    OutputFolder(spark, output_dir).report(skipped_files=failures)
    return recipients


def hook_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one example function per hook, returning results and failed row counts as ``(finding, subject, value)``."""
    sales = read_table(spark, data_dir, "retail_lines").where(is_sale())
    quantities = sales.select("stock_code", "quantity").distinct()
    daily_sales = sales.groupBy("country", F.to_date("invoice_date").alias("day")).agg(
        F.sum("quantity").alias("units")
    )
    mail_files = repartition_if_small(read_table(spark, data_dir, "mail_files"))

    spellings = hooks.map_values(
        sales.select("description").distinct(),
        "description",
        fold_spelling,
        "name",
        "string",
    )
    pack_sizes = hooks.group_reduce(
        quantities, ["stock_code"], "quantity", math.gcd, "pack"
    )
    peaks = hooks.group_apply(
        daily_sales.dropna(), ["country"], weekly_peaks, "subject string, value long"
    )
    domains = hooks.flat_map_rows(mail_files, recipient_domains, "subject string")
    results = {
        "spellings_of_product": spellings.rows.groupBy("name").count(),
        "skipped_descriptions": spellings.failures,
        "pack_size": pack_sizes.rows.select("stock_code", "pack").distinct(),
        "skipped_quantities": pack_sizes.failures,
        "record_week": peaks.rows,
        "skipped_days": peaks.failures,
        "mail_to_domain": domains.rows.groupBy("subject").count(),
        "skipped_mail_files": domains.failures,
    }
    return union_all(
        [
            df.toDF("subject", "value").select(F.lit(name).alias("finding"), "*")
            for name, df in results.items()
        ]
    )

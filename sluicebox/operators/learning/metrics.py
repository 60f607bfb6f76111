"""Classification metrics. Each function evaluates all groups, such as models or folds, in the same pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.functions.numeric import clip, exact
from sluicebox.operators.joins import with_totals
from sluicebox.operators.ordering import running_sums
from sluicebox.runtime import materialize

MIN_PROBABILITY = 1e-15


def binary_log_loss(label: Column, probability: Column) -> Column:
    """Return the per-row log loss for a 0/1 label and the predicted probability of label 1."""
    return -F.log(
        clip(
            F.when(label == 1, probability).otherwise(1 - probability),
            MIN_PROBABILITY,
            1.0,
        )
    )


def confusion_counts(actual: Column, predicted: Column) -> list[Column]:
    """Return the ``tp``, ``fp``, ``tn`` and ``fn`` aggregate expressions for two Boolean columns."""
    return [
        F.count_if(actual & predicted).alias("tp"),
        F.count_if(~actual & predicted).alias("fp"),
        F.count_if(~actual & ~predicted).alias("tn"),
        F.count_if(actual & ~predicted).alias("fn"),
    ]


def confusion_metrics() -> dict[str, Column]:
    """Return the metrics derived from the ``tp``, ``fp``, ``tn`` and ``fn`` columns. Undefined metrics are null."""
    tp, fp, tn, fn = (F.col(name).cast("double") for name in ("tp", "fp", "tn", "fn"))
    return {
        "accuracy": F.try_divide(tp + tn, tp + fp + tn + fn),
        "sensitivity": F.try_divide(tp, tp + fn),
        "specificity": F.try_divide(tn, tn + fp),
        "f1": F.try_divide(2 * tp, 2 * tp + fp + fn),
        "kappa": F.try_divide(
            2 * (tp * tn - fp * fn), (tp + fp) * (fp + tn) + (tp + fn) * (fn + tn)
        ),
    }


def binary_metrics(
    df: DataFrame, actual: Column, predicted: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, accuracy, sensitivity, specificity, F1 and kappa for two Boolean columns."""
    return (
        df.groupBy(*group_cols)
        .agg(*confusion_counts(actual, predicted))
        .withColumns(confusion_metrics())
    )


def confusion_matrix(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the count ``n``, including zeros, for every pair of classes present in ``label`` or ``predicted``.

    Also adds each count's share of its label, its prediction and all rows. A share is null if its total is zero.
    """
    counts_df = df.groupBy(*group_cols, "label", "predicted").agg(
        F.count("*").alias("n")
    )
    classes_df = counts_df.groupBy(*group_cols).agg(
        F.expr("array_union(collect_set(label), collect_set(predicted)) AS classes")
    )
    zeros_df = classes_df.selectExpr("*", "explode(classes) AS label").selectExpr(
        *group_cols, "label", "explode(classes)", "0L"
    )
    matrix_df = (
        counts_df.union(zeros_df)
        .groupBy(*group_cols, "label", "predicted")
        .agg(F.sum("n").alias("n"))
    )
    # Window partitions stay small: each has at most one row per pair of classes.
    partition_keys = {
        "share_of_label": "label",
        "share_of_predicted": "predicted",
        "share_of_all": F.isnull("n"),
    }
    totals = {
        name: F.sum("n").over(Window.partitionBy(*group_cols, key))
        for name, key in partition_keys.items()
    }
    return matrix_df.withColumns(
        {name: F.try_divide("n", total) for name, total in totals.items()}
    )


def multiclass_summary(
    df: DataFrame, classes: Sequence[int], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy, error and log loss from ``label``, ``predicted`` and ``probabilities`` (in class order)."""
    position = F.array_position(
        F.lit(list(classes)).cast("array<int>"), F.col("label")
    ).cast("int")
    accuracy = F.avg((F.col("label") == F.col("predicted")).cast("int"))
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        accuracy.alias("accuracy"),
        (1 - accuracy).alias("error"),
        F.avg(
            -F.log(
                F.greatest(F.get("probabilities", position - 1), F.lit(MIN_PROBABILITY))
            )
        ).alias("log_loss"),
    )


def _counts_by_threshold(
    scored_df: DataFrame, score_col: str, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per distinct score, with label counts at that score and cumulative counts at or above it."""
    is_positive = F.col("label") == 1
    counts_df = scored_df.groupBy(
        *group_cols, F.col(score_col).cast("double").alias("cutoff")
    ).agg(
        F.count_if(is_positive).alias("new_tp"),
        F.count_if(~is_positive).alias("new_fp"),
        *extra_aggs,
    )
    return running_sums(
        counts_df,
        [F.desc("cutoff")],
        group_cols,
        cutoff_rank=F.lit(1),
        tp=F.col("new_tp"),
        fp=F.col("new_fp"),
    )


def _area_under_curve() -> Column:
    """Aggregate thresholds into ROC AUC: the share of concordant positive-negative pairs, with ties counting half."""
    concordant_pairs = F.sum(F.col("new_fp") * (F.col("tp") - F.col("new_tp") / 2))
    return F.try_divide(
        concordant_pairs, F.sum("new_tp").cast("double") * F.sum("new_fp")
    ).alias("auc")


def threshold_curves(
    scored_df: DataFrame, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the ROC and precision-recall points at every distinct score, against a 0/1 ``label``."""
    thresholds_df = _counts_by_threshold(
        scored_df.dropna(subset=[score_col]), score_col, group_cols
    )
    curve_df = with_totals(
        thresholds_df, group_cols, positives=F.sum("new_tp"), negatives=F.sum("new_fp")
    )
    return curve_df.selectExpr(
        *group_cols,
        "cutoff_rank",
        "cutoff",
        "tp",
        "fp",
        "try_divide(tp, positives) AS tpr",
        "try_divide(fp, negatives) AS fpr",
        "try_divide(tp, tp + fp) AS ppv",
        "try_divide(positives, positives + negatives) AS base_rate",
    )


def scorecard(
    scored_df: DataFrame,
    score_col: str,
    probability: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute AUC, log loss, and the cutoff maximising TPR - FPR (the highest on ties) with its confusion metrics."""
    loss = F.sum(binary_log_loss(F.col("label"), probability)).alias("loss")
    curve_df = with_totals(
        _counts_by_threshold(scored_df, score_col, group_cols, loss),
        group_cols,
        positives=F.sum("new_tp"),
        negatives=F.sum("new_fp"),
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    scaled_youden_j = exact(F.col("tp")) * negatives - exact(F.col("fp")) * positives
    best_point = F.max(
        F.when(
            (positives > 0) & (negatives > 0),
            F.struct(scaled_youden_j, "cutoff", "tp", "fp"),
        )
    )
    summary_df = curve_df.groupBy(*group_cols, positives, negatives).agg(
        _area_under_curve(),
        (F.sum("loss") / (positives + negatives)).alias("log_loss"),
        best_point.alias("best"),
    )
    count_exprs = [
        "best.tp",
        "best.fp",
        "negatives - best.fp AS tn",
        "positives - best.tp AS fn",
    ]
    return summary_df.selectExpr(
        *group_cols, "auc", "log_loss", "best.cutoff", *count_exprs
    ).withColumns(confusion_metrics())


def binary_summary(
    scored_df: DataFrame, group_cols: Sequence[str] = (), score_col: str = "probability"
) -> DataFrame:
    """Compute AUC of a score, log loss of ``probability`` and confusion metrics of ``predicted`` against ``label``."""
    predicted_positive = F.col("predicted") == 1
    thresholds_df = _counts_by_threshold(
        scored_df,
        score_col,
        group_cols,
        F.sum(binary_log_loss(F.col("label"), F.col("probability"))).alias("loss"),
        F.count_if(predicted_positive & (F.col("label") == 1)).alias("hits"),
        F.count_if(predicted_positive & (F.col("label") != 1)).alias("alarms"),
    )
    summary_df = thresholds_df.groupBy(*group_cols).agg(
        _area_under_curve(),
        F.try_divide(F.sum("loss"), F.sum("new_tp") + F.sum("new_fp")).alias(
            "log_loss"
        ),
        F.sum("hits").alias("tp"),
        F.sum("alarms").alias("fp"),
        (F.sum("new_fp") - F.sum("alarms")).alias("tn"),
        (F.sum("new_tp") - F.sum("hits")).alias("fn"),
    )
    return materialize(summary_df.withColumns(confusion_metrics()))


def mark_best(
    df: DataFrame,
    output_col: str,
    metric: Column,
    tiebreak_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Flag the row with the highest non-null metric in each group. Ties go to the smallest ``tiebreak_cols``."""
    key = F.struct(*tiebreak_cols)
    best_key = F.min_by(key, F.when(metric.isNotNull(), F.struct(-metric, key)))
    with_best_df = with_totals(df, group_cols, _winner=best_key)
    return with_best_df.select(
        *df.columns,
        (metric.isNotNull() & key.eqNullSafe(F.col("_winner"))).alias(output_col),
    )

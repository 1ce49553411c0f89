"""Evaluation metrics for binary price direction predictions (UP / NOT UP)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONFUSION_COLUMNS = ("true_up", "false_up", "true_not_up", "false_not_up")
ACCURACY_EXPR = f"(true_up + true_not_up) / ({' + '.join(CONFUSION_COLUMNS)})"


def confusion_counts(
    df: DataFrame,
    actual_up: Column,
    predicted_up: Column,
    keys: Sequence[str] = ("product_id",),
) -> DataFrame:
    """Return the four confusion matrix counts for each key."""
    return df.groupBy(*keys).agg(
        F.count_if(predicted_up & actual_up).alias("true_up"),
        F.count_if(predicted_up & ~actual_up).alias("false_up"),
        F.count_if(~predicted_up & ~actual_up).alias("true_not_up"),
        F.count_if(~predicted_up & actual_up).alias("false_not_up"),
    )


def classification_report(
    counts: DataFrame, keys: Sequence[str] = ("product_id",)
) -> DataFrame:
    """Build a classification report from the output of :func:`confusion_counts`.

    Each input row yields four rows: one per class, the macro average and the weighted average.
    Each has precision, recall, f1, support and the overall accuracy. A zero denominator gives 0.
    """

    def build_class_expr(row_name: str, tp: str, fp: str, fn: str) -> str:
        return f"""struct(
            '{row_name}' AS report_row,
            zeroifnull(try_divide({tp}, {tp} + {fp})) AS precision,
            zeroifnull(try_divide({tp}, {tp} + {fn})) AS recall,
            zeroifnull(try_divide(2 * {tp}, 2 * {tp} + {fp} + {fn})) AS f1,
            {tp} + {fn} AS support)"""

    def build_average_expr(row_name: str, up_weight: str, not_up_weight: str) -> str:
        means = ", ".join(
            f"(up.{metric} * {up_weight} + not_up.{metric} * {not_up_weight})"
            f" / ({up_weight} + {not_up_weight}) AS {metric}"
            for metric in ("precision", "recall", "f1")
        )
        return f"struct('{row_name}' AS report_row, {means}, up.support + not_up.support AS support)"

    class_metrics = counts.selectExpr(
        *keys,
        f"{ACCURACY_EXPR} AS accuracy",
        build_class_expr("UP", "true_up", "false_up", "false_not_up") + " AS up",
        build_class_expr("NOT UP", "true_not_up", "false_not_up", "false_up")
        + " AS not_up",
    )
    macro_avg = build_average_expr("macro avg", "1", "1")
    weighted_avg = build_average_expr("weighted avg", "up.support", "not_up.support")
    return class_metrics.selectExpr(
        *keys, f"inline(array(not_up, up, {macro_avg}, {weighted_avg}))", "accuracy"
    )

"""Model evaluation metrics. Inputs have the columns ``actual`` and ``predicted`` unless stated otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.numbers import clamp, ratio_or_zero, is_non_constant
from tallyforge.operators.ordering import top_k, with_running_totals
from tallyforge.operators.skew import lookup_join
from tallyforge.workspace import materialize

MACRO, WEIGHTED = "macro", "weighted"
CLASS_METRICS = ("precision", "recall", "f1")


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``count`` of each observed pair of actual and predicted class."""
    return predictions.groupBy(*by, "actual", "predicted").count()


def first_misclassifications(
    predictions: DataFrame, key: str, n: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``n`` misclassified rows with the smallest keys, numbered by ``error_rank``."""
    return top_k(
        predictions.filter(F.col("actual") != F.col("predicted")),
        [key],
        n,
        by,
        rank="error_rank",
    )


def _count_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def _class_metrics(
    confusion: DataFrame, by: Sequence[str], classes: Sequence[object]
) -> DataFrame:
    """Compute metrics per ``class``, counting each confusion matrix cell towards its actual and predicted classes."""
    is_actual = F.col("actual") == F.col("class")
    is_predicted = F.col("predicted") == F.col("class")
    support = _count_where(is_actual)
    num_predicted = _count_where(is_predicted)
    tp = _count_where(is_actual & is_predicted)
    cell_classes = F.array_distinct(
        F.array("actual", "predicted", *map(F.lit, classes))
    )
    return (
        confusion.withColumn("class", F.explode(cell_classes))
        .groupBy(*by, "class")
        .agg(
            support.alias("support"),
            *[
                _count_where(is_actual & (F.col("predicted") == name)).alias(
                    f"predicted_{name}"
                )
                for name in classes
            ],
            ratio_or_zero(tp, num_predicted).alias("precision"),
            ratio_or_zero(tp, support).alias("recall"),
            ratio_or_zero(2 * tp, num_predicted + support).alias("f1"),
        )
    )


def classification_report(
    predictions: DataFrame, by: Sequence[str] = (), classes: Sequence[object] = ()
) -> DataFrame:
    """Compute per-class precision, recall and F1, their ``macro`` and ``weighted`` averages, and accuracy.

    A metric with a zero denominator is 0. Listed ``classes`` get a row even if they never occur, and a
    ``predicted_CLASS`` column that breaks down each row's support by predicted class.
    """
    count_columns = ["support", *[f"predicted_{name}" for name in classes]]
    scopes = F.array(F.col("class").cast("string"), F.lit(MACRO), F.lit(WEIGHTED))
    weight = F.when(F.col("scope") == WEIGHTED, F.col("support")).otherwise(1)
    report = (
        _class_metrics(confusion_matrix(predictions, by), by, classes)
        .withColumn("scope", F.explode(scopes))
        .groupBy(*by, "scope")
        .agg(
            *[F.sum(f"`{name}`").alias(name) for name in count_columns],
            *[
                ratio_or_zero(F.sum(weight * F.col(name)), F.sum(weight)).alias(name)
                for name in CLASS_METRICS
            ],
        )
    )
    # Support-weighted recall equals accuracy.
    accuracy = F.max(F.when(F.col("scope") == WEIGHTED, F.col("recall"))).over(
        Window.partitionBy(*by)
    )
    return report.withColumn("accuracy", accuracy)


def macro_scores(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with accuracy and macro-averaged precision, recall and F1."""
    macro = classification_report(predictions, by).filter(F.col("scope") == MACRO)
    return macro.select(*by, "accuracy", *CLASS_METRICS)


def _curve_points(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    counts = scored.groupBy(*by, F.col("score").alias("threshold")).agg(
        F.count_if("positive").alias("positives"),
        F.count_if(~F.col("positive")).alias("negatives"),
    )
    cumulative = with_running_totals(
        materialize(counts), by, [F.desc("threshold")], ["positives", "negatives"]
    )
    return cumulative.filter("total_positives > 0 AND total_negatives > 0").select(
        *by,
        "threshold",
        (F.col("running_negatives") / F.col("total_negatives")).alias("fpr"),
        (F.col("running_positives") / F.col("total_positives")).alias("tpr"),
        (
            F.col("running_positives")
            / (F.col("running_positives") + F.col("running_negatives"))
        ).alias("precision"),
        (F.col("negatives") / F.col("total_negatives")).alias("fpr_gain"),
        (F.col("positives") / F.col("total_positives")).alias("tpr_gain"),
    )


def _areas_under_curves(points: DataFrame, by: Sequence[str]) -> DataFrame:
    return points.groupBy(*by).agg(
        F.sum(F.col("fpr_gain") * (F.col("tpr") - F.col("tpr_gain") / 2)).alias("auc"),
        F.sum(F.col("tpr_gain") * F.col("precision")).alias("average_precision"),
    )


def curve_areas(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC and average precision from a ``score`` and a boolean ``positive`` column."""
    return _areas_under_curves(_curve_points(scored, by), by)


def roc_curves(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one ROC point per distinct ``score``, with AUC and average precision. Single-class groups are omitted."""
    points = materialize(_curve_points(scored, by))
    return lookup_join(
        points.drop("fpr_gain", "tpr_gain"), _areas_under_curves(points, by), by
    )


def threshold_sweep(
    scored: DataFrame, beta: float = 1.5, num_thresholds: int = 100
) -> DataFrame:
    """Compute F-beta for ``score > threshold`` at evenly spaced thresholds and flag the best (the lowest on ties).

    Rows are first aggregated by how many thresholds they exceed, to avoid exploding every row per threshold.
    """
    max_step = num_thresholds - 1
    nearest_step = F.floor(clamp(F.col("score"), 0.0, 1.0) * max_step + 0.5)
    num_exceeded = (
        nearest_step + (F.col("score") > nearest_step / max_step).cast("int")
    ).alias("exceeded")
    all_steps = F.explode(F.sequence(F.lit(0), F.lit(max_step)))
    buckets = (
        scored.groupBy(num_exceeded, "positive").count().withColumn("step", all_steps)
    )
    predicted_positive = F.col("exceeded") > F.col("step")
    actual_positive = F.col("positive")
    confusion = buckets.groupBy(
        "step", (F.col("step") / max_step).alias("threshold")
    ).agg(
        _count_where(predicted_positive & actual_positive).alias("tp"),
        _count_where(predicted_positive & ~actual_positive).alias("fp"),
        _count_where(~predicted_positive & actual_positive).alias("fn"),
    )
    numerator = (1 + beta**2) * F.col("tp")
    sweep = confusion.withColumn(
        "f_beta",
        ratio_or_zero(numerator, numerator + beta**2 * F.col("fn") + F.col("fp")),
    )
    best = sweep.agg(F.max_by("step", F.struct("f_beta", -F.col("step"))))
    return sweep.withColumn("is_best", F.col("step") == best.scalar())


def regression_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute regression metrics with error as ``actual - predicted``. ``mape`` is in percent and skips zero actuals."""
    error = F.col("actual").cast("double") - F.col("predicted")
    mse = F.avg(error * error)
    return predictions.groupBy(*by).agg(
        F.count("*").alias("n"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(
            is_non_constant("actual"), 1 - F.try_divide(mse, F.var_pop("actual"))
        ).alias("r2"),
        F.sum(error).alias("error_sum"),
        (100 * F.avg(F.abs(F.try_divide(error, "actual")))).alias("mape"),
        F.count_if(F.col("actual") == 0).alias("zero_actuals"),
    )


def with_gain(
    report: DataFrame, metric: str, is_baseline: Column, higher_is_better: bool = False
) -> DataFrame:
    """Add each row's improvement over the baseline row, as ``METRIC_gain`` and ``METRIC_gain_percent``."""
    report = materialize(report)
    baseline = F.lit(report.filter(is_baseline).agg(F.max(metric)).first()[0]).cast(
        "double"
    )
    gain = F.col(metric) - baseline if higher_is_better else baseline - F.col(metric)
    return report.withColumns(
        {
            f"{metric}_gain": gain,
            f"{metric}_gain_percent": 100 * F.try_divide(gain, baseline),
        }
    )

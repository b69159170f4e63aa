"""Model assessment metrics as aggregations: regression errors, macro F1, binary ranking metrics and
reliability curves. Scored rows stay distributed; only per-group results are produced."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.operators.ranking import cumulative_within


def regression_metrics(scored: DataFrame, by: Sequence[str] = (), actual: str = "actual",
                       prediction: str = "prediction") -> DataFrame:
    """n, MAE, RMSE and R2 = 1 - SSE/SST (around the group mean of actual; NULL when SST = 0), per group.
    Two passes: the group means first, then the squared deviations, to keep SST accurate."""
    by = list(by)
    err = F.col(actual) - F.col(prediction)
    means = scored.groupBy(*by).agg(F.avg(actual).alias("__mean"))
    j = scored.join(F.broadcast(means), by) if by else scored.crossJoin(means)
    out = j.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("__sse"),
        F.sum((F.col(actual) - F.col("__mean")) ** 2).alias("__sst"))
    return out.withColumn("r2", F.when(F.col("__sst") > 0, 1 - F.col("__sse") / F.col("__sst"))) \
        .drop("__sse", "__sst")


def macro_f1(scored: DataFrame, by: Sequence[str] = (), actual: str = "actual", prediction: str = "prediction") -> DataFrame:
    """n, accuracy, macro F1 (unweighted mean over classes seen as truth or prediction of 2TP/(2TP+FP+FN))
    and classes_used, per group. Works from the confusion counts, a table of at most classes^2 rows per group."""
    by = list(by)
    cells = scored.groupBy(*by, actual, prediction).agg(F.count(F.lit(1)).alias("c"))
    per_class = cells.select(*by, F.explode(F.array(
        F.struct(F.col(actual).alias("k"), F.when(F.col(actual) == F.col(prediction), F.col("c")).otherwise(0)
                 .alias("tp"), F.lit(0).cast("long").alias("fp"),
                 F.when(F.col(actual) != F.col(prediction), F.col("c")).otherwise(0).alias("fn")),
        F.struct(F.col(prediction).alias("k"), F.lit(0).cast("long").alias("tp"),
                 F.when(F.col(actual) != F.col(prediction), F.col("c")).otherwise(0).alias("fp"),
                 F.lit(0).cast("long").alias("fn")),
    )).alias("x")).select(*by, "x.*")
    f1 = per_class.groupBy(*by, "k").agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn")) \
        .withColumn("f1", 2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn")))
    summary = f1.groupBy(*by).agg(F.avg("f1").alias("macro_f1"), F.count(F.lit(1)).cast("int").alias("classes_used"))
    totals = cells.groupBy(*by).agg(F.sum("c").alias("n"),
                                    (F.sum(F.when(F.col(actual) == F.col(prediction), F.col("c")).otherwise(0))
                                     / F.sum("c")).alias("accuracy"))
    return totals.join(summary, by) if by else totals.crossJoin(summary)


def binary_metrics(scored: DataFrame, by: Sequence[str] = (), label: str = "label", score: str = "score") -> DataFrame:
    """n, positives, ROC AUC (ties count one half), PR AUC (trapezoids over recall at every distinct threshold,
    from (0, 1)) and Brier score per group.

    Rows are first reduced to counts per distinct score; running totals over the
    scores come from range slices, so no group's scores are gathered in one task.
    """
    by = list(by)
    pos = F.when(F.col(label) == 1, 1).otherwise(0)
    counts = scored.groupBy(*by, score).agg(F.sum(pos).cast("long").alias("p"),
                                            F.sum(1 - pos).cast("long").alias("q"))
    # Negatives strictly below each score (ascending totals minus the score's own).
    asc = cumulative_within(counts, by, [F.col(score).asc()], {"cq": F.col("q")})
    # Positives and negatives at or above each score (descending totals).
    desc = cumulative_within(asc, by, [F.col(score).desc()], {"tp": F.col("p"), "fp": F.col("q")})
    totals = counts.groupBy(*by).agg(F.sum("p").alias("__P"), F.sum("q").alias("__N"))
    j = desc.join(F.broadcast(totals), by) if by else desc.crossJoin(totals)
    tp, fp = F.col("tp").cast("double"), F.col("fp").cast("double")
    tp0, fp0 = tp - F.col("p"), fp - F.col("q")
    prec = tp / (tp + fp)
    prec0 = F.when(tp0 + fp0 > 0, tp0 / (tp0 + fp0)).otherwise(F.lit(1.0))
    area = F.try_divide(tp - tp0, F.col("__P")) * (prec + prec0) / 2
    auc_part = F.col("p") * ((F.col("cq") - F.col("q")) + 0.5 * F.col("q"))
    agg = j.groupBy(*by).agg(F.first("__P").alias("__P"), F.first("__N").alias("__N"), F.sum(auc_part).alias("__auc"),
                             F.sum(area).alias("__pr"))
    brier = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                    F.avg((F.col(score) - F.col(label)) ** 2).alias("brier"))
    out = agg.join(brier, by) if by else agg.crossJoin(brier)
    P, N = F.col("__P"), F.col("__N")
    return out.select(*by, "n", P.cast("long").alias("positives"),
                      F.when((P > 0) & (N > 0), F.try_divide(F.col("__auc"), P * N)).alias("roc_auc"),
                      F.when(P > 0, F.col("__pr")).alias("pr_auc"), "brier")


def reliability_curve(scored: DataFrame, by: Sequence[str] = (), label: str = "label", score: str = "score",
                      bins: int = 10) -> DataFrame:
    """Mean score and observed positive rate in equal-width score bins, bin = min(floor(bins * score), bins - 1)."""
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    return scored.withColumn("bin", b).groupBy(*by, "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_score"), F.avg(F.col(label).cast("double"))
        .alias("observed_rate"))

"""Evaluation of predictions: accuracy, confusion, AUROC, regression errors, log loss,
feature importances and permutation impact.

All figures are aggregates over a prediction table (one pass, combined
partially per partition); only the scalar results reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.tables import unit_hash

LOG_LOSS_EPS = 1e-15


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    """Share of rows whose prediction equals the label."""
    return float(df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double"))).first()[0] or 0.0)


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Long confusion counts ``(label, prediction, n)``."""
    return df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n"))


def full_confusion(df: DataFrame, classes: Sequence[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Confusion counts of every pair of ``classes``, also those that never occur.

    ``share`` is the part of the actual class, NULL for a class without rows.
    """
    every = F.array(*[F.lit(c) for c in classes])
    grid = df.sparkSession.range(1).select(F.explode(every).alias("actual")).withColumn("predicted", F.explode(every))
    counts = confusion_matrix(df, label, prediction).withColumnsRenamed({"label": "actual", "prediction": "predicted"})
    n = F.coalesce("n", F.lit(0)).alias("n")
    filled = grid.join(counts, ["actual", "predicted"], "left").select("actual", "predicted", n)
    of_class = F.sum("n").over(Window.partitionBy("actual"))
    return filled.withColumn("share", F.try_divide(F.col("n"), of_class))


def auroc(df: DataFrame, label: str = "label", score: str = "score") -> float | None:
    """Exact area under the ROC curve; tied scores form one trapezoid step.

    None if all rows have the same label, as there is nothing to tell apart then.

    The evaluator sorts the distinct scores across the cluster and
    integrates cumulative counts; ``numBins=0`` disables down-sampling.
    """
    ends = df.agg(F.min(label).alias("lo"), F.max(label).alias("hi")).first()
    if ends.lo == ends.hi:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(df.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))))


def positive_probability(prob_col: str = "probability", index: int = 1) -> Column:
    """Probability of one class from a probability vector."""
    return vector_to_array(F.col(prob_col))[index]


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> tuple[float, float]:
    """RMSE and R² of predictions, in one aggregate."""
    err = F.col(label) - F.col(prediction)
    row = df.agg(F.avg(err * err).alias("mse"), F.var_pop(label).alias("var")).first()
    mse, var = row["mse"], row["var"]
    if mse is None:
        return float("nan"), float("nan")
    r2 = 1.0 - mse / var if var else float("nan")
    return float(mse) ** 0.5, float(r2)


def log_loss_expr(label: str = "label", prob_col: str = "probability") -> Column:
    """Per-row cross-entropy ``-ln p(true label)`` with p clipped to [eps, 1 - eps]."""
    p = F.element_at(vector_to_array(F.col(prob_col)), F.col(label).cast("int") + 1)
    p = F.least(F.greatest(p, F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    return -F.ln(p)


def log_loss(df: DataFrame, label: str = "label", prob_col: str = "probability") -> float:
    """Mean cross-entropy of predicted class probabilities."""
    return float(df.agg(F.avg(log_loss_expr(label, prob_col))).first()[0])


def feature_importances(model, names: Sequence[str]) -> list[tuple[str, float, float]]:
    """Named impurity importances, ranked, with their share in percent."""
    imp = model.featureImportances.toArray()
    total = float(sum(imp)) or 1.0
    rows = sorted(zip(names, map(float, imp)), key=lambda t: (-t[1], t[0]))
    return [(n, v, 100.0 * v / total) for n, v in rows]


def permute_column(df: DataFrame, col: str, seed: int, key: Sequence[str], rows: int, block: int = 100_000) -> DataFrame:
    """Shuffle one column's values among the ``rows`` rows, fixed by ``seed``.

    Rows are dealt into random blocks of about ``block`` rows and put in random order
    within each; every row takes the value of the next row of its block (the last takes
    the first). Blocks are window partitions, so no task ever holds more than one.
    """
    blocks = rows // block + 1
    staged = df.withColumns({"_b": F.floor(unit_hash(key, seed) * blocks), "_o": unit_hash(key, seed + 1)})
    w = Window.partitionBy("_b").orderBy("_o", *key)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last = F.row_number().over(w) == F.count(F.lit(1)).over(whole)
    shifted = F.when(last, F.first(col).over(whole)).otherwise(F.lead(col).over(w))
    return staged.withColumn(col, shifted).drop("_b", "_o")

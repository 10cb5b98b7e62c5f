"""Model fitting helpers around Spark ML: tuning, tree rules, leaderboards, linear fits
with exact moments, and persisted pipelines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tune(estimator: Estimator, grid: Mapping, evaluator: Evaluator, train: DataFrame, train_ratio: float,
         seed: int, parallelism: int = 4):
    """Hold-out grid search; returns the fitted split model (best model and metrics)."""
    builder = ParamGridBuilder()
    for param, values in grid.items():
        builder = builder.addGrid(param, list(values))
    tvs = TrainValidationSplit(estimator=estimator, estimatorParamMaps=builder.build(), evaluator=evaluator,
                               trainRatio=train_ratio, seed=seed, parallelism=parallelism)
    return tvs.fit(train)


def save_and_reload(model, path: str) -> PipelineModel:
    """Persist a pipeline model and return the reloaded copy (score with that one)."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def tree_leaves(model, names: Sequence[str]) -> list[tuple[str, Column, float]]:
    """Leaves of a fitted decision tree, left to right: readable rule, predicate, prediction.

    The tree is walked through the model's node structure; each leaf's rule
    is the conjunction of the splits on its path, in feature names, and its
    predicate is the same rule as a Column over the named feature columns.
    """
    out: list[tuple[str, Column, float]] = []

    def walk(node, text: list[str], pred: Column):
        if node.getClass().getSimpleName() == "LeafNode":
            out.append((" and ".join(text) if text else "all", pred, float(node.prediction())))
            return
        split = node.split()
        name = names[split.featureIndex()]
        col = F.col(name)
        if split.getClass().getSimpleName() == "ContinuousSplit":
            t = float(split.threshold())
            go_left, left_txt, right_txt = col <= t, f"{name} <= {t:g}", f"{name} > {t:g}"
        else:
            cats = sorted(float(c) for c in split.leftCategories())
            go_left = col.isin(cats)
            shown = ", ".join(f"{c:g}" for c in cats)
            left_txt, right_txt = f"{name} in ({shown})", f"{name} not in ({shown})"
        walk(node.leftChild(), text + [left_txt], pred & go_left)
        walk(node.rightChild(), text + [right_txt], pred & ~go_left)

    walk(model._java_obj.rootNode(), [], F.lit(True))
    return out


def leaf_table(model, names: Sequence[str], rows: DataFrame) -> list[tuple[int, str, int, float]]:
    """One entry per leaf: index, rule, training rows reaching it (one aggregate) and prediction."""
    leaves = tree_leaves(model, names)
    counts = rows.agg(*[F.count_if(pred).alias(f"l{i}") for i, (_, pred, _) in enumerate(leaves)]).first()
    return [(i, rule, int(counts[f"l{i}"]), p) for i, (rule, _, p) in enumerate(leaves)]


def normal_equations(df: DataFrame, features: Sequence[str], label: str):
    """Exact least squares from one aggregate of cross products (X'X, X'y, y'y, n).

    The intercept is the first term. Returns (beta, xtx_inverse, rss, n).
    Only a (p+1)^2 matrix reaches the driver, whatever the row count.
    """
    terms = [F.lit(1.0)] + [F.col(c).cast("double") for c in features]
    p = len(terms)
    y = F.col(label).cast("double")
    aggs = [F.sum(terms[i] * terms[j]).alias(f"xx_{i}_{j}") for i in range(p) for j in range(i, p)]
    aggs += [F.sum(terms[i] * y).alias(f"xy_{i}") for i in range(p)] + [F.sum(y * y).alias("yy"),
                                                                        F.count(F.lit(1)).alias("n")]
    row = df.agg(*aggs).first()
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
    xty = np.array([row[f"xy_{i}"] for i in range(p)])
    inv = np.linalg.inv(xtx)
    beta = inv @ xty
    rss = float(row["yy"] - 2 * beta @ xty + beta @ xtx @ beta)
    return beta, inv, rss, int(row["n"])


def quadratic_form(cols: Sequence[Column], matrix: np.ndarray) -> Column:
    """``x' M x`` for a row vector of columns and a small constant matrix."""
    total = F.lit(0.0)
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if matrix[i, j] != 0:
                total = total + a * b * F.lit(float(matrix[i, j]))
    return total


def linear_predictor(cols: Sequence[Column], beta: np.ndarray) -> Column:
    total = F.lit(0.0)
    for c, b in zip(cols, beta):
        total = total + c * F.lit(float(b))
    return total

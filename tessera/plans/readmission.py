"""Model leaderboard and permutation feature impact for a binary outcome.

Several model families are fitted on one split, scored by held-out log
loss, ranked, and the best one is saved and used to score the test rows.
Feature impact is the increase of that loss when one feature's values are
shuffled among the test rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import evaluation, tables
from tessera.plans.reports import report

TRAIN_SHARE = 0.7
SEED = 42
PERMUTE_SEED = 7


def candidates(seed: int = SEED) -> dict:
    return {
        "logistic_regression": LogisticRegression(maxIter=100),
        "decision_tree": DecisionTreeClassifier(seed=seed),
        "random_forest": RandomForestClassifier(numTrees=20, seed=seed),
    }


def split_train_test(rows: DataFrame, order_by: Sequence[str], share: float = TRAIN_SHARE):
    """The first ``share`` of all rows in ``order_by`` order trains, rounded down; the rest tests."""
    return tables.split_first(rows, order_by, math.floor(share * rows.count()))


def leaderboard(rows: DataFrame, feature_cols: Sequence[str], label: str, order_by: Sequence[str],
                model_dir: str | None = None, share: float = TRAIN_SHARE):
    """Fit every candidate, rank by held-out log loss (rank 1 is lowest).

    Returns (leaderboard frame, best model, test rows).
    """
    spark = rows.sparkSession
    train, test = split_train_test(rows, order_by, share)
    train = train.cache()
    test = test.cache()
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    scores, fitted = [], {}
    for name, est in candidates().items():
        est.setLabelCol(label)
        model = Pipeline(stages=[assembler, est]).fit(train)
        fitted[name] = model
        scored = model.transform(test)
        loss = scored.agg(F.avg(evaluation.log_loss_expr(label, "probability"))).first()[0]
        scores.append((name, None if loss is None else float(loss)))
    ranked = sorted(scores, key=lambda t: (t[1] is None, t[1] if t[1] is not None else 0.0, t[0]))
    table = [(name, loss, i + 1) for i, (name, loss) in enumerate(ranked)]
    best_name = table[0][0]
    best = fitted[best_name]
    if model_dir:
        best.write().overwrite().save(f"{model_dir}/best")
        best = PipelineModel.load(f"{model_dir}/best")
    report("readmission_leaderboard", best=best_name, test_rows=test.count())
    train.unpersist()
    frame = spark.createDataFrame(table, "model string, log_loss double, rank int")
    return frame, best, test


def feature_impact(best, test: DataFrame, feature_cols: Sequence[str], label: str, key: Sequence[str],
                   seed: int = PERMUTE_SEED) -> DataFrame:
    """Loss increase when each feature is shuffled among the test rows, normalised by the largest."""
    spark = test.sparkSession
    base, n = best.transform(test).agg(F.avg(evaluation.log_loss_expr(label, "probability")), F.count(F.lit(1))).first()
    rows = []
    for i, c in enumerate(feature_cols):
        shuffled = evaluation.permute_column(test, c, seed + i, list(key), n)
        loss = best.transform(shuffled).agg(F.avg(evaluation.log_loss_expr(label, "probability"))).first()[0]
        rows.append((c, None if loss is None or base is None else float(loss - base)))
    top = max((r for _, r in rows if r is not None), default=None)
    out = [(c, r, (r / top) if (r is not None and top and top > 0) else None) for c, r in rows]
    return spark.createDataFrame(out, "feature string, raw_impact double, impact double")

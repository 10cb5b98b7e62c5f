"""Multiclass forest over wide tables whose categories arrive as indicator columns.

Indicator groups are folded back into one category index each (the
position of the first indicator equal to 1, else -1), low-cardinality
features are declared categorical, and a forest is tuned on a hold-out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import evaluation, models, tables
from tessera.plans.reports import report

SPLIT = (0.9, 0.1)
SEED = 123
MAX_CATEGORIES = 40
FOREST = {"impurity": "entropy", "maxDepth": 20, "maxBins": 300}
GRID_MIN_INFO_GAIN = [0.0, 0.05]
GRID_NUM_TREES = [1, 5]
TRAIN_RATIO = 0.9


def collapse_groups(df: DataFrame, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace each group of indicator columns with one 0-based index column (-1 when none is set)."""
    out = df.withColumns({name: tables.collapse_one_hot(cols).cast("double") for name, cols in groups.items()})
    return out.drop(*[c for cols in groups.values() for c in cols])


def train_forest(rows: DataFrame, id_col: str, label: str, numeric: Sequence[str],
                 groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Tuned forest; returns one row per test record with its label and predicted label.

    Accuracy, the confusion matrix and named importances of the test part
    are reported.
    """
    data = collapse_groups(rows, groups)
    feats = list(numeric) + list(groups)
    labels = StringIndexer(inputCol=label, outputCol="label_idx", stringOrderType="frequencyDesc").fit(data)
    data = labels.transform(data)
    parts = tables.split_column(data, list(SPLIT), SEED, key=[id_col], names=["train", "test"])
    train = parts.filter(F.col("split") == "train").cache()
    test = parts.filter(F.col("split") == "test")
    prep = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="raw"),
        VectorIndexer(inputCol="raw", outputCol="features", maxCategories=MAX_CATEGORIES, handleInvalid="keep"),
    ]).fit(train)
    forest = RandomForestClassifier(labelCol="label_idx", featuresCol="features", seed=SEED, **FOREST)
    tuned = models.tune(forest, {forest.minInfoGain: GRID_MIN_INFO_GAIN, forest.numTrees: GRID_NUM_TREES},
                        MulticlassClassificationEvaluator(labelCol="label_idx", metricName="accuracy"),
                        prep.transform(train), TRAIN_RATIO, SEED)
    best = tuned.bestModel
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels.labels)
    scored = back.transform(best.transform(prep.transform(test)))
    report("cover_forest",
           test_accuracy=evaluation.accuracy(scored, label, "predicted"),
           confusion=[tuple(r) for r in evaluation.confusion_matrix(scored, label, "predicted")
                      .orderBy("label", "prediction").collect()],
           importances=evaluation.feature_importances(best, feats),
           params={"minInfoGain": best.getMinInfoGain(), "numTrees": best.getNumTrees})
    train.unpersist()
    return scored.select(F.col(id_col), F.col(label).alias("label"), F.col("predicted").alias("prediction"))

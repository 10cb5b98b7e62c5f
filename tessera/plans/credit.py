"""Shallow decision tree over a delimited table with declared categories.

The job converts the delimited text to compressed Parquet first (read once,
convert, then always read the columnar copy), recodes categories to 0-based
indices carrying their declared arity, and fits a Gini tree whose leaves are
reported as readable rules with the training rows reaching each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import evaluation, features, models
from tessera.plans.reports import report
from tessera.sources.files import convert_to_parquet, read_delimited

TREE = {"impurity": "gini", "maxDepth": 3, "maxBins": 5}
SEED = 5


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> str:
    """Write a table as delimited text with a header line."""
    df.write.mode("overwrite").option("sep", sep).option("header", True).csv(path)
    return path


def load_converted(spark: SparkSession, text_path: str, schema: T.StructType, parquet_path: str,
                   sep: str = ",") -> DataFrame:
    """Read the delimited text with its declared schema and convert it to compressed Parquet."""
    raw = read_delimited(spark, text_path, schema=schema, sep=sep, header=True)
    return convert_to_parquet(spark, raw, parquet_path, compression="zstd")


def fit_credit_tree(table: DataFrame, label: str, categories: Mapping[str, Sequence[str]],
                    continuous: Sequence[str]) -> DataFrame:
    """Recode categories (0-based by the given value order), fit the tree, return its leaves.

    ``categories`` maps each categorical column to its values in code order;
    their number is the declared arity. Continuous NULLs become 0.
    """
    recoded = table
    for col, values in categories.items():
        code = F.lit(None).cast("double")
        for i, v in reversed(list(enumerate(values))):
            code = F.when(F.col(col) == v, F.lit(float(i))).otherwise(code)
        recoded = recoded.withColumn(col, code)
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in categories], F.col(label).isNotNull())
    recoded = recoded.filter(complete)
    recoded = recoded.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in continuous})
    recoded = features.declare_categoricals(recoded, {c: len(v) for c, v in categories.items()})
    names = list(categories) + list(continuous)
    data = VectorAssembler(inputCols=names, outputCol="features").transform(
        recoded.withColumn("label", F.col(label).cast("double")))
    tree = DecisionTreeClassifier(seed=SEED, **TREE).fit(data)
    acc = evaluation.accuracy(tree.transform(data))
    report("credit_tree", training_accuracy=acc, debug=tree.toDebugString)
    leaves = models.leaf_table(tree, names, recoded)
    spark = table.sparkSession
    return spark.createDataFrame(leaves, "leaf int, rule string, n_rows long, prediction double")

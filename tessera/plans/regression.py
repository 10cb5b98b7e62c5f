"""Polynomial regression: a reproducible synthetic cubic, its exact least-squares fit,
an iterative fit, per-row diagnostics and prediction intervals.

The exact fit needs only the cross products of (1, x, x^2, x^3, y), which
one aggregate computes on the executors; the 4x4 system is solved on the
driver. Per-row diagnostics apply the inverted matrix as column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features, models
from tessera.operators.tables import unit_hash
from tessera.plans.reports import report

# True coefficients of the synthetic cubic y = 4 + 6x + 2x^2 - x^3 + noise.
COEFS = (4.0, 6.0, 2.0, -1.0)
NOISE_SD = 4.0
X_RANGE = (-2.0, 4.0)
SEED = 2016
DEGREE = 3
TERMS = ["intercept", "x", "x2", "x3"]
GRID = [(i - 20) / 10 for i in range(61)]
LEVEL = 0.95


def cubic_sample(ids: DataFrame, id_col: str = "id", coefs: Sequence[float] = COEFS, sd: float = NOISE_SD,
                 seed: int = SEED, x_range: tuple[float, float] = X_RANGE) -> DataFrame:
    """Rows ``(id, x, y)``: x uniform on [lo, hi), y the polynomial plus normal noise.

    Both draws are hashes of the id and the seed (Box-Muller for the noise),
    so a row's values do not depend on partitioning or on other columns.
    """
    lo, hi = x_range
    u1 = unit_hash([id_col], seed)
    u2 = 1.0 - unit_hash([id_col], seed + 1)
    u3 = unit_hash([id_col], seed + 2)
    x = F.lit(lo) + F.lit(hi - lo) * u1
    noise = F.lit(sd) * F.sqrt(-2.0 * F.ln(u2)) * F.cos(2.0 * math.pi * u3)
    staged = ids.select(F.col(id_col).alias("id")).withColumn("x", x)
    y = F.lit(0.0)
    for k, c in enumerate(coefs):
        y = y + F.lit(float(c)) * F.pow(F.col("x"), k)
    return staged.withColumn("y", y + noise)


def random_regression_table(spark: SparkSession, n: int = 10000, seed: int = SEED) -> DataFrame:
    """A distributed synthetic table of n rows, ids 0..n-1."""
    return cubic_sample(spark.range(n), "id", seed=seed)


def _design(df: DataFrame) -> DataFrame:
    return features.polynomial_features(df, "x", DEGREE)


def exact_fit(rows: DataFrame):
    """Closed-form least squares of y on x, x^2, x^3 with an intercept."""
    return models.normal_equations(_design(rows), ["x", "x2", "x3"], "y")


def poly_regression(rows: DataFrame) -> DataFrame:
    """Estimate and standard error per term; R² and residual standard error reported."""
    beta, inv, rss, n = exact_fit(rows)
    p = len(beta)
    s2 = rss / (n - p)
    se = np.sqrt(np.diag(inv) * s2)
    ybar = rows.agg(F.avg("y").alias("m"), F.var_pop("y").alias("v")).first()
    report("poly_regression", r2=1.0 - rss / (ybar["v"] * n), residual_se=math.sqrt(s2), n=n)
    return rows.sparkSession.createDataFrame([(t, float(b), float(e)) for t, b, e in zip(TERMS, beta, se)],
                                             "term string, estimate double, std_error double")


def poly_regression_gradient(rows: DataFrame, max_iter: int = 3000, tol: float = 1e-5) -> DataFrame:
    """The same model fitted iteratively (L-BFGS on the squared loss); objective history reported."""
    data = VectorAssembler(inputCols=["x", "x2", "x3"], outputCol="features").transform(_design(rows))
    lr = LinearRegression(featuresCol="features", labelCol="y", maxIter=max_iter, tol=tol, regParam=0.0,
                          elasticNetParam=0.0, solver="l-bfgs", standardization=True)
    model = lr.fit(data)
    history = list(model.summary.objectiveHistory)
    report("poly_regression_gradient", objective_history=history, iterations=model.summary.totalIterations)
    est = [float(model.intercept)] + [float(c) for c in model.coefficients]
    return rows.sparkSession.createDataFrame(list(zip(TERMS, est)), "term string, estimate double")


def poly_regression_diagnostics(rows: DataFrame) -> DataFrame:
    """Fitted value, residual, leverage, standardised residual and Cook's distance per row."""
    beta, inv, rss, n = exact_fit(rows)
    p = len(beta)
    s = math.sqrt(rss / (n - p))
    d = _design(rows)
    cols = [F.lit(1.0), F.col("x"), F.col("x2"), F.col("x3")]
    d = d.withColumns({"fitted": models.linear_predictor(cols, beta), "leverage": models.quadratic_form(cols, inv)})
    d = d.withColumn("residual", F.col("y") - F.col("fitted"))
    d = d.withColumn("std_residual", F.col("residual") / (F.lit(s) * F.sqrt(1 - F.col("leverage"))))
    d = d.withColumn("cooks_d", F.col("std_residual") ** 2 * F.col("leverage") / (p * (1 - F.col("leverage"))))
    return d.select(F.col("id").cast("long"), "x", "y", "fitted", "residual", "leverage", "std_residual", "cooks_d")


def t_quantile(spark: SparkSession, prob: float, dof: float) -> float:
    """Student t quantile from the distribution bundled with Spark's JVM."""
    dist = spark.sparkContext._jvm.org.apache.commons.math3.distribution.TDistribution(float(dof))
    return float(dist.inverseCumulativeProbability(float(prob)))


def poly_prediction_intervals(rows: DataFrame, grid: Sequence[float] = GRID, level: float = LEVEL) -> DataFrame:
    """Fitted cubic and prediction interval at each grid point."""
    spark = rows.sparkSession
    beta, inv, rss, n = exact_fit(rows)
    p = len(beta)
    s = math.sqrt(rss / (n - p))
    t = t_quantile(spark, 0.5 + level / 2, n - p)
    g = spark.createDataFrame([(float(x),) for x in grid], "x double")
    cols = [F.lit(1.0), F.col("x"), F.col("x") ** 2, F.col("x") ** 3]
    fitted = models.linear_predictor(cols, beta)
    half = F.lit(t * s) * F.sqrt(1 + models.quadratic_form(cols, inv))
    return g.select("x", fitted.alias("fitted"), (fitted - half).alias("lower"), (fitted + half).alias("upper"))

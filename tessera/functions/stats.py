"""Statistical tests used on aggregated rows: exact Hardy-Weinberg and Fisher tests,
Student t and normal tail probabilities, and a per-group logistic fit.

Exact tests run once per distinct count tuple (a few thousand at most, since
counts are bounded by the number of samples), as Arrow-batched pandas UDFs.
Tail probabilities call the special functions bundled with Spark through
``java_method``, so they stay on the JVM.
"""

from __future__ import annotations

from math import lgamma

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

REL_TOL = 1e-7


def _lfact(k: np.ndarray) -> np.ndarray:
    return np.array([lgamma(float(x) + 1.0) for x in np.atleast_1d(k)])


def hwe_exact_p(n: int, n_het: int, n_alt_alleles: int) -> float | None:
    """Exact Hardy-Weinberg p-value: total probability of heterozygote counts
    no more likely than the observed one, given n called samples and the
    allele counts (Wigginton, Cutler and Abecasis 2005)."""
    if n is None or n <= 0:
        return None
    a = int(min(n_alt_alleles, 2 * n - n_alt_alleles))
    b = 2 * n - a
    hets = np.arange(a % 2, a + 1, 2)
    logp = (hets * np.log(2.0) + lgamma(n + 1) + lgamma(a + 1) + lgamma(b + 1) - lgamma(2 * n + 1)
            - _lfact((a - hets) // 2) - _lfact(hets) - _lfact((b - hets) // 2))
    p = np.exp(logp - logp.max())
    p /= p.sum()
    obs = p[np.searchsorted(hets, n_het)] if n_het in set(hets.tolist()) else 0.0
    return float(min(1.0, p[p <= obs * (1 + REL_TOL)].sum()))


def fisher_exact_p(a: int, b: int, c: int, d: int) -> float | None:
    """Two-sided Fisher exact p-value of the table [[a, b], [c, d]]: total
    hypergeometric probability of tables with the same margins that are no
    more likely than the observed one."""
    r1, r2, c1 = a + b, c + d, a + c
    n = r1 + r2
    if n == 0:
        return None
    lo, hi = max(0, c1 - r2), min(r1, c1)
    xs = np.arange(lo, hi + 1)
    logp = (lgamma(r1 + 1) + lgamma(r2 + 1) + lgamma(c1 + 1) + lgamma(n - c1 + 1) - lgamma(n + 1)
            - _lfact(xs) - _lfact(r1 - xs) - _lfact(c1 - xs) - _lfact(r2 - c1 + xs))
    p = np.exp(logp)
    obs = p[a - lo]
    return float(min(1.0, p[p <= obs * (1 + REL_TOL)].sum()))


@F.pandas_udf(T.DoubleType())
def hwe_p_udf(n: pd.Series, n_het: pd.Series, n_alt: pd.Series) -> pd.Series:
    return pd.Series([hwe_exact_p(int(a), int(b), int(c)) if pd.notna(a) else None
                      for a, b, c in zip(n, n_het, n_alt)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def fisher_p_udf(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.Series:
    return pd.Series([fisher_exact_p(int(w), int(x), int(y), int(z)) for w, x, y, z in zip(a, b, c, d)],
                     dtype="float64")


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided tail probability of Student's t: I_{dof/(dof+t^2)}(dof/2, 1/2)."""
    x = dof / (dof + t * t)
    p = F.java_method(F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
                      x.cast("double"), (dof / 2).cast("double"), F.lit(0.5))
    return F.when(t.isNotNull() & (dof > 0), p.cast("double"))


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided normal tail probability erfc(|z| / sqrt 2)."""
    p = F.java_method(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"),
                      (F.abs(z) / F.lit(2.0 ** 0.5)).cast("double"))
    return F.when(z.isNotNull(), p.cast("double"))


def logistic_wald(y: np.ndarray, X: np.ndarray, col: int, max_iter: int = 25, tol: float = 1e-8):
    """Newton-Raphson logistic fit; Wald beta and se of column ``col``.

    Returns (beta, se, converged). Separation (fitted probabilities reaching
    0 or 1, or a singular information matrix) counts as not converged.
    """
    beta = np.zeros(X.shape[1])
    for _ in range(max_iter):
        eta = X @ beta
        p = 1.0 / (1.0 + np.exp(-eta))
        w = p * (1 - p)
        if np.any(w < 1e-12):
            return None, None, False
        info = X.T @ (X * w[:, None])
        try:
            step = np.linalg.solve(info, X.T @ (y - p))
        except np.linalg.LinAlgError:
            return None, None, False
        beta = beta + step
        if not np.all(np.isfinite(beta)):
            return None, None, False
        if np.max(np.abs(step)) < tol:
            p = 1.0 / (1.0 + np.exp(-(X @ beta)))
            w = p * (1 - p)
            if np.any(w < 1e-12):
                return None, None, False
            info = X.T @ (X * w[:, None])
            try:
                cov = np.linalg.inv(info)
            except np.linalg.LinAlgError:
                return None, None, False
            se = float(np.sqrt(cov[col, col]))
            if not np.isfinite(se):
                return None, None, False
            return float(beta[col]), se, True
    return None, None, False

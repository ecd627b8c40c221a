"""Least squares over any number of rows from one pass of sums."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"


def least_squares(rows: DataFrame, target: Column, terms: dict[str, Column]) -> DataFrame:
    """(term, coefficient, std_error, n_trips) of ``target`` described by an intercept and ``terms``.

    Spark computes means and covariances, which merge across tasks and stay
    exact for values far from zero; only this small matrix reaches the driver.
    Coefficients are NULL where terms depend on each other linearly or where there
    is no row more than coefficients.
    """
    names = [*terms, "_target"]
    values = rows.select(*(c.cast("double").alias(name) for name, c in {**terms, "_target": target}.items()))
    pairs = [(a, b) for k, a in enumerate(names) for b in names[k:]]
    sums = values.agg(
        F.count("*").alias("n"), *(F.avg(a).alias(f"m{k}") for k, a in enumerate(names)), *(F.covar_pop(a, b).alias(f"c{k}") for k, (a, b) in enumerate(pairs))
    ).first()
    n, k = sums["n"], len(terms)
    found = [(None, None)] * (k + 1)
    if n > k + 1:
        means = np.array([sums[f"m{i}"] for i in range(k + 1)])
        spread = np.zeros((k + 1, k + 1))
        for i, (a, b) in enumerate(pairs):
            spread[names.index(a), names.index(b)] = spread[names.index(b), names.index(a)] = sums[f"c{i}"]
        scale = np.sqrt(np.diag(spread)[:k])
        if scale.all() and np.linalg.matrix_rank(spread[:k, :k] / np.outer(scale, scale), tol=1e-9, hermitian=True) == k:
            inverse = np.linalg.inv(spread[:k, :k] / np.outer(scale, scale)) / np.outer(scale, scale)
            slopes = inverse @ spread[:k, k]
            variance = max(0.0, n * (spread[k, k] - slopes @ spread[:k, k])) / (n - k - 1)
            errors = np.sqrt(variance * np.diag(inverse) / n)
            offset = means[k] - slopes @ means[:k]
            offset_error = np.sqrt(variance * (1 + means[:k] @ inverse @ means[:k]) / n)
            found = [*zip(slopes.tolist(), errors.tolist()), (float(offset), float(offset_error))]
    out = [(name, *own, n) for name, own in zip([*terms, INTERCEPT], found)]
    return rows.sparkSession.createDataFrame(out, "term string, coefficient double, std_error double, n_trips bigint")

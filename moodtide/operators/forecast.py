"""A linear forecast of returns from several score sources, fitted in one pass."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_ridge(rows: DataFrame, predictors: list[str], target: str, penalty: float = 1.0) -> dict[str, float] | None:
    """Weights per predictor and the ``intercept`` that minimise squared errors plus ``penalty`` times squared weights.

    The intercept isn't penalised.  Spark sums the products of all column pairs
    in one aggregation; what reaches the driver is one row, whose size depends
    on the predictors alone.  Null predictors count as 0.  None without rows.
    """
    columns = {**{p: F.coalesce(F.col(p).cast("double"), F.lit(0.0)) for p in predictors}, "intercept": F.lit(1.0), target: F.col(target)}
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    values = list(columns.values())
    sums = rows.agg(*[F.sum(values[i] * values[j]) for i, j in pairs]).first()
    if sums[0] is None:
        return None
    products = np.zeros((len(columns), len(columns)))
    for (i, j), s in zip(pairs, sums, strict=True):
        products[i, j] = products[j, i] = s
    system = products[:-1, :-1] + np.diag([penalty] * len(predictors) + [0.0])
    return dict(zip(columns, np.linalg.solve(system, products[:-1, -1]).tolist()))


def forecast(weights: dict[str, float]) -> Column:
    """The forecast of a row under :func:`fit_ridge` weights."""
    total = F.lit(weights["intercept"])
    for name, weight in weights.items():
        if name != "intercept":
            total = total + F.lit(weight) * F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    return total

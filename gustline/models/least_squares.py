"""Ridge regression on a small number of features, fitted in a single aggregation."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(
    examples: DataFrame,
    features: Sequence[Column],
    target: Column,
    reg_param: float = 0.0,
) -> Column:
    """Fit a linear least-squares model and return its prediction as a column expression.

    The normal equations are aggregated in Spark. Empty input or collinear features yield the minimum-norm
    solution, so the result is always defined.
    """
    sums = examples.agg(
        *(F.sum(left * right) for left in features for right in (*features, target))
    ).first()
    equations = np.array([value or 0.0 for value in sums]).reshape(len(features), -1)
    gram = equations[:, :-1] + reg_param * np.eye(len(features))
    moments = equations[:, -1]
    weights = np.linalg.lstsq(gram, moments, rcond=1e-12)[0]
    return sum(
        feature * float(weight)
        for feature, weight in zip(features, weights, strict=True)
    )

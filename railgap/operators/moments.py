"""Single-pass means and covariances: the sufficient statistics for linear models and PCA."""

import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgap.functions.numbers import has_variation


class Moments(NamedTuple):
    """Row count, column means and population covariance matrix."""

    rows: int
    means: np.ndarray
    covariance: np.ndarray


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of ``columns``, which must not contain nulls. Constant columns have exactly 0 covariance."""
    pairs = itertools.product(columns, repeat=2)
    covariance_exprs = (
        F.when(has_variation(x) & has_variation(y), F.covar_pop(x, y)).otherwise(0.0)
        for x, y in pairs
    )
    row_count, means, covariances = df.agg(
        F.count("*"), F.array(*map(F.avg, columns)), F.array(*covariance_exprs)
    ).first()
    return Moments(
        row_count,
        np.array(means, dtype=float),
        np.reshape(covariances, (len(columns), -1)),
    )

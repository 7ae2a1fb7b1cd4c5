"""Linear regression on a few columns, from one aggregate over all rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Directions with less than this part of the standardised columns' variance only repeat other columns.
LEAST_VARIANCE = 1e-10


@dataclass(frozen=True)
class LinearFit:
    """``label`` = ``label_mean`` + Σ ``slopes[c]`` · (c − ``means[c]``)."""
    label_mean: float
    means: dict[str, float]
    slopes: dict[str, float]

    def expected(self) -> Column:
        """The fitted value of a row; null when one of its columns is."""
        return sum(((F.col(c) - self.means[c]) * self.slopes[c] for c in self.means), F.lit(self.label_mean))


def least_squares(rows: DataFrame, columns: list[str], label: str) -> LinearFit | None:
    """Ordinary least squares of ``label`` on ``columns``, with intercept; None without rows.

    Rows with a null take no part.  Only means and covariances reach the
    driver.  Columns are standardised first, so their units don't matter.
    Constant columns get slope 0, and columns that depend on each other share
    their slope, which leaves the fitted values unique.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    row = rows.dropna(subset=[*columns, label]).agg(
        F.avg(label).alias("label"), *(F.avg(c).alias(f"mean {c}") for c in columns),
        *(F.covar_pop(a, b).alias(f"{a} {b}") for a, b in pairs), *(F.covar_pop(c, label).alias(f"label {c}") for c in columns)).first()
    if row["label"] is None:
        return None
    variance = np.array([row[f"{c} {c}"] for c in columns])
    means = np.array([row[f"mean {c}"] for c in columns])
    # a spread this small beside the values themselves is rounding
    varies = variance > (1e-12 * np.abs(means)) ** 2
    scale = np.where(varies, np.sqrt(np.where(varies, variance, 1.0)), np.inf)
    together = np.zeros((len(columns), len(columns)))
    for a, b in pairs:
        i, j = columns.index(a), columns.index(b)
        together[i, j] = together[j, i] = row[f"{a} {b}"] / scale[i] / scale[j]
    with_label = np.array([row[f"label {c}"] for c in columns]) / scale
    slopes = np.linalg.pinv(together, rcond=LEAST_VARIANCE, hermitian=True) @ with_label / scale
    return LinearFit(float(row["label"]), dict(zip(columns, means.tolist())), dict(zip(columns, slopes.tolist())))

"""A generative model of noisy voters.

Each row has a hidden class, 0 or 1, and voters that fire or abstain; only a
voter that fires is evidence.  How often a voter fires in either class is estimated by expectation maximisation:
the rows' class probabilities and the voters' rates are computed in turn from
each other.  Voters that say the same thing would be counted several times, so
their correlation within the classes is estimated too, and each voter's
evidence is divided by the number of voters it repeats.
"""

from __future__ import annotations

import numpy as np


def _correlation(votes: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted correlation between voters."""
    total = max(weight.sum(), 1e-9)
    centred = votes - weight @ votes / total
    shared = (centred * weight[:, None]).T @ centred / total
    spread = np.sqrt(np.maximum(np.diag(shared), 1e-9))
    return shared / np.outer(spread, spread)


def posterior_labels(votes: np.ndarray, start: np.ndarray, rows: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Probability of class 1 for each row.

    ``votes`` has a row of zeros and ones per row, ``start`` the first guess
    of the class probabilities, which also sets the share of class 1, and ``rows`` how many rows of the whole each
    one stands for.
    """
    votes = votes.astype(float)
    positive = start.astype(float)
    share = np.log((positive @ rows + 1) / ((1 - positive) @ rows + 1))
    for _ in range(rounds):
        one, zero = positive * rows, (1 - positive) * rows
        fires = [(w @ votes + 0.01) / (w.sum() + 0.02 + 1e-9) for w in (zero, one)]
        same = np.maximum(_correlation(votes, zero), 0) ** 2 * zero.sum() + np.maximum(_correlation(votes, one), 0) ** 2 * one.sum()
        repeats = np.maximum(1.0, (same / rows.sum()).sum(1))
        odds = share + votes @ ((np.log(fires[1]) - np.log(fires[0])) / repeats)
        positive = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return positive


def fit_linear(features: np.ndarray, labels: np.ndarray, rows: np.ndarray, penalty: float = 0.05, rounds: int = 30) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last weight is the intercept."""
    inputs = np.hstack([features.astype(float), np.ones((len(features), 1))])
    ridge = np.full(inputs.shape[1], penalty)
    ridge[-1] = 1e-6
    weights = np.zeros(inputs.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (rows * (labels - chance)) - ridge * weights
        curve = (inputs * (rows * np.maximum(chance * (1 - chance), 1e-6))[:, None]).T @ inputs + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return weights

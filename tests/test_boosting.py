"""Tuning of boosted trees: fold medians against numpy, and the report's laws."""

from __future__ import annotations

import random

import numpy as np

from heatlens.operators.model import NO_FOLD, fold_imputers


def test_each_fold_is_filled_with_medians_of_the_others(spark):
    rnd = random.Random(3)
    rows = [(i % 3, rnd.choice([None, rnd.random()]), float(i) if i % 3 else None, None) for i in range(40)]
    got = fold_imputers(spark.createDataFrame(rows, "fold int, a double, b double, c double"), ["a", "b", "c"], 3)
    assert sorted(got) == [NO_FOLD, 0, 1, 2]
    for held, imputer in got.items():
        kept = [r for r in rows if r[0] != held]
        want = [np.median([r[i] for r in kept if r[i] is not None]) for i in (1, 2)]
        assert np.allclose(imputer.getOrDefault(imputer.values), [*want, 0.0])

"""Exact and approximate quantiles against numpy on small groups."""

from __future__ import annotations

import numpy as np
import pytest

from heatlens.operators.quantiles import approx_rank_quantiles, exact_quantiles

QS = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]


def _groups():
    rng = np.random.default_rng(7)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 37), ("d", 200)):
        vals = rng.normal(size=n).round(3)
        rows += [(g, float(v)) for v in vals]
    rows += [("c", None), ("e", None)]
    # repeated values
    rows += [("f", 2.0)] * 5 + [("f", 1.0)]
    return rows


def test_quantiles_match_numpy(spark):
    rows = _groups()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["q"]): r["quantile"] for r in exact_quantiles(df, ["g"], "v", QS).collect()}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        for q in QS:
            if not vals:
                assert (g, q) not in got
            else:
                assert got[(g, q)] == pytest.approx(float(np.quantile(vals, q)), abs=1e-9)


def test_approx_quantiles_rank_error(spark):
    vals = list(range(1000))
    df = spark.createDataFrame([("x", float(v)) for v in vals], "g string, v double")
    got = approx_rank_quantiles(df, ["g"], "v", [0.1, 0.5, 0.9], accuracy=100).collect()
    for r in got:
        rank = vals.index(int(r["value"])) + 1
        assert abs(rank - r["q"] * 1000) <= 1000 / 100 + 1

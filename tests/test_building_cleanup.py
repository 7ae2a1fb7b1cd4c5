"""Building clean-up against numpy and plain Python."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest

from heatlens.functions.projection import lcc_2263_xy
from heatlens.plans.buildings import CLEAN_COLUMNS, fit_caps_and_medians, prepare_buildings


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 900])
def test_caps_and_medians(spark, size):
    rnd = random.Random(size)
    values = [rnd.uniform(0, 100) for _ in range(size)]
    rows = [(v, None if i % 2 else v) for i, v in enumerate(values)] + [(None, None)]
    got = fit_caps_and_medians(spark.createDataFrame(rows, "heightroof double, groundelev double"))
    for at, column in enumerate(("heightroof", "groundelev")):
        known = [r[at] for r in rows if r[at] is not None]
        assert got[column]["non_null"] == len(known)
        if not known:
            assert got[column]["q999"] is None and got[column]["median_capped"] is None
            continue
        cap = np.quantile(known, 0.999)
        assert got[column]["q999"] == pytest.approx(cap) and got[column]["median_raw"] == pytest.approx(np.median(known))
        assert got[column]["median_capped"] == pytest.approx(np.median(np.minimum(known, cap)))


def test_clean_buildings_follow_their_source(spark, data_root, tmp_path):
    data = str(data_root / "odd")
    source = {r.feature_id: r for r in spark.read.parquet(f"{data}/footprints.parquet").collect()}
    clean = prepare_buildings(spark, data, str(tmp_path))
    rows = clean.collect()
    assert clean.columns == CLEAN_COLUMNS and sorted(r.feature_id for r in rows) == sorted(source)

    def number(text):
        try:
            return float(text)
        except (TypeError, ValueError):
            return None

    for column in ("heightroof", "groundelev"):
        known = [v for v in (number(r[column]) for r in source.values()) if v is not None]
        cap = np.quantile(known, 0.999)
        gap = np.median(np.minimum(known, cap))
        for r in rows:
            v = number(source[r.feature_id][column])
            assert r[column] == pytest.approx(gap if v is None else min(v, cap))
    for r in rows:
        shape = json.loads(source[r.feature_id].geometry)
        parts = [shape["coordinates"]] if shape["type"] == "Polygon" else shape["coordinates"]
        area = 0.0
        for part in parts:
            for i, ring in enumerate(part):
                x, y = np.array([lcc_2263_xy(*p[:2]) for p in ring]).T
                x, y = x - x[0], y - y[0]
                size = abs((x * np.roll(y, -1) - np.roll(x, -1) * y).sum()) / 2
                area += -size if i else size
        assert r.calculated_area_sqm == pytest.approx(0.092903 * area, rel=1e-6, abs=1e-6)

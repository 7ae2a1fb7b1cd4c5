"""Checks of the heat model: the heat map, importances, left-out sources and feature drift."""

from __future__ import annotations

import math

import numpy as np
import pytest

from heatlens.operators import model as ml
from heatlens.plans import model_checks

FEATURES = ["b01", "b06", "ndvi"]


def test_a_forest_of_few_rows_stays_within_its_labels(spark):
    """Of three rows, one bootstrap sample in twenty is empty."""
    rows = spark.createDataFrame([(i, float(i), 1.0, None, 1.0 + i / 100) for i in range(3)],
                                 "reading_id long, b01 double, b06 double, ndvi double, uhi_index double")
    fitted = ml.fit_forest(ml.training_partitions(rows, "reading_id"), FEATURES, "uhi_index")
    assert all(0.9999 < r.prediction < 1.0201 for r in fitted.transform(rows).collect())


def test_importances_are_shares(spark, data_root, monkeypatch):
    """A refit with the seed of the saved forest is that forest."""
    folder = str(data_root / "sf0.01")
    found = model_checks.forest_feature_importance(spark, folder).toPandas()
    assert sorted(found["feature"]) == FEATURES
    for column in ("importance", "refit_mean"):
        assert found[column].sum() == pytest.approx(1) and (found[column] >= 0).all()
    assert found["refit_std"].between(0, 0.1, inclusive="neither").all()
    monkeypatch.setattr(model_checks, "REFIT_SEEDS", [ml.FOREST_SEED])
    for row in model_checks.forest_feature_importance(spark, folder).collect():
        assert row.refit_mean == pytest.approx(row.importance)


def test_the_same_cells_are_held_out_for_every_source(spark, tiny, tmp_path):
    found = model_checks.feature_source_ablation(spark, tiny, str(tmp_path)).toPandas().set_index("left_out")
    cells = spark.read.parquet(str(tmp_path / "cells")).toPandas()
    assert (cells["split"] == "test").sum() == math.ceil(0.3 * len(cells)) and cells["cell"].is_unique
    assert found["n_features"].to_dict() == {"none": 10, "satellite": 7, "surface temperature": 9, "buildings": 8, "water": 9, "weather": 7}
    assert found["n_train"].nunique() == found["n_test"].nunique() == 1
    assert np.allclose(found["r2_loss"], found.loc["none", "r2"] - found["r2"])


def test_drift_equals_a_count_of_every_value(spark):
    draw = np.random.default_rng(3)
    train = [(float(v), 5.0, None) for v in draw.integers(0, 40, 500)] + [(None, 5.0, None)]
    sites = [(float(v), 6.0, 1.0) for v in draw.integers(10, 60, 300)]
    schema = "b01 double, b06 double, ndvi double"
    found = {r.feature: r for r in model_checks.feature_drift(
        spark.createDataFrame(train, schema), spark.createDataFrame(sites, schema), FEATURES).collect()}
    a, b = np.array([r[0] for r in train[:-1]]), np.array([r[0] for r in sites])
    got = found["b01"]
    assert (got.n_train, got.n_sites) == (500, 300)
    assert got.mean_shift == pytest.approx((b.mean() - a.mean()) / a.std())
    assert got.ks == pytest.approx(max(abs((a <= v).mean() - (b <= v).mean()) for v in range(60)))
    assert got.outside_share == pytest.approx(((b < a.min()) | (b > a.max())).mean())
    assert found["b06"][1:] == (501, 300, 1.0, 1.0, 1.0)
    assert found["ndvi"][1:] == (0, 300, None, None, None)

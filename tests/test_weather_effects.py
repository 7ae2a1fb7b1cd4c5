"""The heat index without the weather's influence, and the regression behind it."""

from __future__ import annotations

import numpy as np
import pytest

from heatlens.operators.regression import least_squares
from heatlens.plans import weather


def test_fitted_values_equal_numpy_even_with_dependent_columns(spark):
    draw = np.random.default_rng(1)
    wind, sun = draw.normal(3, 1, 200), draw.normal(700, 40, 200)
    columns = {"wind": wind, "sun": sun, "sun in kilowatts": sun / 1000, "constant": np.full(200, 0.1)}
    y = 1 + 0.01 * wind - 0.0001 * sun + draw.normal(0, 0.01, 200)
    rows = [(*map(float, r), float(v)) for r, v in zip(np.column_stack(list(columns.values())), y)] + [(None, 1.0, 1.0, 1.0, 50.0)]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` double" for c in [*columns, "y"]))
    got = [r[0] for r in df.where("wind is not null").select(least_squares(df, list(columns), "y").expected()).collect()]
    design = np.column_stack([np.ones(200), wind, sun])
    assert got == pytest.approx(design @ np.linalg.lstsq(design, y, rcond=None)[0], rel=1e-9)
    assert least_squares(df.where("false"), list(columns), "y") is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_adjusted_readings_no_longer_follow_the_weather(spark, data_root, folder):
    path = str(data_root / folder)
    found = weather.weather_normalised_uhi(spark, path).toPandas().set_index("reading_id")
    matched = weather.weather_at_readings(spark, path).toPandas().set_index("reading_id")
    assert found.index.is_unique and found["uhi_index"].notna().all() and set(found.index) <= set(matched.index)
    measures = matched.loc[found.index, weather.NORMALISED_MEASURES]
    complete = measures.notna().all(axis=1)
    assert complete.any() and (found["uhi_adjusted"].notna() == complete).all() and (found["uhi_expected"].notna() == complete).all()
    found, measures = found[complete], measures[complete]
    assert found["uhi_adjusted"].mean() == pytest.approx(found["uhi_index"].mean())
    for name in measures:
        assert np.cov(found["uhi_adjusted"], measures[name])[0, 1] == pytest.approx(0, abs=1e-9 * max(1.0, measures[name].std()))

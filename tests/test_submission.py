"""Predictions for scoring sites from all sources."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
import pytest

from heatlens.operators import model as ml
from heatlens.plans import submission
from heatlens.plans.points import knn_uhi_at_sites
from heatlens.plans.readings import located_readings
from heatlens.sources.tables import read_table


def test_every_site_is_predicted_and_exported(spark, data_root, tmp_path):
    path = str(data_root / "sf0.01")
    found = submission.score_sites_all_sources(spark, path, str(tmp_path)).toPandas()
    sites = read_table(spark, path, "score_sites").toPandas()
    assert sorted(found["site_id"]) == sorted(sites["site_id"]) and found["uhi_index"].notna().all()
    assert found.groupby(["longitude", "latitude"])["uhi_index"].nunique().max() == 1
    near = knn_uhi_at_sites(spark, path).toPandas()
    assert found.merge(near, on="site_id")[["uhi_index", "uhi_knn"]].corr().iloc[0, 1] > 0
    table = pd.concat(pd.read_csv(f) for f in sorted(Path(tmp_path, "submission").glob("part-*.csv")))
    assert list(table.columns) == ["Longitude", "Latitude", "UHI Index"]
    assert table["UHI Index"].tolist() == pytest.approx(found.sort_values("site_id")["uhi_index"].tolist())
    again = ml.load_pipeline(f"{tmp_path}/model").transform(spark.createDataFrame(found[["site_id", *submission.PLACE_FEATURES]].head(5)))
    assert again.count() == 5


def test_without_readings_sites_stay_unpredicted(spark, tiny, tmp_path, monkeypatch):
    none = located_readings(spark, tiny, require_label=True).where("false")
    monkeypatch.setattr(submission, "located_readings", lambda *_, **__: none)
    found = submission.score_sites_all_sources(spark, tiny, str(tmp_path)).toPandas()
    assert len(found) and found["uhi_index"].isna().all()

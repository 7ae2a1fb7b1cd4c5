"""The full submission: every scoring site predicted from all sources that don't need a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens import session
from heatlens.operators import model as ml
from heatlens.plans import points
from heatlens.plans.readings import located_readings, projected_sites
from heatlens.plans.training import sampled_features
from heatlens.sources.sinks import write_template_csv
from heatlens.sources.stored import written

PLACE_FEATURES = ["b01", "b06", "ndvi", "lst", "n_buildings", "area_sqm", "water_distance_m"]


def place_features(spark: SparkSession, data_dir: str, places: DataFrame, key: str) -> DataFrame:
    """``places`` (``key``, ``x_ft``, ``y_ft`` and other columns) with satellite, temperature, building and water features."""
    places = written(places, "places")
    spots = places.select(key, F.col("x_ft").alias("x"), F.col("y_ft").alias("y"))
    sampled = points.lst_at(spark, data_dir, sampled_features(spark, data_dir, places).drop("px_row", "px_col"))
    return (sampled.join(points.buildings_near(spark, data_dir, spots, key), key)
            .join(points.water_distance(spark, data_dir, spots, key), key).select(*places.columns, *PLACE_FEATURES))


def score_sites_all_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict the heat index of every scoring site from satellite, temperature, building and water data together.

    A forest is fitted on all labelled readings and saved in ``out_dir`` with
    its medians and scaling, beside the predictions as a CSV with header
    ``Longitude,Latitude,UHI Index`` in site order.  Readings and sites pass
    through the same steps in one go, so buildings and water are read once.
    The features are returned as measured, with their gaps.  Without labelled
    readings there is no model, and predictions are null.
    """
    out_dir = out_dir or session.fresh_dir(spark, "score_sites_all_sources")

    def place(source: str, key: str) -> list[F.Column]:
        return [F.struct(F.lit(source).alias("source"), F.col(key).alias("id")).alias("place"), "longitude", "latitude", "x_ft", "y_ft"]

    readings = located_readings(spark, data_dir, require_label=True).select(*place("reading", "reading_id"), "uhi_index")
    sites = projected_sites(spark, data_dir).select(*place("site", "site_id"), F.lit(None).cast("double").alias("uhi_index"))
    both = written(place_features(spark, data_dir, readings.unionByName(sites), "place"), "place-features")
    labelled = both.where("place.source = 'reading'").select(F.col("place.id").alias("reading_id"), *PLACE_FEATURES, "uhi_index")
    measured = both.where("place.source = 'site'").select(
        F.col("place.id").alias("site_id"), "longitude", "latitude", F.struct(*PLACE_FEATURES).alias("measured"), *PLACE_FEATURES)
    if labelled.isEmpty():
        predicted = measured.withColumn("prediction", F.lit(None).cast("double"))
    else:
        fitted = ml.fit_forest(ml.training_partitions(labelled, "reading_id"), PLACE_FEATURES, "uhi_index")
        fitted.write().overwrite().save(f"{out_dir}/model")
        predicted = fitted.transform(measured)
    scored = written(predicted.select("site_id", "longitude", "latitude", "measured.*", F.col("prediction").alias("uhi_index")), "scored-sites")
    write_template_csv(scored, f"{out_dir}/submission", "site_id", {"longitude": "Longitude", "latitude": "Latitude", "uhi_index": "UHI Index"})
    return scored

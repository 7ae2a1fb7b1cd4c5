"""What drives the heat model, and how far its training data carries."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens import session
from heatlens.functions.spectral import ndvi
from heatlens.operators import catalog
from heatlens.operators import model as ml
from heatlens.operators.ordering import running_totals
from heatlens.operators.profile import to_long
from heatlens.plans.features import feature_table_all_sources
from heatlens.plans.model import LABEL, MODEL_FEATURES, saved_model, site_features
from heatlens.plans.points import points_in_scenes
from heatlens.plans.rasters import usable
from heatlens.plans.readings import projected_sites
from heatlens.plans.targets import labelled_located, map_cell
from heatlens.plans.training import training_table
from heatlens.sources.stored import written
from heatlens.sources.tables import read_table

REFIT_SEEDS = [43, 44, 45, 46, 47]
# Features by the data source they come from.
SOURCES = {
    "satellite": ["b01", "b06", "ndvi"],
    "surface temperature": ["lst"],
    "buildings": ["n_buildings", "area_sqm"],
    "water": ["water_distance_m"],
    "weather": ["air_temp_c", "wind_speed_ms", "solar_flux_wm2"],
}
# Forests fitted side by side.
PARALLEL_FITS = 4


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each feature in the saved forest, and its spread over refits with other seeds."""
    fitted, split = saved_model(spark, data_dir)
    at = next(i for i, stage in enumerate(fitted.stages) if isinstance(stage, RandomForestRegressionModel))
    train = ml.training_partitions(split.where(F.col("split") == "train"), "reading_id")
    for stage in fitted.stages[:at]:
        train = stage.transform(train)
    train, _ = ml.around_mean(train, LABEL)
    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        refits = list(pool.map(lambda seed: ml.heat_forest(LABEL, seed=seed).fit(train), REFIT_SEEDS))
    rows = [(feature, float(fitted.stages[at].featureImportances[i]), [float(r.featureImportances[i]) for r in refits])
            for i, feature in enumerate(MODEL_FEATURES)]
    table = spark.createDataFrame(rows, "feature string, importance double, refits array<double>")
    return table.select("feature", "importance", F.explode("refits").alias("refit")).groupBy("feature", "importance").agg(
        F.avg("refit").alias("refit_mean"), F.stddev_samp("refit").alias("refit_std"))


def feature_source_ablation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """R² on unseen map cells with all data sources, and with each one left out.

    Three tenths of the cells are held out with all their readings, the same
    ones for every model; they are kept in ``out_dir``.
    """
    out_dir = out_dir or session.fresh_dir(spark, "feature_source_ablation")
    cells = labelled_located(spark, data_dir).select("reading_id", F.concat_ws(" ", *map_cell()).alias("cell"))
    rows = written(feature_table_all_sources(spark, data_dir).join(cells, "reading_id"), "ablation-rows")
    ml.exact_split(rows.select("cell").distinct(), "cell").write.mode("overwrite").parquet(f"{out_dir}/cells")
    rows = ml.training_partitions(rows.join(spark.read.parquet(f"{out_dir}/cells"), "cell"), "reading_id")
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    n_train, n_test = train.count(), test.count()

    def score(left_out: str) -> tuple[str, int, float | None]:
        features = [f for source, names in SOURCES.items() if source != left_out for f in names]
        if not n_train:
            return left_out, len(features), None
        found = ml.fit_forest(train, features, LABEL).transform(test)
        return left_out, len(features), ml.r2_by_group(found, LABEL, "split").first()["r2"]

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        scores = list(pool.map(score, ["none", *SOURCES]))
    whole = scores[0][2]
    result = [(name, n, n_train, n_test, r2, None if r2 is None else whole - r2) for name, n, r2 in scores]
    return spark.createDataFrame(result, "left_out string, n_features int, n_train bigint, n_test bigint, r2 double, r2_loss double")


def campaign_feature_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far features and predictions at the scoring sites move when another clear scene is used.

    The saved model predicts every site from each matching Sentinel-2 scene
    that shows it free of clouds, beside the scene the model was trained on.
    """
    catalogue = read_table(spark, data_dir, "scenes")
    scenes, base = catalog.gridded_scenes(catalogue, "sentinel"), catalog.chosen_scene(catalogue, "sentinel")
    if base is None or base.grid is None:
        return scenes.select("scene_id", "acquired_at", F.lit(0).cast("bigint").alias("n_sites"),
                             *(F.lit(None).cast("double").alias(c) for c in (
                                 "b01_shift", "b06_shift", "ndvi_shift", "mean_diff", "max_diff", "base_std")))
    pixels = read_table(spark, data_dir, "sentinel_pixels").where(usable()).select(
        "scene_id", "px_row", "px_col", F.struct("b01", "b06", ndvi("b08", "b04").alias("ndvi")).alias("seen"))
    sites = points_in_scenes(projected_sites(spark, data_dir).select("site_id", "x_ft", "y_ft"), scenes.select("scene_id", "grid"))
    seen = pixels.join(written(sites, "site-pixels"), ["scene_id", "px_row", "px_col"]).select("site_id", "scene_id", "seen")
    fitted, _ = saved_model(spark, data_dir)
    predicted = written(ml.with_prediction(fitted, seen, "heat", {c: F.col(f"seen.{c}") for c in MODEL_FEATURES}), "site-predictions")
    of_base = predicted.where(F.col("scene_id") == base.scene_id).select("site_id", F.col("seen").alias("base"), F.col("heat").alias("base_heat"))
    moved = F.abs(F.col("heat") - F.col("base_heat"))
    found = predicted.join(of_base, "site_id").groupBy("scene_id").agg(
        F.count("*").alias("n_sites"), *(F.avg(F.abs(F.col(f"seen.{c}") - F.col(f"base.{c}"))).alias(f"{c}_shift") for c in MODEL_FEATURES),
        F.avg(moved).alias("mean_diff"), F.max(moved).alias("max_diff"), F.stddev_pop("base_heat").alias("base_std"))
    return scenes.select("scene_id", "acquired_at").join(found, "scene_id", "left").withColumn(
        "n_sites", F.coalesce("n_sites", F.lit(0)).cast("bigint"))


def feature_drift(train: DataFrame, sites: DataFrame, features: list[str]) -> DataFrame:
    """Compare the distribution of each feature at ``sites`` with that of ``train``; nulls are skipped.

    ``ks`` is the two-sample Kolmogorov-Smirnov distance.  Equal values are
    counted before they are sorted, and no task holds a whole feature.
    """
    def values(rows: DataFrame, in_train: int) -> DataFrame:
        return to_long(rows, features).where(F.col("value").isNotNull()).select(
            F.col("column").alias("feature"), "value", F.lit(in_train).alias("train"), F.lit(1 - in_train).alias("site"))

    both = written(values(train, 1).unionByName(values(sites, 0)), "drift-values")
    of_train, of_site = F.when(F.col("train") == 1, F.col("value")), F.when(F.col("site") == 1, F.col("value"))
    sums = both.groupBy("feature").agg(
        F.sum("train").alias("n_train"), F.sum("site").alias("n_sites"), F.min(of_train).alias("low"), F.max(of_train).alias("high"),
        F.avg(of_train).alias("mean"), F.stddev_pop(of_train).alias("spread"), F.avg(of_site).alias("site_mean"))
    counts = both.groupBy("feature", "value").agg(F.sum("train").alias("train"), F.sum("site").alias("site"))
    at_most = running_totals(counts.withColumn("here", F.col("site")), "feature", "value", ["train", "site"])
    outside = ~F.col("value").between(F.col("low"), F.col("high"))
    gaps = at_most.join(sums, "feature").groupBy("feature").agg(
        F.max(F.abs(F.try_divide("train", "n_train") - F.try_divide("site", "n_sites"))).alias("ks"),
        F.try_divide(F.sum(F.when(outside, F.col("here")).otherwise(0)), F.first("n_sites")).alias("outside_share"))
    names = train.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    known = (F.col("n_train") > 0) & (F.col("n_sites") > 0)
    shift = (F.col("site_mean") - F.col("mean")) / F.when(F.col("spread") > 0, F.col("spread")).otherwise(1.0)
    return names.join(sums, "feature", "left").join(gaps, "feature", "left").select(
        "feature", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_train", "n_sites")],
        *[F.when(known, value).alias(name) for name, value in
          (("mean_shift", shift), ("ks", F.col("ks")), ("outside_share", F.col("outside_share")))])


def score_sites_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the features at the scoring sites sit from those the model learned from."""
    return feature_drift(training_table(spark, data_dir), site_features(spark, data_dir), MODEL_FEATURES)

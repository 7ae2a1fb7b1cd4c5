"""Building footprints: typing, reprojection, area, outlier caps and gaps.

The export holds every attribute as text and the outline as GeoJSON.  The
clean-up converts four attributes to numbers, projects every vertex to
EPSG:2263 feet, measures the planar area, caps heights and elevations at
their 0.999 quantile and fills their gaps with the median of the capped
values.  The caps and medians are two scalars per column, fitted together and
applied as literals in a single projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens import session
from heatlens.functions import geometry
from heatlens.functions.parsing import parse_decimal, parse_modified_date
from heatlens.functions.projection import METRES_PER_US_FOOT
from heatlens.operators import profile
from heatlens.operators.quantiles import approx_rank_quantiles, exact_quantiles
from heatlens.sources.stored import written
from heatlens.sources.tables import FOOTPRINT_TEXT_COLUMNS, read_table

# Square feet to square metres, as used for building areas.
SQFT_TO_SQM = 0.092903
NUMERIC_COLUMNS = ["shape_area", "heightroof", "cnstrct_yr", "groundelev"]
CAPPED_COLUMNS = ["heightroof", "groundelev"]
CAP_QUANTILE = 0.999
CLEAN_COLUMNS = ["feature_id", "shape_area", "heightroof", "groundelev",
                 "calculated_area_sqm", "geometry"]


def typed_footprints(footprints: DataFrame) -> DataFrame:
    """Numbers from text for the four numeric attributes; other columns unchanged."""
    return footprints.withColumns({c: parse_decimal(c) for c in NUMERIC_COLUMNS})


def fit_caps_and_medians(typed: DataFrame, columns=CAPPED_COLUMNS) -> dict[str, dict]:
    """Per column: non-null count, 0.999 quantile, raw median, capped median.

    One exact-quantile run over the long view of the columns; the result is a
    handful of scalars, so it is brought to the driver.
    """
    long = profile.to_long(typed, list(columns))
    found = {(r["column"], r["q"]): r["quantile"] for r in exact_quantiles(long, ["column"], "value", [CAP_QUANTILE, 0.5]).collect()}
    counts = {r["column"]: r for r in long.groupBy("column").agg(F.count("value").alias("n"), F.min("value").alias("least")).collect()}
    fitted = {}
    for c in columns:
        cap, median, n = found.get((c, CAP_QUANTILE)), found.get((c, 0.5)), counts[c]["n"] if c in counts else 0
        # the cap lies above the middle values, except the larger one of two
        capped = (counts[c]["least"] + cap) / 2 if n == 2 else median
        fitted[c] = {"non_null": n, "q999": cap, "median_raw": median, "median_capped": capped}
    return fitted


def clean_buildings(footprints: DataFrame, fitted: dict[str, dict] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """The clean building table: typed, projected, measured, capped and filled; ``keep`` names further columns."""
    typed = typed_footprints(footprints)
    fitted = fitted or fit_caps_and_medians(typed)
    cols = {}
    for c in CAPPED_COLUMNS:
        q, m = fitted[c]["q999"], fitted[c]["median_capped"]
        v = F.col(c)
        if q is not None:
            v = F.when(v > F.lit(q), F.lit(q)).otherwise(v)
        if m is not None:
            v = F.coalesce(v, F.lit(m))
        cols[c] = v
    projected = geometry.project_polygons(geometry.parse_geojson_polygons("geometry"))
    cols["geometry"] = projected
    out = typed.withColumns(cols).withColumn(
        "calculated_area_sqm", F.lit(SQFT_TO_SQM) * geometry.polygon_area("geometry"))
    return out.select(*CLEAN_COLUMNS, *keep)


def prepare_buildings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean building footprints, written as a table and read back."""
    out_dir = out_dir or session.fresh_dir(spark, "prepare_buildings")
    clean_buildings(read_table(spark, data_dir, "footprints")).write.mode("overwrite").parquet(
        f"{out_dir}/buildings")
    return spark.read.parquet(f"{out_dir}/buildings")


def building_outlines(footprints: DataFrame) -> DataFrame:
    """``feature_id`` and projected ``geometry`` of the buildings with an area, for jobs that need no cleaned attributes."""
    projected = footprints.select("feature_id", geometry.project_polygons(geometry.parse_geojson_polygons("geometry")).alias("geometry"))
    return written(projected, "building-outlines").where(geometry.polygon_area("geometry") != 0)


def building_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean buildings with non-zero area at their area centroid (EPSG:2263 feet)."""
    clean = clean_buildings(read_table(spark, data_dir, "footprints")).select(
        "feature_id", "calculated_area_sqm", "heightroof", "geometry")
    # written, as a filter on the area would otherwise read and project every outline once more
    return (written(clean, "measured-buildings").where(F.col("calculated_area_sqm") != 0)
            .withColumn("_c", geometry.polygon_centroid("geometry"))
            .select("feature_id", "calculated_area_sqm", "heightroof",
                    F.col("_c.x").alias("cx"), F.col("_c.y").alias("cy")))


def building_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The caps and medians the clean-up uses, per capped attribute."""
    fitted = fit_caps_and_medians(typed_footprints(read_table(spark, data_dir, "footprints")))
    rows = [(c, fitted[c]["non_null"], fitted[c]["q999"], fitted[c]["median_raw"],
             fitted[c]["median_capped"]) for c in CAPPED_COLUMNS]
    return spark.createDataFrame(
        rows, "column string, non_null bigint, q999 double, median_raw double, median_capped double")


def describe_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the numeric attributes right after conversion."""
    return profile.describe(typed_footprints(read_table(spark, data_dir, "footprints")),
                            NUMERIC_COLUMNS)


def null_counts_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column after numeric and date conversion."""
    typed = typed_footprints(read_table(spark, data_dir, "footprints")).withColumn(
        "lstmoddate", parse_modified_date("lstmoddate"))
    return profile.null_counts(typed)


def approx_height_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate height and elevation quantiles with a 0.01 % rank error."""
    qs = [0.5, 0.9, 0.99, 0.999]
    typed = typed_footprints(read_table(spark, data_dir, "footprints"))
    long = profile.to_long(typed, CAPPED_COLUMNS)
    found = approx_rank_quantiles(long, ["column"], "value", qs)
    grid = spark.createDataFrame([(c, q) for c in CAPPED_COLUMNS for q in qs],
                                 "column string, quantile double")
    return grid.join(found.withColumnRenamed("q", "quantile"), ["column", "quantile"], "left")


def copy_key(df: DataFrame, columns=FOOTPRINT_TEXT_COLUMNS) -> F.Column:
    """A 256-bit digest of the attribute columns as stored (nulls distinct from text).

    Grouping on the digest instead of sixteen long text columns keeps the
    shuffle small; JSON serialisation keeps null and empty text apart.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def dedup_footprints(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One canonical row per building; copies exported under new ids are removed.

    The kept rows (all columns) are written; the result lists each kept id
    with the size of its group of copies.
    """
    out_dir = out_dir or session.fresh_dir(spark, "dedup_footprints")
    fp = read_table(spark, data_dir, "footprints")
    groups = fp.withColumn("_k", copy_key(fp)).groupBy("_k").agg(
        F.min_by(F.struct(*fp.columns), F.col("feature_id")).alias("_row"),
        F.count("*").alias("n_copies"))
    kept = groups.select("_row.*", "n_copies")
    kept.write.mode("overwrite").parquet(f"{out_dir}/footprints")
    return spark.read.parquet(f"{out_dir}/footprints").select(
        "feature_id", F.col("n_copies").cast("bigint"))


def footprint_geometry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per footprint: type, part/ring/vertex counts, ring validity, winding, copies."""
    fp = read_table(spark, data_dir, "footprints")
    keyed = fp.select("feature_id", "geometry", copy_key(fp).alias("_k"))
    first = keyed.groupBy("_k").agg(F.min("feature_id").alias("_first"))
    checked = keyed.join(first, "_k").select(
        "feature_id", geometry.geojson_type("geometry").alias("_gt"),
        geometry.parse_geojson_polygons("geometry").alias("_p"),
        F.when(F.col("_first") < F.col("feature_id"), F.col("_first")).alias("copy_of"))
    p = F.col("_p")
    ok = p.isNotNull()
    return checked.select(
        "feature_id",
        F.when(ok, F.col("_gt")).alias("geom_type"),
        F.when(ok, geometry.count_parts(p)).cast("int").alias("n_parts"),
        F.when(ok, geometry.count_rings(p)).cast("int").alias("n_rings"),
        F.when(ok, geometry.count_vertices(p)).cast("int").alias("n_vertices"),
        F.when(ok, geometry.rings_valid(p)).alias("rings_valid"),
        F.when(ok, geometry.shell_clockwise(p)).alias("shell_clockwise"),
        "copy_of")


def building_morphology_cells(spark: SparkSession, data_dir: str,
                              cell_ft: float = 500.0) -> DataFrame:
    """Urban form per square map cell (EPSG:2263 feet): count, area, volume, heights."""
    b = building_points(spark, data_dir)
    return b.groupBy(F.floor(F.col("cx") / cell_ft).cast("bigint").alias("cell_x"),
                     F.floor(F.col("cy") / cell_ft).cast("bigint").alias("cell_y")).agg(
        F.count("*").alias("n_buildings"),
        F.sum("calculated_area_sqm").alias("area_sqm"),
        F.sum(F.col("calculated_area_sqm") * F.col("heightroof") * F.lit(METRES_PER_US_FOOT))
        .alias("volume_m3"),
        F.avg("heightroof").alias("mean_height_ft"),
        F.max("heightroof").alias("max_height_ft"))

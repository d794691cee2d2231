"""Jobs for GeoJSON polygon import and export, line density maps and sensor tracks."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.affine import AffineMap
from gridloom.jobs.maps import published
from gridloom.operators.catalog import (
    filter_valid_positions,
    with_catalog_extent,
    filter_within_extent,
)
from gridloom.operators.lines import line_density, lines_to_segments
from gridloom.operators.polygonizing import classify, polygonize
from gridloom.operators.polygons import SUBDIVISIONS, burn_polygons
from gridloom.operators.tracks import MAX_GAP_SECONDS, build_track_segments
from gridloom.sources.geojson import (
    IDENTITY_TRANSFORM,
    extract_feature_rings,
    read_features,
    write_features,
)
from gridloom.sources.scratch import ScratchScope, materialize


def export_class_polygons(
    stored: DataFrame,
    grids: DataFrame,
    output: str,
    breaks: list[int],
    placement: AffineMap = IDENTITY_TRANSFORM,
) -> DataFrame:
    """Classify the stored cells by value, polygonize them and write GeoJSON to a new `output` path.

    A cell's `class` is the number of `breaks` less than or equal to its value. Returns the polygon
    count and total area per grid and class, as read back from the written files.
    """
    spark = stored.sparkSession
    with ScratchScope(spark):
        polygons = polygonize(classify(filter_within_extent(stored, grids), breaks))
        write_features(polygons, output, placement)
    exported = read_features(spark, output, "grid_id BIGINT, class BIGINT, area BIGINT")
    agg_exprs = F.expr("count(*) AS n_polygons"), F.expr("sum(area) AS area")
    return exported.select("properties.*").groupBy("grid_id", "class").agg(*agg_exprs)


def import_polygons(
    grids: DataFrame,
    features: str,
    output: str,
    burn: str = "polygon_id",
    placement: AffineMap = IDENTITY_TRANSFORM,
    subdivisions: int = SUBDIVISIONS,
) -> DataFrame:
    """Rasterize the GeoJSON files at `features` onto their grids and write the cells to `map`.

    Each feature needs a `grid_id` property and an integer property, named by `burn`, that becomes
    the `v` of its cells. Where features overlap, the largest value wins, and duplicates have no
    effect. Invalid features go to `quarantine` with their `fault`: `no_value`, `unknown_grid` or
    one reported by `read_features`.
    """
    if not re.fullmatch(r"\w+", burn) or burn.lower() == "grid_id":
        raise ValueError(
            f"burn must be the plain name of a property other than grid_id: {burn!r}"
        )
    spark = grids.sparkSession
    parsed = read_features(
        spark, features, f"grid_id BIGINT, `{burn}` BIGINT", placement
    ).selectExpr(
        "monotonically_increasing_id() AS feature_id",
        "properties.grid_id",
        f"properties.`{burn}` AS v",
        "* EXCEPT (properties)",
    )
    fault_expr = "coalesce(fault, if(v IS NULL, 'no_value', if(height IS NULL, 'unknown_grid', NULL)))"
    with ScratchScope(spark):
        with_extent = with_catalog_extent(
            materialize(parsed, "features"), grids, "feature_id"
        )
        validated = with_extent.withColumn("fault", F.expr(fault_expr))
        rejected = validated.filter("fault IS NOT NULL").select(
            "fault", "grid_id", "v", "parts", "line"
        )
        published(rejected, output, "quarantine")
        rings = extract_feature_rings(validated.filter("fault IS NULL"), "feature_id")
        rasterized = burn_polygons(rings, "v", subdivisions=subdivisions)
        return published(rasterized.drop("n_polygons"), output, "map")


def publish_line_density(lines: DataFrame, grids: DataFrame, output: str) -> DataFrame:
    """Write the per-cell length of a line network, such as roads, to `density`.

    `lines` has `grid_id`, `line_id` and `points`, an array of `i`, `j`. Lines whose grid is not in
    the catalog are dropped. Segments are repartitioned so that long lines do not cause skew.
    """
    segments = lines_to_segments(lines.select("grid_id", "line_id", "points"))
    segments = segments.repartition("line_id", "segment")
    with_extent = with_catalog_extent(segments, grids, "struct(line_id, segment)")
    return published(
        line_density(with_extent.filter("height IS NOT NULL")), output, "density"
    )


def publish_tracks(
    readings: DataFrame,
    grids: DataFrame,
    output: str,
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Write the sensor tracks to `segments` and their traffic density map to `density`.

    Returns the density map: the distance traveled and the dwell time in seconds for each cell,
    interpolated between readings.
    """
    valid_readings = filter_valid_positions(readings, grids, "reading_id")
    segments = published(
        build_track_segments(valid_readings, max_gap_seconds), output, "segments"
    )
    return published(line_density(segments, ["seconds"]), output, "density")

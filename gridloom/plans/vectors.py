"""Raster/vector conversion queries: polygonizing class maps and rasterizing sensor tracks."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.affine import AffineMap
from gridloom.jobs import vectors
from gridloom.operators.lines import line_statistics
from gridloom.operators.polygonizing import classify, polygonize
from gridloom.operators.tracks import MAX_GAP_SECONDS, build_track_segments
from gridloom.plans import inputs
from gridloom.plans.sql_parts import READINGS_CTE, STORED_CTE
from gridloom.sources.scratch import materialize, new_scratch_path

# Inclusive lower bounds of the middle and top classes.
CLASS_BREAKS = [300, 800]
# North-up transform with 0.001-degree cells and the origin at 50 N, 8 E.
GRID_TO_DEGREES = AffineMap("-0.001", 0, 50, 0, "0.001", 8)


def grid_class_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert regions of low-, middle- and high-value stored cells to WKT polygons with holes."""
    polygons_df = polygonize(
        classify(inputs.stored_cells(spark, data_dir), CLASS_BREAKS)
    )
    ring_expr = "array_join(transform(array_append(ring, ring[0]), at -> concat(at.j, ' ', at.i)), ',')"
    wkt_expr = f"concat('POLYGON((', array_join(transform(rings, ring -> {ring_expr}), '),('), '))')"
    return polygons_df.selectExpr(
        "* EXCEPT (rings)", "size(rings) - 1L AS n_holes", f"{wkt_expr} AS wkt"
    )


def grid_polygon_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the class map as GeoJSON in degrees, then rasterize the files back onto the grids."""
    stored_df, grids_df = inputs.tables(spark, data_dir, "stored_cells", "grids")
    features_path = new_scratch_path(spark, "features")
    output_path = new_scratch_path(spark, "imported")
    vectors.export_class_polygons(
        stored_df, grids_df, features_path, CLASS_BREAKS, GRID_TO_DEGREES
    )
    rasterized_df = vectors.import_polygons(
        grids_df, features_path, output_path, "class", GRID_TO_DEGREES
    )
    return rasterized_df.withColumnRenamed("v", "class")


GRID_POLYGON_EXCHANGE_SQL = f"""
WITH {STORED_CTE} SELECT grid_id, i, j, len([low FOR low IN {CLASS_BREAKS} IF v >= low]) AS class FROM stored
"""

# Clip each segment to every cell in its bounding box.
TRACK_PIECES_CTE = f"""{READINGS_CTE},
fixes AS (
    SELECT grid_id, sensor_id, epoch(date_trunc('second', observed_at))::BIGINT AS moment,
           (min(i) + max(i) - 1) / 2 AS y1, (min(j) + max(j) - 1) / 2 AS x1
    FROM readings WHERE sensor_id IS NOT NULL AND observed_at IS NOT NULL GROUP BY ALL),
segments AS (
    SELECT *, lag(y1) OVER track AS y0, lag(x1) OVER track AS x0,
           moment - lag(moment) OVER track AS taken
    FROM fixes WINDOW track AS (PARTITION BY grid_id, sensor_id ORDER BY moment)
    QUALIFY taken <= {MAX_GAP_SECONDS}),
in_rows AS (
    SELECT *, unnest(range(floor(least(y0, y1))::INT + 1, floor(greatest(y0, y1))::INT + 2)) AS i
    FROM segments),
in_box AS (
    SELECT *, unnest(range(floor(least(x0, x1))::INT + 1, floor(greatest(x0, x1))::INT + 2)) AS j,
           nullif(y1 - y0, 0) AS dy, nullif(x1 - x0, 0) AS dx
    FROM in_rows),
pieces AS (
    SELECT grid_id, sensor_id, i, j, taken,
           least(1, greatest((i - 1 - y0) / dy, (i - y0) / dy),
                    greatest((j - 1 - x0) / dx, (j - x0) / dx))
           - greatest(0, least((i - 1 - y0) / dy, (i - y0) / dy),
                         least((j - 1 - x0) / dx, (j - x0) / dx)) AS share,
           share * sqrt((y1 - y0) ** 2 + (x1 - x0) ** 2) AS way
    FROM in_box WHERE share > 0)"""


def sensor_track_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the total sensor track length and dwell time per cell."""
    source_dfs = inputs.tables(spark, data_dir, "cell_readings", "grids")
    return vectors.publish_tracks(*source_dfs, new_scratch_path(spark, "tracks"))


SENSOR_TRACK_DENSITY_SQL = f"""
WITH {TRACK_PIECES_CTE}
SELECT grid_id, i, j, count(*) AS n_segments, sum(way) AS length, sum(share * taken) AS seconds
FROM pieces GROUP BY ALL
"""


def sensor_track_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute track length and statistics of the stored values crossed, per grid and sensor."""
    segments_df = materialize(
        build_track_segments(inputs.readings(spark, data_dir)), "segments"
    )
    return line_statistics(
        segments_df, inputs.stored_cells(spark, data_dir), "sensor_id"
    )


SENSOR_TRACK_EXPOSURE_SQL = f"""
WITH {TRACK_PIECES_CTE}, {STORED_CTE}
SELECT grid_id, sensor_id, sum(way) AS length,
       coalesce(sum(way) FILTER (v IS NOT NULL), 0) AS cell_length,
       sum(way * v) / nullif(cell_length, 0) AS mean_v, min(v) AS min_v, max(v) AS max_v
FROM pieces LEFT JOIN stored USING (grid_id, i, j) GROUP BY grid_id, sensor_id
"""

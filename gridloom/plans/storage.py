"""Queries that write grids in storage layouts optimized for range lookups and joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.coordinates import CELL_KEY
from gridloom.functions.hilbert import LEVELS
from gridloom.jobs import indexing
from gridloom.plans import inputs, layout
from gridloom.plans.sql_parts import STORED_CTE
from gridloom.sources import layers, spatial_index
from gridloom.sources.scratch import new_scratch_path
from gridloom.sources.tables import read_table


def grid_hilbert_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored cell a Hilbert sort key, which preserves locality on both axes."""
    return spatial_index.with_hilbert_key(
        inputs.stored_cells(spark, data_dir).select(*CELL_KEY)
    )


GRID_HILBERT_KEYS_SQL = f"""
WITH RECURSIVE {STORED_CTE},
descent AS (
    SELECT grid_id, i, j, i - 1 AS y, j - 1 AS x, 1::BIGINT << {LEVELS - 1} AS half,
           0::BIGINT AS key
    FROM stored
    UNION ALL
    SELECT grid_id, i, j,
           CASE WHEN x >= half THEN y % half WHEN y >= half THEN half - 1 - x ELSE x END,
           CASE WHEN x >= half THEN x % half WHEN y >= half THEN 2 * half - 1 - y ELSE y END,
           half // 2, 4 * key + xor(3 * (y // half), x // half)
    FROM descent WHERE half > 0)
SELECT grid_id, i, j, key AS hilbert_key FROM descent WHERE half = 0
"""


def grid_box_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all cells in Hilbert order, then look up rows 3 to 12, columns 8 to 21 by key."""
    cells_df = read_table(spark, data_dir, "stored_cells").selectExpr(
        *CELL_KEY, "bigint(v) AS v"
    )
    index_path = new_scratch_path(spark, "indexed-cells")
    spatial_index.write_indexed(cells_df, index_path, across_grids=True)
    return spatial_index.read_boxes(spark, index_path, ((3, 12), (8, 21)))


GRID_BOX_LOOKUP_SQL = layout.GRID_CLIP_SQL


def zone_cell_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all stored cells, then extract and publish those in each zone's bounding box."""
    cells_df, zones_df = inputs.tables(spark, data_dir, "stored_cells", "grid_zones")
    index_path = new_scratch_path(spark, "indexed-cells")
    indexing.index_cells(cells_df.selectExpr(*CELL_KEY, "bigint(v) AS v"), index_path)
    return indexing.extract_zones(
        zones_df, index_path, new_scratch_path(spark, "zones")
    )


ZONE_CELL_EXTRACT_SQL = """
SELECT zone_id, grid_id, i, j, v::BIGINT AS v FROM grid_zones JOIN stored_cells USING (grid_id)
WHERE i BETWEEN min_i AND max_i AND j BETWEEN min_j AND max_j
"""


def _round_trip_layers(
    spark: SparkSession, layer_dfs: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    base_path = new_scratch_path(spark, "layers")
    n_buckets = spark.conf.get("spark.sql.shuffle.partitions")
    for name, cells_df in layer_dfs.items():
        layers.write_layer(cells_df, f"{base_path}/{name}", int(n_buckets))
    return {name: layers.read_layer(spark, f"{base_path}/{name}") for name in layer_dfs}


def grid_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored cells and rasterized readings as layers, then full outer join them."""
    layer_dfs = {
        "stored": inputs.stored_cells(spark, data_dir).selectExpr(
            *CELL_KEY, "v AS stored_v"
        ),
        "seen": layout.grid_rasterize(spark, data_dir).withColumnRenamed("v", "seen_v"),
    }
    return layers.join_layers(
        *_round_trip_layers(spark, layer_dfs).values(), how="full"
    )


GRID_OVERLAY_SQL = f"""
WITH {STORED_CTE}, seen AS ({layout.GRID_RASTERIZE_SQL})
SELECT grid_id, i, j, stored.v AS stored_v, seen.v AS seen_v, n_rows
FROM stored FULL JOIN seen USING (grid_id, i, j)
"""


def grid_layer_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cells, rasterized readings and rasters as layers, then aggregate them by position."""
    layer_dfs = {
        "stored": inputs.stored_cells(spark, data_dir),
        "seen": layout.grid_rasterize(spark, data_dir),
        "raster": layout.grid_unpack_rows(spark, data_dir),
    }
    stored_layers = _round_trip_layers(
        spark, {name: df.select(*CELL_KEY, "v") for name, df in layer_dfs.items()}
    )
    agg_exprs = (
        "count(*) AS n_layers",
        "min(v) AS min_v",
        "max(v) AS max_v",
        "avg(v) AS mean_v",
    )
    return layers.aggregate_layers(stored_layers, *map(F.expr, agg_exprs))


GRID_LAYER_STATISTICS_SQL = f"""
WITH {STORED_CTE}, seen AS ({layout.GRID_RASTERIZE_SQL}), raster AS ({layout.GRID_UNPACK_ROWS_SQL})
SELECT grid_id, i, j, count(*) AS n_layers, min(v) AS min_v, max(v) AS max_v, avg(v) AS mean_v
FROM (FROM stored UNION ALL BY NAME FROM seen UNION ALL BY NAME FROM raster) GROUP BY ALL
"""

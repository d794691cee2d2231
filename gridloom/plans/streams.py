"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.plans.inputs import tables
from gridloom.plans.sql_parts import (
    DENOISE_CONDITION,
    IN_BOUNDS_CONDITION,
    MERGED_CTE,
    OFFSET_RANGES,
    READINGS_CTE,
    STORED_CTE,
    states_sql,
)
from gridloom.rules import DENOISE
from gridloom.sources.scratch import new_scratch_path
from gridloom.sources.tables import read_table, stream_table
from gridloom.sources.versioned import VersionedTable
from gridloom.streaming import edits, readings, service_logs


def _load_stream_and_grids(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stream_table(spark, data_dir, "cell_readings"), read_table(
        spark, data_dir, "grids"
    )


def stream_rasterize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals per cell, deduplicating readings however late duplicates arrive."""
    output_path = new_scratch_path(spark, "cell-totals")
    readings.start_cell_totals(
        *_load_stream_and_grids(spark, data_dir), output_path
    ).awaitTermination()
    return VersionedTable(spark, f"{output_path}/cells").read()


STREAM_RASTERIZE_SQL = f"""
WITH {READINGS_CTE}
SELECT grid_id, i, j, coalesce(sum(v), 0)::BIGINT AS v, count(*) AS n_rows,
       max(observed_at) AS last_observed_at
FROM readings GROUP BY ALL
"""


def stream_daily_denoise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a denoised map per observation date, updated as late readings arrive."""
    output_path = new_scratch_path(spark, "daily-maps")
    readings.start_daily_maps(
        *_load_stream_and_grids(spark, data_dir), output_path, DENOISE
    ).awaitTermination()
    return VersionedTable(spark, f"{output_path}/maps").read()


STREAM_DAILY_DENOISE_SQL = f"""
WITH {READINGS_CTE},
daily AS (
    SELECT DISTINCT observed_at::DATE AS day, grid_id, height, width, i, j
    FROM readings WHERE observed_at IS NOT NULL)
SELECT day, grid_id, i, j FROM {states_sql("daily", "day, grid_id")} WHERE {DENOISE_CONDITION}
"""


def stream_gap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for each position still unobserved once five of its neighbors are observed."""
    output_path = new_scratch_path(spark, "gap-alerts")
    readings.start_gap_alerts(
        *_load_stream_and_grids(spark, data_dir), output_path
    ).awaitTermination()
    return VersionedTable(spark, f"{output_path}/alerts").read()


STREAM_GAP_ALERTS_SQL = f"""
WITH {READINGS_CTE},
firsts AS (
    SELECT grid_id, height, width, i, j, min(observed_at) AS first_at
    FROM readings WHERE observed_at IS NOT NULL GROUP BY ALL),
surrounded AS (
    SELECT grid_id, i, j, list(first_at ORDER BY first_at)[5] AS raised_at
    FROM (SELECT firsts.* REPLACE (i + di AS i, j + dj AS j) FROM firsts, {OFFSET_RANGES}
          WHERE di != 0 OR dj != 0)
    WHERE {IN_BOUNDS_CONDITION} GROUP BY ALL HAVING count(*) >= 5)
SELECT grid_id, i, j, raised_at, first_at AS closed_at
FROM surrounded LEFT JOIN firsts USING (grid_id, i, j)
WHERE first_at IS NULL OR first_at > raised_at
"""


def stream_tile_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate heat map activity per 16x16 tile over a 1-hour window sliding every 15 minutes."""
    output_path = new_scratch_path(spark, "tile-activity")
    readings.start_tile_activity(
        *_load_stream_and_grids(spark, data_dir), output_path
    ).awaitTermination()
    activity_df = VersionedTable(spark, f"{output_path}/activity").read()
    return activity_df.drop(
        *(name for name in activity_df.columns if name.startswith("positions_"))
    )


STREAM_TILE_ACTIVITY_SQL = f"""
WITH {READINGS_CTE}
SELECT grid_id, (i - 1) // 16 AS tile_i, (j - 1) // 16 AS tile_j,
       time_bucket(INTERVAL 15 MINUTE, observed_at) - k * INTERVAL 15 MINUTE AS window_start,
       count(*) AS n_readings, count(DISTINCT (i, j)) AS n_cells,
       coalesce(sum(v), 0)::BIGINT AS total_v
FROM readings, range(4) a(k) WHERE observed_at IS NOT NULL GROUP BY ALL
"""


def stream_neighbor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain occupancy and neighbor counts for the stored grids, handling out-of-order edits."""
    output_path = new_scratch_path(spark, "states")
    changes_df = stream_table(spark, data_dir, "cell_changes")
    stored_df, grids_df = tables(spark, data_dir, "stored_cells", "grids")
    edits.start_neighbor_state(
        changes_df, stored_df, grids_df, output_path
    ).awaitTermination()
    return VersionedTable(spark, f"{output_path}/states").read()


STREAM_NEIGHBOR_STATE_SQL = f"""
WITH {STORED_CTE}, {MERGED_CTE} SELECT grid_id, i, j, occupied, n FROM {states_sql("merged")}
"""


def stream_log_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and index log documents, then report hourly document and byte counts."""
    output_path = new_scratch_path(spark, "log-index")
    logs_df = stream_table(spark, data_dir, "gateway_logs")
    service_logs.start_log_index(logs_df, output_path).awaitTermination()
    return service_logs.compute_hourly_volume(spark, output_path)


STREAM_LOG_INDEX_SQL = """
SELECT date_trunc('hour', logged_at) AS hour_start, host, event_name, count(*) AS n_docs,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM (SELECT DISTINCT * FROM gateway_logs) GROUP BY ALL
"""


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request as replied, failed or timed out, using a 120-second timeout."""
    output_path = new_scratch_path(spark, "outcomes")
    logs_df = stream_table(spark, data_dir, "gateway_logs")
    service_logs.start_request_outcomes(logs_df, output_path).awaitTermination()
    return VersionedTable(spark, f"{output_path}/outcomes").read()


STREAM_REQUEST_OUTCOMES_SQL = """
SELECT r.log_uuid, r.conn_id,
       CASE a.event_name WHEN 'reply' THEN 'replied' WHEN 'error' THEN 'failed'
            ELSE 'timed_out' END AS outcome,
       (epoch_us(a.logged_at) - epoch_us(r.logged_at)) // 1000 AS latency_ms
FROM gateway_logs r
LEFT JOIN gateway_logs a
       ON a.conn_id = r.conn_id AND a.event_name IN ('reply', 'error')
      AND a.logged_at BETWEEN r.logged_at AND r.logged_at + INTERVAL 120 SECOND
WHERE r.event_name = 'request'
QUALIFY row_number() OVER (PARTITION BY r.log_uuid ORDER BY a.logged_at, a.log_uuid) = 1
"""

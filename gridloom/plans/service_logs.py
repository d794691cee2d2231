"""Queries on the logs of the service that handles size-sweep requests."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.jobs.service_logs import load_timings, take_in_requests
from gridloom.learning.regression import fit_runtime_model
from gridloom.operators.service_load import compute_hourly_load
from gridloom.operators.service_logs import (
    process_requests,
    compare_engines,
    documents,
    parse_timing_records,
)
from gridloom.plans.inputs import tables
from gridloom.plans.sql_parts import BOARD_CELLS_CTE, sweep_sql
from gridloom.rules import LIFE
from gridloom.sources.scratch import new_scratch_path
from gridloom.sources.tables import read_table


def _load_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_timing_records(
        documents(read_table(spark, data_dir, "gateway_logs"), "reply")
    )


def request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and route each logged request, and report the workload of accepted requests."""
    logs_df = read_table(spark, data_dir, "gateway_logs")
    return take_in_requests(logs_df, new_scratch_path(spark, "requests"))


REQUEST_INTAKE_SQL = r"""
WITH split AS (
    SELECT DISTINCT log_uuid, [trim(f, E' \t\r\n') FOR f IN string_split(payload, ',')] AS f
    FROM gateway_logs WHERE event_name = 'request'),
parsed AS (
    SELECT log_uuid, f[1] AS mode, try_cast(f[2] AS INT) AS powmin, try_cast(f[3] AS INT) AS powmax
    FROM split
    WHERE len(f) = 3 AND f[2] SIMILAR TO '[+-]?[0-9]{1,9}' AND f[3] SIMILAR TO '[+-]?[0-9]{1,9}'),
judged AS (
    SELECT log_uuid,
           CASE WHEN mode IS NULL THEN 'malformed'
                WHEN mode NOT IN ('mpi', 'spark') THEN 'unknown_mode'
                WHEN powmin < 3 OR powmin > powmax OR powmax > 10 THEN 'bad_range'
                ELSE 'ok' END AS status,
           mode, powmin, powmax
    FROM split LEFT JOIN parsed USING (log_uuid))
SELECT log_uuid, status, mode, powmin, powmax, count(p)::INT AS n_sizes,
       coalesce(sum(2 * ((1 << p) - 3)), 0)::BIGINT AS total_passes
FROM judged LEFT JOIN range(3, 11) a(p) ON status = 'ok' AND p BETWEEN powmin AND powmax
GROUP BY ALL
"""


def request_sweep_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each accepted request's sweep on the stored boards and report results by board size."""
    logs_df, boards_df = tables(spark, data_dir, "gateway_logs", "dense_boards")
    return process_requests(documents(logs_df, "request"), boards_df, LIFE)


REQUEST_SWEEP_RESULTS_SQL = f"""
WITH RECURSIVE {BOARD_CELLS_CTE},
items AS (
    SELECT log_uuid, mode, 1 << unnest(generate_series(powmin, powmax)) AS side
    FROM ({REQUEST_INTAKE_SQL}) WHERE status = 'ok'),
{sweep_sql("SELECT side FROM items")}
SELECT *, 2 * (side - 3) AS passes,
       (SELECT count(*) FROM well_formed WHERE side = items.side) AS n_boards,
       (SELECT count(*) FROM board_cells WHERE width = side) AS n_start,
       (SELECT count(*) FROM swept WHERE width = side) AS n_end
FROM items
"""


def reply_timings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timings in the engines' text replies and load them into a typed table."""
    return load_timings(
        read_table(spark, data_dir, "gateway_logs"), new_scratch_path(spark, "timings")
    )


REPLY_TIMINGS_LOAD_SQL = r"""
WITH banners AS (
    VALUES ('**DONE MPI**'), ('**DONE SPARK**'), ('**RESULTADO CORRETO**'), ('**RESULTADO SPARK**')
),
replies AS (
    SELECT DISTINCT log_uuid, string_split_regex(payload, '\r?\n') AS lines
    FROM gateway_logs WHERE event_name = 'reply'),
pairs AS (
    SELECT log_uuid, k, lines[k] AS banner, lines[k + 1] AS line,
           regexp_extract_all(replace(lines[k + 1], '.', ''), '\d+') AS numbers
    FROM (SELECT *, generate_subscripts(lines, 1) AS k FROM replies))
SELECT log_uuid, (row_number() OVER (PARTITION BY log_uuid ORDER BY k))::INT AS record_no,
       if(banner LIKE '%SPARK%', 'spark', 'mpi') AS engine, numbers[1]::BIGINT AS side,
       numbers[2]::BIGINT AS init_ms, numbers[3]::BIGINT AS comp_ms, numbers[4]::BIGINT AS tot_ms
FROM pairs
WHERE banner IN (FROM banners) AND line SIMILAR TO
      'tam=\d{1,9}; tempos: init=\d{1,9}\.\d{3}, comp=\d{1,9}\.\d{3}, tot=\d{1,9}\.\d{3}'
"""


def engine_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two engines' median runtime, p95 runtime and slowdown by board size."""
    return compare_engines(_load_timings(spark, data_dir))


ENGINE_COMPARISON_SQL = f"""
WITH runs AS (
    SELECT engine, side, count(*) AS n_runs, list(tot_ms ORDER BY tot_ms) AS times
    FROM ({REPLY_TIMINGS_LOAD_SQL}) GROUP BY ALL),
typical AS (
    SELECT engine, side, n_runs, times[(n_runs + 1) // 2] AS median_ms,
           times[(95 * n_runs + 99) // 100] AS p95_ms
    FROM runs)
SELECT a.*, a.median_ms / nullif(b.median_ms, 0) AS slowdown
FROM typical a LEFT JOIN typical b ON a.side = b.side AND a.engine != b.engine
"""


def learn_runtime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each engine's compute time as a power law of side length and extrapolate to 2048."""
    return fit_runtime_model(_load_timings(spark, data_dir), next_side=2048)


LEARN_RUNTIME_MODEL_SQL = f"""
SELECT engine, count(*) AS n_runs,
       regr_intercept(ln(comp_ms / 1000), ln(side)) AS intercept,
       regr_slope(ln(comp_ms / 1000), ln(side)) AS exponent,
       exp(intercept + exponent * ln(2048)) AS seconds_at_2048
FROM ({REPLY_TIMINGS_LOAD_SQL}) WHERE side > 0 AND comp_ms > 0
GROUP BY engine HAVING count(DISTINCT side) > 1
"""


def service_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report in-flight requests per engine and hour, for replica sizing."""
    return compute_hourly_load(read_table(spark, data_dir, "gateway_logs"))


SERVICE_LOAD_PROFILE_SQL = r"""
WITH requests AS (
    SELECT DISTINCT log_uuid, conn_id, logged_at AS since,
           trim(split_part(payload, ',', 1), E' \t\r\n') AS engine
    FROM gateway_logs WHERE event_name = 'request' AND engine IN ('mpi', 'spark')),
flights AS (
    SELECT engine, since, least(since + INTERVAL 120 SECOND, (
        SELECT min(logged_at) FROM gateway_logs WHERE conn_id = r.conn_id
        AND event_name IN ('reply', 'error') AND logged_at >= since)) AS until
    FROM requests r),
pieces AS (
    SELECT engine, hour_start, since >= hour_start AS is_start, greatest(since, hour_start) AS a,
           least(until, hour_start + INTERVAL 1 HOUR) AS b
    FROM (SELECT *, date_trunc('hour', since) + k * INTERVAL 1 HOUR AS hour_start
          FROM flights, range(2) r(k))
    WHERE is_start OR a < b),
levels AS (
    SELECT *, epoch_us(lead(t) OVER (PARTITION BY engine, hour_start ORDER BY t) - t) AS lasts,
           (SELECT count(*) FROM pieces p
            WHERE p.engine = x.engine AND p.hour_start = x.hour_start AND a <= t AND t < b) AS level
    FROM (SELECT DISTINCT engine, hour_start, unnest([a, b]) AS t FROM pieces) x)
SELECT engine, hour_start, n_started, max(level) AS peak_in_flight,
       coalesce(sum(lasts) FILTER (level > 0), 0)::BIGINT AS busy_us,
       coalesce(sum(lasts * level), 0)::BIGINT AS request_us
FROM levels
JOIN (SELECT engine, hour_start, count(*) FILTER (is_start) AS n_started FROM pieces GROUP BY ALL)
USING (engine, hour_start) GROUP BY ALL
"""

"""Reconstruct the number of in-flight requests per backend from the service logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.functions.times import ORIGIN, to_microseconds, seconds
from gridloom.operators.scans import with_prefix_aggregates
from gridloom.operators.service_logs import (
    WHITESPACE_CHARS,
    MODES,
    assign_response_periods,
    with_first_responses,
)
from gridloom.sources.scratch import materialize

MICROS_PER_HOUR = 3600 * 10**6
# An hour has about 2^16 slots of 2^16 microseconds.
SLOT_BITS = 16


def _get_in_flight_intervals(logs: DataFrame, timeout_seconds: int) -> DataFrame:
    """Return each request's `engine` and in-flight interval, `since` to `until` in microseconds."""
    engine = F.btrim(F.substring_index("payload", ",", 1), F.lit(WHITESPACE_CHARS))
    engine = F.when((F.col("event_name") == "request") & engine.isin(*MODES), engine)
    events = (
        logs.select(
            "log_uuid", "conn_id", "event_name", "logged_at", engine.alias("engine")
        )
        .filter("engine IS NOT NULL OR event_name IN ('reply', 'error')")
        .distinct()
    )
    period_events = materialize(
        assign_response_periods(events, timeout_seconds), "exchanges"
    )
    return with_first_responses(period_events).selectExpr(
        "engine",
        f"{to_microseconds('logged_at')} AS since",
        f"least({to_microseconds('answer.logged_at')}, since + {timeout_seconds * 10**6}L) AS until",
    )


def compute_hourly_load(logs: DataFrame, timeout_seconds: int = 120) -> DataFrame:
    """Compute requests started, peak concurrency, busy time and request time per engine and hour.

    A request is in flight until the next response on its connection, for at most `timeout_seconds`.
    Intervals are split at hour boundaries, and each part adds a +1 and a -1 to that hour's running
    count of in-flight requests.
    """
    validate_int("limit_seconds", timeout_seconds, 1)
    hours_expr = f"explode(sequence(since div {MICROS_PER_HOUR}, greatest(until - 1, since) div {MICROS_PER_HOUR})) AS hour"
    deltas_expr = f"""stack(2,
        greatest(since - hour * {MICROS_PER_HOUR}, 0), 1, since >= hour * {MICROS_PER_HOUR},
        least(until - hour * {MICROS_PER_HOUR}, {MICROS_PER_HOUR}), -1, false
    ) AS (instant, step, is_start)"""
    deltas = (
        _get_in_flight_intervals(logs, timeout_seconds)
        .selectExpr("*", hours_expr)
        .selectExpr("engine", "hour", deltas_expr)
        .groupBy("engine", "hour", "instant")
        .agg(F.expr("sum(step) AS step"), F.expr("count_if(is_start) AS n_started"))
    )
    deltas = materialize(deltas, "steps")
    keys = ["engine", "hour"]
    return (
        with_prefix_aggregates(
            deltas, keys, "instant", SLOT_BITS, level=("sum", "step")
        )
        .groupBy("engine", F.expr(f"{ORIGIN} + hour * {seconds(3600)} AS hour_start"))
        .agg(
            F.expr("sum(n_started) AS n_started"),
            F.expr("max(level + step) AS peak_in_flight"),
            F.expr(
                "sum(instant * (int(level > 0) - int(level + step > 0))) AS busy_us"
            ),
            F.expr("-sum(instant * step) AS request_us"),
        )
    )

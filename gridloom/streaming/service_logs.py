"""Streaming jobs that maintain tables from the sweep service's log documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridloom.arguments import validate_int
from gridloom.functions.times import period_index, period_start
from gridloom.operators.joins import hint_broadcast_or_merge
from gridloom.operators.service_logs import (
    assign_response_periods,
    classify_request_outcomes,
)
from gridloom.sources.scratch import materialize
from gridloom.sources.versioned import VersionedTable
from gridloom.streaming.runner import start_update_query


def start_log_index(
    logs: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate log documents and insert them into the `documents` table.

    Duplicates share a timestamp, so each micro-batch checks only the hours it has rows for.
    """
    folder = f"{output}/documents"
    hour_index = period_index("logged_at", 3600)
    table = VersionedTable(
        logs.sparkSession, folder, key=["log_uuid"], cluster=hour_index
    )
    return start_update_query(
        logs, lambda batch_df: table.insert_new(batch_df.distinct()), output, interval
    )


def compute_hourly_volume(spark: SparkSession, output: str) -> DataFrame:
    """Return the count and total payload size of indexed documents by hour, host and event."""
    return (
        VersionedTable(spark, f"{output}/documents")
        .read()
        .groupBy(
            F.expr(f"{period_start('logged_at', 3600)} AS hour_start"),
            "host",
            "event_name",
        )
        .agg(
            F.expr("count(*) AS n_docs"),
            F.expr("nvl(sum(octet_length(payload)), 0) AS payload_bytes"),
        )
    )


def start_request_outcomes(
    logs: DataFrame, output: str, limit_seconds: int = 120, interval: str | None = None
) -> StreamingQuery:
    """Maintain the `outcomes` table: whether each request got a response in time, and its latency.

    A request is 'timed_out' until its response is seen, and the two may arrive in either order.
    The `exchanges` table stores both, clustered by time and without payloads. Each micro-batch
    reruns the matching for the (period, connection) groups that it adds rows to.
    """
    validate_int("limit_seconds", limit_seconds, 1)
    spark = logs.sparkSession
    group_keys = ["period", "conn_id"]
    exchange_table = VersionedTable(
        spark, f"{output}/exchanges", [*group_keys, "log_uuid"], cluster="period"
    )
    outcome_table = VersionedTable(spark, f"{output}/outcomes", key=["log_uuid"])

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df = materialize(batch_df.distinct(), "arrived")
        exchange_table.upsert(incoming_df)
        affected_groups = hint_broadcast_or_merge(
            incoming_df.select(group_keys).distinct()
        )
        affected_df = exchange_table.read(near=incoming_df).join(
            affected_groups, group_keys, "left_semi"
        )
        outcome_table.upsert(classify_request_outcomes(affected_df, limit_seconds))

    projected_df = logs.select("log_uuid", "conn_id", "event_name", "logged_at")
    return start_update_query(
        assign_response_periods(projected_df, limit_seconds),
        process_batch,
        output,
        interval,
    )

"""Jobs that load the sweep service's request and reply logs into typed tables."""

from pyspark.sql import DataFrame

from gridloom.operators.service_logs import (
    documents,
    parse_requests,
    find_unparsed_lines,
    parse_timing_records,
    with_work_items,
)
from gridloom.sources.scratch import materialize
from gridloom.sources.versioned import VersionedTable


def take_in_requests(logs: DataFrame, output: str) -> DataFrame:
    """Parse and route the logged requests, and return each with its status and workload.

    Writes `work_items`, partitioned by mode with one row per accepted request and board size, and
    `quarantine`, with the payload and status of each rejected request.
    """
    spark = logs.sparkSession
    requests = with_work_items(
        materialize(parse_requests(documents(logs, "request")), "requests")
    )
    VersionedTable(spark, f"{output}/work_items", partition_by=["mode"]).replace(
        requests.selectExpr("log_uuid", "inline(items)", "mode")
    )
    VersionedTable(spark, f"{output}/quarantine").replace(
        requests.filter("status != 'ok'").selectExpr("log_uuid", "payload", "status")
    )
    return requests.selectExpr(
        "log_uuid",
        "status",
        "mode",
        "powmin",
        "powmax",
        "size(items) AS n_sizes",
        "aggregate(items.passes, 0L, (total, passes) -> total + passes) AS total_passes",
    )


def load_timings(logs: DataFrame, output: str) -> DataFrame:
    """Insert the records from new replies into the `timings` table and return the full table.

    Unparsed lines go to `quarantine`. Reloading a reply is a no-op.
    """
    spark = logs.sparkSession
    replies = documents(logs, "reply")
    quarantine = VersionedTable(
        spark, f"{output}/quarantine", key=["log_uuid", "line_no"]
    )
    quarantine.insert_new(find_unparsed_lines(replies))
    timings = VersionedTable(spark, f"{output}/timings", key=["log_uuid", "record_no"])
    timings.insert_new(parse_timing_records(replies))
    return timings.read()

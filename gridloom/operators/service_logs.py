"""Parse and analyze the logs of a size-sweep service: requests, responses and reported timings."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.times import (
    to_microseconds,
    milliseconds_between,
    period_index,
    seconds,
)
from gridloom.operators.boards import sweep_passes_expr, compute_sweep_totals
from gridloom.operators.joins import hash_salt, join_lookup
from gridloom.operators.ranks import contains_quantile_expr, compute_value_ranks
from gridloom.operators.scans import with_prefix_aggregates
from gridloom.rules import Rule
from gridloom.sources.scratch import materialize

# Supported backends, and the allowed range of board sides as powers of two.
MODES = ("mpi", "spark")
MIN_POWER, MAX_POWER = 3, 10
# A request is `mode,powmin,powmax`, with whitespace allowed around each field.
WHITESPACE_CHARS = " \t\r\n"
INTEGER_PATTERN = r"\A[+-]?[0-9]{1,9}\z"
# A reply contains a banner line followed by a timing line for each board size.
SECONDS = r"([0-9]{1,9}\.[0-9]{3})"
TIMING_LINE_PATTERN = (
    rf"tam=([0-9]{{1,9}}); tempos: init={SECONDS}, comp={SECONDS}, tot={SECONDS}"
)
# Map banner lines to engines, for both banner formats in use.
DONE_BANNERS = {"**DONE MPI**": "mpi", "**DONE SPARK**": "spark"}
RESULT_BANNERS = {"**RESULTADO CORRETO**": "mpi", "**RESULTADO SPARK**": "spark"}
BANNERS = DONE_BANNERS | RESULT_BANNERS
# A connection's events are first matched within slots of 2^14 microseconds.
SLOT_BITS = 14


def _record_pattern(banners: Mapping[str, str]) -> str:
    banner_pattern = "|".join(map(re.escape, banners))
    return rf"(?<![^\n])({banner_pattern})\r?\n{TIMING_LINE_PATTERN}(?=\r?\n|\z)"


def format_record(
    engine: str, side: int, init_ms: int, comp_ms: int, tot_ms: int
) -> str:
    """Format the two-line timing record that a backend reports for one board size."""
    banner = next(
        banner
        for banner, banner_engine in RESULT_BANNERS.items()
        if banner_engine == engine
    )
    init, comp, tot = (
        f"{ms // 1000}.{ms % 1000:03}" for ms in (init_ms, comp_ms, tot_ms)
    )
    return f"{banner}\ntam={side}; tempos: init={init}, comp={comp}, tot={tot}\n"


def documents(logs: DataFrame, event_name: str) -> DataFrame:
    """Return the deduplicated `log_uuid` and `payload` of the documents with this event name."""
    return (
        logs.filter(F.col("event_name") == event_name)
        .select("log_uuid", "payload")
        .distinct()
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add `mode`, `powmin`, `powmax` and `status`, which is 'ok' or the first validation error."""
    fields = F.split("payload", ",")
    mode, powmin, powmax = (
        F.btrim(F.get(fields, k), F.lit(WHITESPACE_CHARS)) for k in range(3)
    )
    well_formed = (
        (F.size(fields) == 3)
        & powmin.rlike(INTEGER_PATTERN)
        & powmax.rlike(INTEGER_PATTERN)
    )
    parsed = {
        "mode": mode,
        "powmin": powmin.try_cast("int"),
        "powmax": powmax.try_cast("int"),
    }
    return requests.withColumns(
        {name: F.when(well_formed, value) for name, value in parsed.items()}
    ).selectExpr(
        "*",
        f"""CASE WHEN mode IS NULL THEN 'malformed' WHEN mode NOT IN {MODES} THEN 'unknown_mode'
                 WHEN {MIN_POWER} <= powmin AND powmin <= powmax AND powmax <= {MAX_POWER} THEN 'ok'
                 ELSE 'bad_range' END AS status""",
    )


def with_work_items(parsed_requests: DataFrame) -> DataFrame:
    """Add `items`: the `side` and `passes` of each board size, empty for a rejected request."""
    sides = "transform(sequence(powmin, powmax), power -> shiftleft(1L, power))"
    items = f"transform({sides}, s -> struct(s AS side, {sweep_passes_expr('s')} AS passes))"
    return parsed_requests.selectExpr(
        "*", f"if(status = 'ok', {items}, array()) AS items"
    )


def process_requests(requests: DataFrame, boards: DataFrame, rule: Rule) -> DataFrame:
    """Join each accepted request's work items to the `compute_sweep_totals` result for their side.

    Each board size is computed once, regardless of how many requests include it.
    """
    items = with_work_items(
        materialize(parse_requests(requests).drop("payload"), "requests")
    )
    items = items.selectExpr("log_uuid", "mode", "inline(items)")
    sides = materialize(items.select("side").distinct(), "sides")
    totals = materialize(compute_sweep_totals(boards, sides, rule), "totals")
    joined = join_lookup(items, totals, (), ["side"], hash_salt("log_uuid"))
    return joined.select(*items.columns, "n_boards", "n_start", "n_end")


def parse_timing_records(
    replies: DataFrame, banners: Mapping[str, str] = BANNERS
) -> DataFrame:
    """Parse replies into one typed row per complete record, with times in milliseconds."""
    pattern = _record_pattern(banners)
    engine_by_banner = F.map_from_arrays(
        F.lit(list(banners)), F.lit(list(banners.values()))
    )
    banner, side, *times = (
        F.regexp_extract("record", pattern, group) for group in range(1, 6)
    )
    records = F.regexp_extract_all("payload", F.lit(pattern), 0)
    return replies.select(
        "log_uuid", F.posexplode(records).alias("k", "record")
    ).select(
        "log_uuid",
        F.expr("k + 1 AS record_no"),
        engine_by_banner[banner].alias("engine"),
        side.cast("bigint").alias("side"),
        *(
            F.translate(time, ".", "").cast("bigint").alias(name)
            for time, name in zip(times, ("init_ms", "comp_ms", "tot_ms"))
        ),
    )


def find_unparsed_lines(
    replies: DataFrame, banners: Mapping[str, str] = BANNERS
) -> DataFrame:
    """Return the non-empty reply lines that are not part of a record, with 1-based line numbers."""
    # Replace each record with a newline to preserve the line numbers of the remaining lines.
    lines = F.split(
        F.regexp_replace("payload", _record_pattern(banners), "\n"), r"\r?\n"
    )
    return (
        replies.select("log_uuid", F.posexplode(lines).alias("k", "line"))
        .filter("line != ''")
        .selectExpr("log_uuid", "k + 1 AS line_no", "line")
    )


def compare_engines(timings: DataFrame) -> DataFrame:
    """Compute the exact median and 95th percentile of total time per engine and side.

    `slowdown` is the ratio of this engine's median to the other engine's for the same side.
    """
    return (
        compute_value_ranks(timings, ["engine", "side"], "tot_ms")
        .groupBy("engine", "side", F.expr("total AS n_runs"))
        .agg(
            F.expr(
                f"max(tot_ms) FILTER (WHERE {contains_quantile_expr(1, 2)}) AS median_ms"
            ),
            F.expr(
                f"max(tot_ms) FILTER (WHERE {contains_quantile_expr(95, 100)}) AS p95_ms"
            ),
        )
        .withColumn("both", F.sum("median_ms").over(Window.partitionBy("side")))
        .selectExpr(
            "* EXCEPT (both)", "try_divide(median_ms, both - median_ms) AS slowdown"
        )
    )


def assign_response_periods(logs: DataFrame, timeout_seconds: int) -> DataFrame:
    """Assign each request to its time `period`, and each response to its own and the previous one.

    Periods are as long as the timeout, so they split a busy connection into groups that each
    contain every response their requests could match.
    """
    event_period = period_index("logged_at", timeout_seconds)
    return logs.filter("event_name IN ('request', 'reply', 'error')").selectExpr(
        "*",
        f"explode(sequence({event_period} - int(event_name != 'request'), {event_period})) AS period",
    )


def with_first_responses(period_events: DataFrame) -> DataFrame:
    """Return each request with the next response in its connection and period, as `answer`.

    This avoids a pairwise join. Events are reduced to the first response per timestamp, which is
    backfilled with a two-level scan, so a high-volume connection does not cause skew.
    """
    keys = ["conn_id", "period"]
    first_response = "min(struct(logged_at, log_uuid, event_name)) FILTER (WHERE event_name != 'request')"
    per_timestamp = period_events.groupBy(*keys, "logged_at").agg(
        F.expr(f"{first_response} AS answer")
    )
    time_desc = f"-{to_microseconds('logged_at')}"
    responses = with_prefix_aggregates(
        per_timestamp, keys, time_desc, SLOT_BITS, later=("min", "answer")
    )
    responses = responses.selectExpr(*keys, "logged_at", "nvl(answer, later) AS answer")
    return period_events.filter("event_name = 'request'").join(
        responses, [*keys, "logged_at"]
    )


def classify_request_outcomes(
    period_events: DataFrame, timeout_seconds: int
) -> DataFrame:
    """Derive each request's `outcome` and latency from the first response within the timeout."""
    latency = milliseconds_between("logged_at", "answer.logged_at")
    return (
        with_first_responses(period_events)
        .selectExpr(
            "*",
            f"answer.logged_at - logged_at <= {seconds(timeout_seconds)} AS in_time",
        )
        .selectExpr(
            "log_uuid",
            "conn_id",
            """CASE WHEN in_time IS NOT TRUE THEN 'timed_out'
                    WHEN answer.event_name = 'error' THEN 'failed' ELSE 'replied' END AS outcome""",
            f"if(in_time, {latency}, NULL) AS latency_ms",
        )
    )

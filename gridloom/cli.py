"""Run a job or a predefined query on a directory of Parquet tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from gridloom.affine import AffineMap
from gridloom.jobs import (
    boards,
    cleaning,
    edits,
    history,
    indexing,
    maps,
    readings,
    service_logs,
    vectors,
)
from gridloom.plans.index import discover_queries
from gridloom.rules import Rule
from gridloom.sources.scratch import ScratchScope
from gridloom.sources.tables import FILES_PER_BATCH, read_table, stream_table
from gridloom.sources.versioned import VersionedTable
from gridloom.streaming import edits as live_edits
from gridloom.streaming import readings as live_readings
from gridloom.streaming import service_logs as live_logs

JOBS = {
    "ingest": readings.ingest,
    "publish": readings.clean_and_publish,
    "episodes": readings.publish_episodes,
    "level-sweep": cleaning.sweep_levels,
    "clean-by-own-rule": cleaning.clean_by_own_rule,
    "clean-resumably": cleaning.clean_resumably,
    "merge": edits.merge_changes,
    "refresh": edits.refresh_cleaned,
    "history": history.record_history,
    "burn-polygons": maps.publish_polygon_map,
    "apportion": maps.publish_apportioned,
    "export-polygons": vectors.export_class_polygons,
    "import-polygons": vectors.import_polygons,
    "burn-lines": vectors.publish_line_density,
    "tracks": vectors.publish_tracks,
    "index": indexing.index_cells,
    "extract-zones": indexing.extract_zones,
    "extract-polygons": indexing.extract_polygons,
    "regrid": maps.publish_regridded,
    "resample": maps.publish_resampled,
    "surfaces": maps.publish_surfaces,
    "contours": maps.publish_contours,
    "summits": maps.publish_summits,
    "isolation": maps.publish_isolation,
    "viewsheds": maps.publish_viewsheds,
    "advance-boards": boards.advance,
    "size-sweep": boards.sweep_sizes,
    "publish-timings": boards.publish_timings,
    "take-in-requests": service_logs.take_in_requests,
    "load-timings": service_logs.load_timings,
}
# Streaming jobs, which read their first input table as a stream.
STREAMS = {
    "live-cell-totals": live_readings.start_cell_totals,
    "live-daily-maps": live_readings.start_daily_maps,
    "live-gap-alerts": live_readings.start_gap_alerts,
    "live-tile-activity": live_readings.start_tile_activity,
    "live-neighbor-state": live_edits.start_neighbor_state,
    "live-log-index": live_logs.start_log_index,
    "live-request-outcomes": live_logs.start_request_outcomes,
}
# Maps job parameter names to input tables. All other parameters become command-line options.
TABLES = {
    "boards": "dense_boards",
    "changes": "cell_changes",
    "districts": "districts",
    "grids": "grids",
    "lines": "lines",
    "logs": "gateway_logs",
    "observers": "observers",
    "polygons": "polygons",
    "rasters": "raster_rows",
    "readings": "cell_readings",
    "rules": "grid_rules",
    "stored": "stored_cells",
    "zones": "grid_zones",
}
OPTION_TYPES = {
    AffineMap: AffineMap.parse,
    Rule: Rule.parse,
    int: int,
    int | None: int,
    list[int]: lambda text: [int(number) for number in text.split(",")],
}


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        p for p in inspect.signature(job).parameters.values() if p.name not in TABLES
    ]


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--input", required=True, help="the folder that holds the input tables"
    )
    common.add_argument("--conf", action="append", default=[], metavar="SETTING=VALUE")
    parser = argparse.ArgumentParser(prog="gridloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    query_parser = subparsers.add_parser(
        "query", parents=[common], help="Show or store a query's result."
    )
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument(
        "--output", help="store the result in this folder instead of showing it"
    )
    for name, job in (JOBS | STREAMS).items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
        )
        for option in _get_job_options(job):
            required = option.default is option.empty
            job_parser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=OPTION_TYPES.get(option.annotation, str),
                required=required,
                default=option.default,
                help=None if required else f"default: {option.default}",
            )
        if name in STREAMS:
            job_parser.add_argument(
                "--files-per-batch", type=int, default=FILES_PER_BATCH
            )
    return parser


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.command == "query":
        result = discover_queries()[args.name](spark, args.input)
        if args.output:
            VersionedTable(spark, args.output).replace(result)
        else:
            result.show()
        return

    job = (JOBS | STREAMS)[args.command]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    first_table, *other_tables = (
        TABLES[name] for name in inspect.signature(job).parameters if name in TABLES
    )
    other_dfs = [read_table(spark, args.input, name) for name in other_tables]
    if args.command in STREAMS:
        stream_df = stream_table(spark, args.input, first_table, args.files_per_batch)
        job(stream_df, *other_dfs, **options).awaitTermination()
    else:
        job(read_table(spark, args.input, first_table), *other_dfs, **options).show()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the command, and clean up its scratch tables."""
    args = _build_parser().parse_args(argv)
    spark_conf = {"spark.ui.enabled": "false"} | dict(
        pair.split("=", 1) for pair in args.conf
    )
    spark = (
        SparkSession.builder.appName("gridloom").config(map=spark_conf).getOrCreate()
    )
    with ScratchScope(spark):
        _run_command(spark, args)

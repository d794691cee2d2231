"""Jobs that ingest the raw sensor feed and publish a cleaned map and a catalog of episodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.functions.coordinates import EXTENT_COLUMNS
from gridloom.operators.bands import read_bands, write_bands
from gridloom.operators.catalog import validate_positions, deduplicate_valid_readings
from gridloom.operators.episodes import summarize_episodes, label_episodes
from gridloom.operators.focal import clean_values
from gridloom.operators.joins import union_all
from gridloom.rules import Rule
from gridloom.sources.scratch import ScratchScope
from gridloom.sources.tables import validate_file_columns
from gridloom.sources.versioned import VersionedTable


def ingest(readings: DataFrame, grids: DataFrame, output: str) -> DataFrame:
    """Deduplicate new readings into `readings`, or into `quarantine` if their position is invalid.

    Both tables record the arrival `day` and the `outcome`. The `deliveries` table holds row counts
    per input file, so duplicates are counted whichever run they arrive in, and reprocessing a file
    is idempotent. Returns `n_readings` and the duplicate count `n_copies` by day and outcome.
    """
    validate_file_columns(readings)
    spark = readings.sparkSession
    key = ["day", "reading_id"]
    group_cols = ["day", "outcome"]
    validated = validate_positions(
        readings.withColumn("file", F.input_file_name()), grids, "reading_id"
    )
    validated = validated.selectExpr(
        *readings.columns,
        "nvl(fault, 'accepted') AS outcome",
        "date(received_at) AS day",
        "file",
    )
    deduplicated = validated.drop("file").distinct()
    accepted = VersionedTable(spark, f"{output}/readings", key, partition_by=["day"])
    accepted.insert_new(
        deduplicated.filter("outcome = 'accepted'").hint("rebalance", "day")
    )
    quarantine = VersionedTable(spark, f"{output}/quarantine", key)
    quarantine.insert_new(deduplicated.filter("outcome != 'accepted'"))
    deliveries = VersionedTable(spark, f"{output}/deliveries", ["file", *group_cols])
    deliveries.upsert(
        validated.groupBy(deliveries.key).agg(F.expr("count(*) AS n_rows"))
    )
    return (
        union_all(table.read() for table in (accepted, quarantine, deliveries))
        .groupBy(group_cols)
        .agg(
            F.expr("count(reading_id) AS n_readings"),
            F.expr("greatest(sum(n_rows) - count(reading_id), 0) AS n_copies"),
        )
    )


def clean_and_publish(
    readings: DataFrame, grids: DataFrame, output: str, rule: Rule, bands: int
) -> DataFrame:
    """Bin readings into cells, apply one cleaning pass, then publish and return the `map` table.

    The map is partitioned by row band and replaces the previous version. Readings without a valid
    position go to `quarantine`, with a `reason`.
    """
    validate_int("bands", bands, 1)
    spark = readings.sparkSession
    rejected = validate_positions(readings, grids, "reading_id").filter(
        "fault IS NOT NULL"
    )
    VersionedTable(spark, f"{output}/quarantine").replace(
        rejected.selectExpr(*readings.columns, "fault AS reason").distinct()
    )
    valid_readings = deduplicate_valid_readings(readings, grids, "nvl(v, 0) AS v")
    write_bands(clean_values(valid_readings, rule), f"{output}/map", bands)
    return read_bands(spark, f"{output}/map")


def publish_episodes(
    readings: DataFrame, grids: DataFrame, output: str, tolerance_seconds: int = 300
) -> DataFrame:
    """Cluster readings that are adjacent in space and time, then write and return `episodes`.

    The `members` table has one row per reading, with its `episode_id`.
    """
    spark = readings.sparkSession
    valid_readings = deduplicate_valid_readings(readings, grids, "v", "observed_at")
    members = VersionedTable(spark, f"{output}/members")
    with ScratchScope(spark):
        members.replace(
            label_episodes(valid_readings, tolerance_seconds).drop(*EXTENT_COLUMNS)
        )
    episodes = VersionedTable(spark, f"{output}/episodes")
    episodes.replace(summarize_episodes(members.read()))
    return episodes.read()

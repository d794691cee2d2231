"""Test episode labeling across tile boundaries and in skewed tiles, and its shuffle volume."""

import random
from datetime import datetime, timedelta

import pytest

from gridloom.operators import episodes, parts
from gridloom.operators.tiles import per_tile
from tests import brute_force
from tests.helpers import sort_rows, rows

READING_SCHEMA = (
    "reading_id LONG, grid_id STRING, i LONG, j LONG, v INT, observed_at TIMESTAMP_NTZ"
)
NOON_SQL = "TIMESTAMP_NTZ '2025-03-01 12:00:00'"


def generate_random_readings():
    """Generate readings for two 12 x 13 grids with a hot cell each and many gaps at the time tolerance."""
    rng, readings = random.Random(5), []
    for reading_id in rng.sample(range(-(10**6), 10**6), 4000):
        cell = (
            (4, 9) if rng.random() < 0.1 else (rng.randint(1, 12), rng.randint(1, 13))
        )
        offset = timedelta(
            seconds=100 * rng.randrange(300), microseconds=rng.randrange(2)
        )
        grid_id = rng.choice("ab")
        v = rng.randrange(-5, 99)
        readings.append((reading_id, grid_id, *cell, v, datetime(2025, 3, 9) + offset))
    return readings


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    ("side", "part_rows"), [(1, 5000), (4, 5000), (4, 50), (64, 200)]
)
def test_episodes_are_independent_of_tile_and_partition_size(
    spark, settings, monkeypatch, side, part_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    monkeypatch.setattr(parts, "DRAW_ONE_IN", 2)
    monkeypatch.setattr(parts, "ROWS_PER_PART", part_rows)
    readings = generate_random_readings()
    expected = {min(episode)[0]: episode for episode in brute_force.episodes(readings)}
    readings_df = spark.createDataFrame(readings, READING_SCHEMA).selectExpr(
        "*", "12 AS height", "13 AS width"
    )
    labeled_df = episodes.label_episodes(readings_df, 300, side)
    assert rows(labeled_df) == sort_rows(
        (*reading, 12, 13, episode_id)
        for episode_id, episode in expected.items()
        for reading in episode
    )
    summary_df = episodes.summarize_episodes(labeled_df)
    assert rows(summary_df, "episode_id", "n_readings", "n_cells") == sort_rows(
        (episode_id, len(episode), len({reading[2:4] for reading in episode}))
        for episode_id, episode in expected.items()
    )


def test_wide_episode_shuffles_only_tile_boundaries_with_halo(spark, monkeypatch):
    shuffled_row_counts = []

    def per_tile_spy(replicated_df, *args):
        shuffled_row_counts.append(replicated_df.count())
        return per_tile(replicated_df, *args)

    monkeypatch.setattr(episodes, "per_tile", per_tile_spy)
    readings_df = spark.range(256 * 256).selectExpr(
        "id AS reading_id",
        "1L AS grid_id",
        "id div 256 + 1 AS i",
        "id % 256 + 1 AS j",
        "2 AS v",
        f"{NOON_SQL} AS observed_at",
        "256 AS height",
        "256 AS width",
    )
    summary_df = episodes.summarize_episodes(episodes.label_episodes(readings_df, 300))
    assert rows(summary_df, "episode_id", "n_cells", "total_v") == [
        (0, 65_536, 131_072)
    ]
    assert 0 < sum(shuffled_row_counts) < 65_536 // 8

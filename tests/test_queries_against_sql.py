"""Check that every query with reference SQL returns the same result as that SQL."""

import pytest

from gridloom.plans import boards, cleaning, feeds, focal, layout, learning, terrain
from gridloom.plans.index import discover_queries, get_reference_sql
from tests.helpers import assert_same_table, sql

SQL_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_reference_sql(spark, data_dir, name):
    query = SQL_QUERIES[name]
    assert_same_table(query(spark, data_dir), sql(data_dir, get_reference_sql(query)))


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "query",
    [
        cleaning.grid_filter_own_rule,
        feeds.readings_ingest,
        focal.hotspot_scores,
        focal.zonal_statistics,
        layout.grid_unpack_rows,
        learning.rule_scorecard,
        terrain.raster_viewshed,
    ],
)
def test_salted_joins_match_reference_sql(spark, awkward_dir, query):
    assert_same_table(
        query(spark, awkward_dir), sql(awkward_dir, get_reference_sql(query))
    )


def test_sweep_timing_counts_match_reference_sql(spark, awkward_dir):
    counts_df = boards.sweep_timings_publish(spark, awkward_dir).select(
        "side", "n_boards", "n_end"
    )
    assert_same_table(counts_df, sql(awkward_dir, boards.SWEEP_COUNTS_SQL))

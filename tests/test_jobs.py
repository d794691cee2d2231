"""Test the side outputs of batch jobs and their behavior on reruns."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from gridloom import DENOISE, LIFE, Rule, cli
from gridloom.jobs import boards, cleaning, edits, history, readings, service_logs
from gridloom.learning.regression import fit_runtime_model
from gridloom.operators.joins import union_all
from gridloom.operators.service_logs import compare_engines, parse_timing_records
from gridloom.plans import feeds
from gridloom.plans import cleaning as cleaning_plans
from gridloom.plans.inputs import tables
from gridloom.plans.shapes import GLIDER
from gridloom.sources.tables import read_table
from gridloom.sources.versioned import VersionedTable
from tests import made_up
from tests.helpers import assert_same_table, parse_ascii_grid, rows, sql


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def written(spark, out):
    return lambda name: VersionedTable(spark, f"{out}/{name}").read()


def create_input_df(spark, name, data):
    return spark.createDataFrame(made_up.to_arrow_table(name, data))


def list_output_dirs(tmp_path, pattern):
    return sorted(path.name for path in (tmp_path / "out").glob(pattern))


def test_ingest_deduplicates_readings_across_overlapping_runs(
    spark, awkward_dir, tmp_path, out, written
):
    readings_df, grids_df = tables(spark, awkward_dir, "cell_readings", "grids")
    readings.ingest(readings_df.filter("reading_id < 1000"), grids_df, out)
    for _ in range(2):
        report_df = readings.ingest(readings_df, grids_df, out)
        assert_same_table(report_df, sql(awkward_dir, feeds.READINGS_INGEST_SQL))
    combined_df = written("readings").union(written("quarantine"))
    assert rows(combined_df, *readings_df.columns) == rows(readings_df.distinct())
    assert len(list_output_dirs(tmp_path, "readings/version=1/day=*")) == 3


def test_ingest_counts_duplicates_in_later_files(spark, awkward_dir, tmp_path, out):
    table = pq.read_table(f"{awkward_dir}/cell_readings.parquet")
    (input_dir := tmp_path / "cell_readings.parquet").mkdir()
    grids_df = read_table(spark, awkward_dir, "grids")
    batch_size = len(table) // 3 + 1
    for batch_id in (0, 1, 2, 2):
        pq.write_table(
            table.slice(batch_id * batch_size, batch_size),
            input_dir / f"{batch_id}.parquet",
        )
        report_df = readings.ingest(
            read_table(spark, str(tmp_path), "cell_readings"), grids_df, out
        )
    assert set(table["reading_id"][:batch_size].to_pylist()) & set(
        table["reading_id"][batch_size:].to_pylist()
    )
    assert_same_table(report_df, sql(awkward_dir, feeds.READINGS_INGEST_SQL))
    assert report_df.selectExpr("sum(n_readings + n_copies)").first()[0] == len(table)


def test_ingest_rejects_file_with_missing_column(spark, awkward_dir, tmp_path, out):
    table = pq.read_table(f"{awkward_dir}/cell_readings.parquet")
    input_dir = tmp_path / "in box" / "cell_readings.parquet"
    input_dir.mkdir(parents=True)
    pq.write_table(table, input_dir / "a.parquet")
    pq.write_table(table.drop_columns("sensor_id"), input_dir / "b.parquet")
    readings_df = read_table(spark, str(input_dir.parent), "cell_readings")
    with pytest.raises(ValueError, match="b.parquet lacks sensor_id"):
        readings.ingest(readings_df, read_table(spark, awkward_dir, "grids"), out)
    assert list_output_dirs(tmp_path, "*") == []


def test_republishing_leaves_no_stale_cells(spark, awkward_dir, tmp_path, out, written):
    readings_df, grids_df = tables(spark, awkward_dir, "cell_readings", "grids")
    readings.clean_and_publish(
        readings_df, grids_df, out, Rule(range(1, 9), range(9)), bands=6
    )
    assert list_output_dirs(tmp_path, "map/version=1/band=*") == [
        f"band={band}" for band in range(6)
    ]
    readings.clean_and_publish(readings_df, grids_df, out, DENOISE, bands=4)
    assert_same_table(written("map"), sql(awkward_dir, feeds.GRID_CLEAN_PUBLISH_SQL))
    expected_rejected = sql(awkward_dir, feeds.REJECTED_READINGS_SQL)
    assert_same_table(written("quarantine").drop("reason"), expected_rejected)


def test_resume_skips_checkpointed_passes_and_ignores_incomplete_checkpoint(
    spark, awkward_dir, tmp_path, out, written
):
    readings_df, grids_df = tables(spark, awkward_dir, "cell_readings", "grids")
    cleaning.clean_resumably(
        readings_df, grids_df, out, DENOISE, 10, save_every=3, stop_after=4
    )
    assert list_output_dirs(tmp_path, "saves/*/*") == ["after_pass_3", "after_pass_4"]
    assert list_output_dirs(tmp_path, "cells") == []
    # Write a deliberately corrupt file to simulate an interrupted checkpoint.
    incomplete_dir = (
        tmp_path
        / "out"
        / "saves"
        / f"rule_{DENOISE.mask}"
        / "after_pass_7"
        / "version=1"
    )
    incomplete_dir.mkdir(parents=True)
    (incomplete_dir / "part-0.parquet").write_text("PAR1")

    with pytest.raises(ValueError, match="began with other cells"):
        cleaning.clean_resumably(
            readings_df.filter("grid_id != 3"), grids_df, out, DENOISE, 10, save_every=3
        )
    report_df = cleaning.clean_resumably(
        readings_df, grids_df, out, DENOISE, 10, save_every=3
    )
    assert list_output_dirs(tmp_path, "saves/*/after_pass_[34]/*") == ["version=1"] * 2
    assert_same_table(
        report_df, sql(awkward_dir, cleaning_plans.GRID_PASSES_RESUME_SQL)
    )
    expected_cells = sql(awkward_dir, cleaning_plans.CELLS_AFTER_TEN_PASSES_SQL)
    assert_same_table(written("cells"), expected_cells)


def test_checkpoints_from_other_rules_and_pass_counts_do_not_affect_result(
    spark, awkward_dir, out
):
    readings_df, grids_df = tables(spark, awkward_dir, "cell_readings", "grids")
    for rule, passes in [(LIFE, 5), (DENOISE, 8), (DENOISE, 2), (DENOISE, 10)]:
        report_df = cleaning.clean_resumably(readings_df, grids_df, out, rule, passes)
    assert_same_table(
        report_df, sql(awkward_dir, cleaning_plans.GRID_PASSES_RESUME_SQL)
    )


def test_reports_grids_with_missing_or_invalid_rules(spark, awkward_dir, out, written):
    input_dfs = tables(spark, awkward_dir, "cell_readings", "grids", "grid_rules")
    cleaning.clean_by_own_rule(*input_dfs, out)
    assert dict(rows(written("unchanged"), "grid_id", "reason")) == {
        4: "invalid_counts",
        5: "no_rule",
        6: "unknown_rule",
        7: "invalid_counts",
        10: "invalid_passes",
        11: "invalid_counts",
    }


def test_merge_is_order_independent_and_idempotent(spark, awkward_dir, out, written):
    stored_df, changes_df, grids_df = tables(
        spark, awkward_dir, "stored_cells", "cell_changes", "grids"
    )
    newer_changes_df = changes_df.filter(
        f"changed_at > TIMESTAMP_NTZ '{made_up.START_TIME + timedelta(hours=1)}'"
    )
    edits.merge_changes(stored_df, newer_changes_df, grids_df, out)
    for _ in range(2):
        merged_df = edits.merge_changes(stored_df, changes_df, grids_df, out)
        assert_same_table(merged_df, sql(awkward_dir, feeds.CELLS_MERGE_CHANGES_SQL))
    assert spark.read.parquet(
        VersionedTable(spark, f"{out}/cells").current_folders()[-1]
    ).isEmpty()
    ids, reasons = zip(*rows(written("quarantine"), "change_id", "reason"))
    assert len(set(ids)) == len(ids)
    assert set(reasons) == {
        "null_position",
        "unknown_grid",
        "outside_extent",
        "unknown_op",
    }


def test_incremental_refresh_matches_full_recompute(spark, awkward_dir, out, written):
    stored_df, changes_df, grids_df = tables(
        spark, awkward_dir, "stored_cells", "cell_changes", "grids"
    )
    expected = sql(awkward_dir, feeds.REFRESHED_MAP_SQL)
    edits.refresh_cleaned(
        stored_df, changes_df.filter("change_id < 500"), grids_df, out, DENOISE
    )
    delta_df = edits.refresh_cleaned(stored_df, changes_df, grids_df, out, DENOISE)
    assert_same_table(written("map"), expected)
    edits.apply_delta(delta_df, f"{out}/map")
    assert_same_table(written("map"), expected)


@pytest.mark.parametrize("last_written", ["delta", "map", "blocks", "edits"])
def test_refresh_retried_after_failure_matches_uninterrupted_run(
    spark, awkward_dir, out, written, monkeypatch, last_written
):
    input_dfs = tables(spark, awkward_dir, "stored_cells", "cell_changes", "grids")
    method = "replace" if last_written == "delta" else "upsert"
    original_write = getattr(VersionedTable, method)

    def write_then_fail(table, df):
        original_write(table, df)
        if table.folder.endswith(last_written):
            raise OSError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(VersionedTable, method, write_then_fail)
        edits.refresh_cleaned(*input_dfs, out, DENOISE)
    delta_df = edits.refresh_cleaned(*input_dfs, out, DENOISE)
    assert_same_table(delta_df, sql(awkward_dir, feeds.GRID_REFRESH_CLEANED_SQL))
    assert_same_table(written("map"), sql(awkward_dir, feeds.REFRESHED_MAP_SQL))


@pytest.mark.usefixtures("small_buckets")
@pytest.mark.parametrize("halves", [(0, 1), (1, 0)])
def test_edit_batches_in_either_order_match_single_run(
    spark, awkward_dir, out, written, halves
):
    stored_df, changes_df, grids_df = tables(
        spark, awkward_dir, "stored_cells", "cell_changes", "grids"
    )
    for parity in halves:
        edits.refresh_cleaned(
            stored_df,
            changes_df.filter(f"change_id & 1 = {parity}"),
            grids_df,
            out,
            DENOISE,
        )
    assert_same_table(written("map"), sql(awkward_dir, feeds.REFRESHED_MAP_SQL))


@pytest.mark.usefixtures("small_buckets")
def test_single_edit_reads_only_affected_bucket(spark, tmp_path, out):
    grids_df = create_input_df(spark, "grids", [(1, None, None, 50_000, 9, None)])
    square_cells = [
        (1, top + i, j, 1)
        for top in range(500, 50_000, 1024)
        for i, j in parse_ascii_grid("##", "##")
    ]
    stored_df = create_input_df(spark, "stored_cells", square_cells)
    edits.refresh_cleaned(
        stored_df, create_input_df(spark, "cell_changes", []), grids_df, out, DENOISE
    )
    n_corrupted = 0
    for table, column, affected_index in (
        ("blocks", "block_i", 500 // 8),
        ("map", "i", 501),
    ):
        for bucket in tmp_path.glob(f"out/{table}/version=2/bucket=*"):
            if affected_index not in pq.read_table(bucket)[column].to_pylist():
                # Corrupt the unaffected buckets so that any attempt to read them fails.
                n_corrupted += len(
                    [file.write_text("PAR1") for file in bucket.glob("*.parquet")]
                )
    edit_df = create_input_df(
        spark, "cell_changes", [(1, 1, 501, 3, "set", 1, made_up.START_TIME)]
    )
    assert rows(edits.refresh_cleaned(stored_df, edit_df, grids_df, out, DENOISE)) == [
        (1, 501, 3, "added")
    ]
    assert n_corrupted >= 8


def test_late_arriving_changes_update_history(spark, awkward_dir, out):
    stored_df, changes_df, grids_df = tables(
        spark, awkward_dir, "stored_cells", "cell_changes", "grids"
    )
    for batch_filter in ("change_id & 1 = 1", "change_id & 3 != 1"):
        versions_df = history.record_history(
            stored_df, changes_df.filter(batch_filter), grids_df, out
        )
    assert_same_table(versions_df, sql(awkward_dir, feeds.CELLS_HISTORY_SQL))
    as_of = sorted(rows(changes_df, "changed_at"))[changes_df.count() // 2][0]
    changes_as_of_df = changes_df.filter(f"changed_at <= TIMESTAMP_NTZ '{as_of}'")
    merged_df = edits.merge_changes(stored_df, changes_as_of_df, grids_df, out).drop(
        "change_id"
    )
    assert rows(history.cells_as_of(spark, out, as_of)) == rows(merged_df)


def create_glider_boards_df(spark):
    def make_board(side):
        cells = [int(divmod(k, side + 2) in GLIDER) for k in range((side + 2) ** 2)]
        return side, side, cells

    return create_input_df(
        spark, "dense_boards", [make_board(side) for side in (8, 16, 32)]
    )


def test_size_sweep_moves_gliders_to_expected_cells(spark, out):
    # After 4k + 2 passes a glider has this shape, shifted k cells down and to the right.
    shape = parse_ascii_grid("...", "..#", "#.#", ".##")
    outcomes_df = boards.sweep_sizes(create_glider_boards_df(spark), out, 3, 5)
    assert dict(rows(outcomes_df, "side", "end_cells")) == {
        side: sorted((i + k) * (side + 2) + j + k for i, j in shape)
        for side, k in {8: 2, 16: 6, 32: 14}.items()
    }


def test_published_timings_round_trip_through_reply_parser(spark, out):
    timings_df = boards.publish_timings(create_glider_boards_df(spark), out, 4, 6)
    assert rows(timings_df, "side", "n_boards", "n_end") == [
        (16, 1, 5),
        (32, 1, 5),
        (64, 0, 0),
    ]
    parsed_df = parse_timing_records(
        timings_df.selectExpr("string(side) AS log_uuid", "report AS payload")
    )
    parsed_df = parsed_df.drop("log_uuid", "record_no")
    assert timings_df.select(parsed_df.columns).dtypes == parsed_df.dtypes
    assert rows(timings_df, *parsed_df.columns) == rows(parsed_df)
    combined_df = union_all([timings_df, parsed_df])
    assert rows(compare_engines(combined_df), "side", "n_runs") == [
        (16, 2),
        (32, 2),
        (64, 2),
    ]
    assert rows(fit_runtime_model(timings_df, 128), "engine", "n_runs") == [
        ("spark", 3)
    ]


def test_advance_preserves_schema_and_quarantines_invalid_boards(
    spark, awkward_dir, out, written
):
    boards_df = read_table(spark, awkward_dir, "dense_boards")
    assert boards.advance(boards_df, out).schema == boards_df.schema
    reasons = [reason for (reason,) in rows(written("quarantine"), "reason")]
    assert reasons == ["bad_side"] * 3 + ["no_cells"] + ["wrong_length"] * 2


def test_requests_are_parsed_into_work_items(spark, tmp_path, out, written):
    # Synthetic log payloads.
    payloads = {"a": "mpi,3,4", "b": "spark,10,10", "c": "gpu,3,4"}
    logs = [
        (uuid, "request", payload, "host", 1, made_up.START_TIME)
        for uuid, payload in payloads.items()
    ]
    service_logs.take_in_requests(create_input_df(spark, "gateway_logs", logs * 2), out)
    assert rows(written("work_items")) == [
        ("a", 16, 26, "mpi"),
        ("a", 8, 10, "mpi"),
        ("b", 1024, 2042, "spark"),
    ]
    assert list_output_dirs(tmp_path, "work_items/*/mode=*") == [
        "mode=mpi",
        "mode=spark",
    ]
    assert rows(written("quarantine")) == [("c", "gpu,3,4", "unknown_mode")]


def test_load_timings_is_idempotent(spark, out, written):
    # Synthetic reply with an unparseable line, one valid record and a truncated record.
    reply = f"note\r\n\n{made_up.RECORD_TEMPLATE.format('MPI', 8, 0.25, 1)}\r\n**DONE MPI**\ntam=1"
    logs_df = create_input_df(
        spark, "gateway_logs", [("a", "reply", reply, "host", 1, made_up.START_TIME)]
    )
    for _ in range(2):
        assert rows(service_logs.load_timings(logs_df, out)) == [
            ("a", 1, "mpi", 8, 10, 250, 1000)
        ]
    unparsed_lines = [(1, "note"), (5, "**DONE MPI**"), (6, "tam=1")]
    assert rows(written("quarantine"), "line_no", "line") == unparsed_lines


@pytest.mark.usefixtures("spark")
def test_size_sweep_reports_durations(awkward_dir, out, written):
    cli.main(
        [
            "size-sweep",
            "--input",
            awkward_dir,
            "--output",
            out,
            "--powmin=1",
            "--powmax=3",
        ]
    )
    report = rows(
        written("report"), "side", "setup_seconds", "compute_seconds", "total_seconds"
    )
    assert [side for side, *_ in report] == [2, 4, 8]
    assert all(
        total == pytest.approx(setup + compute) for _, setup, compute, total in report
    )
    completed_df = written("outcomes").filter("status = 'done'")
    assert set(rows(completed_df, "side", "passes")) == {(2, 0), (8, 10)}


def test_cli_runs_batch_and_streaming_queries(awkward_dir, out, written):
    cli.main(
        ["query", "grid_rasterize", "--input", awkward_dir, "--output", f"{out}/batch"]
    )
    cli.main(["live-cell-totals", "--input", awkward_dir, "--output", out])
    assert rows(written("cells").drop("last_observed_at")) == rows(written("batch"))


@pytest.mark.parametrize(
    "command",
    ["publish --bands 4 --rule B03/S23", "size-sweep --powmin 3.5 --powmax 5"],
)
def test_cli_rejects_invalid_options(command):
    with pytest.raises(SystemExit):
        cli.main([*command.split(), "--input", "in", "--output", "out"])

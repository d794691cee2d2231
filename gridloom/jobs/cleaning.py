"""Multi-pass cleaning jobs: across resolution levels, with per-grid rules, and with checkpoints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.arguments import inclusive_range, validate_int
from gridloom.functions.coordinates import EXTENT_COLUMNS, GRID_KEY
from gridloom.operators.blocks import build_occupancy_blocks, pack_blocks, unpack_blocks
from gridloom.operators.joins import union_all
from gridloom.operators.passes import (
    PASSES_PER_STAGE,
    filter_per_grid,
    filter_passes,
    compute_pass_history,
)
from gridloom.operators.pyramid import BOUNDING_BOX_AGGS, MAX_LEVEL, explode_levels
from gridloom.operators.rulebook import assign_rules
from gridloom.rules import Rule
from gridloom.sources.files import HadoopFileSystem
from gridloom.sources.scratch import materialize, store
from gridloom.sources.versioned import VersionedTable


def sweep_levels(
    readings: DataFrame,
    grids: DataFrame,
    output: str,
    rule: Rule,
    passes: int,
    min_level: int,
    max_level: int,
) -> DataFrame:
    """Clean every grid at each resolution level, then write and return the `report` table.

    The report has one row per grid and level, with the cell counts before and after cleaning and
    the final bounding box.
    """
    validate_int("passes", passes)
    inclusive_range("level", min_level, max_level, MAX_LEVEL)
    key = [*GRID_KEY, "level"]
    grid_levels = explode_levels(grids.selectExpr(*GRID_KEY), min_level, max_level)
    cells = unpack_blocks(build_occupancy_blocks(readings, grids))
    initial_blocks = materialize(
        pack_blocks(explode_levels(cells, min_level, max_level), key), "levels"
    )
    initial_counts = initial_blocks.selectExpr(*key, "bit_count(bits) AS n")
    final_cells = unpack_blocks(filter_passes(initial_blocks, rule, passes))
    agg_exprs = ["nvl(sum(n), 0) AS n_start", "count(i) AS n_end", *BOUNDING_BOX_AGGS]
    report_table = VersionedTable(readings.sparkSession, f"{output}/report")
    report_table.replace(
        union_all([grid_levels, initial_counts, final_cells])
        .groupBy(*key)
        .agg(*map(F.expr, agg_exprs))
    )
    return report_table.read()


def clean_by_own_rule(
    readings: DataFrame, grids: DataFrame, rules: DataFrame, output: str
) -> DataFrame:
    """Clean each grid with the rule in its catalog entry, then write and return the `cells` table.

    Grids with a missing or invalid rule are listed in the `unchanged` table with a `reason`.
    """
    spark = readings.sparkSession
    catalog = assign_rules(grids.select(*GRID_KEY, *EXTENT_COLUMNS, "rule_id"), rules)
    catalog = store(catalog, "rules", most_passes=F.max("passes"))
    grid_rules = catalog.rows
    passes_per_stage = min(catalog.measures["most_passes"] or 1, PASSES_PER_STAGE)
    VersionedTable(spark, f"{output}/unchanged").replace(
        grid_rules.filter("fault IS NOT NULL").selectExpr(
            *GRID_KEY, "rule_id", "fault AS reason"
        )
    )
    blocks = build_occupancy_blocks(readings, grid_rules, carry=["rule_mask", "passes"])
    cleaned = filter_per_grid(blocks, leg_passes=passes_per_stage)
    cells_table = VersionedTable(spark, f"{output}/cells")
    cells_table.replace(unpack_blocks(cleaned).drop(*EXTENT_COLUMNS))
    return cells_table.read()


def _block_counts_per_pass(checkpoint: DataFrame, first_pass: int) -> DataFrame:
    """Count the occupied, filled and removed cells per block for each pass in a checkpoint.

    Only the first checkpoint also emits rows for its input state, as pass 0.
    """
    return (
        checkpoint.selectExpr(*GRID_KEY, "history", "posexplode(history) AS (k, after)")
        .filter(f"k > 0 OR {first_pass} = 0")
        .selectExpr("*", "history[greatest(k - 1, 0)] AS before")
        .selectExpr(
            *GRID_KEY,
            f"{first_pass} + k AS pass_no",
            "bit_count(after) AS n_cells",
            "bit_count(after & ~before) AS n_filled",
            "bit_count(before & ~after) AS n_removed",
        )
    )


def _validate_input_digest(blocks: DataFrame, path: str) -> None:
    """Check the input's digest against the one stored at `path`, or store it on the first run."""
    digest = list(
        blocks.agg(F.count("*"), F.bit_xor(F.xxhash64(*sorted(blocks.columns)))).first()
    )
    fs = HadoopFileSystem(blocks.sparkSession, path)
    if not fs.exists(path):
        fs.write_json(path, digest)
    elif fs.read_json(path) != digest:
        raise ValueError(
            f"the saves beside {path} began with other cells; use a new output folder"
        )


def clean_resumably(
    readings: DataFrame,
    grids: DataFrame,
    output: str,
    rule: Rule,
    passes: int,
    save_every: int = 8,
    stop_after: int | None = None,
) -> DataFrame:
    """Run cleaning passes with checkpointing and return cell counts per grid and pass.

    Resumes from the last complete checkpoint for this rule in `output`, and raises `ValueError` if
    the checkpoints were created from different input cells. Set `stop_after` to stop early after
    that pass. The `cells` table is written by the run that completes the final pass.
    """
    validate_int("passes", passes, 1)
    validate_int("save_every", save_every, 1, PASSES_PER_STAGE)
    target_pass = passes if stop_after is None else stop_after
    validate_int("stop_after", target_pass, 1, passes)
    spark = readings.sparkSession

    def open_checkpoint(pass_no: int) -> VersionedTable:
        return VersionedTable(
            spark, f"{output}/saves/rule_{rule.mask}/after_pass_{pass_no}"
        )

    blocks = build_occupancy_blocks(readings, grids)
    current_pass = 0
    count_dfs = []
    _validate_input_digest(blocks.filter("bits != 0"), f"{output}/start.json")
    while current_pass < target_pass:
        candidate_passes = range(
            current_pass + 1, min(current_pass + PASSES_PER_STAGE, target_pass) + 1
        )
        checkpoint_pass = next(
            (
                pass_no
                for pass_no in candidate_passes
                if open_checkpoint(pass_no).exists()
            ),
            None,
        )
        if checkpoint_pass is None:
            checkpoint_pass = min(current_pass + save_every, target_pass)
            open_checkpoint(checkpoint_pass).replace(
                compute_pass_history(blocks, rule, checkpoint_pass - current_pass)
            )
        # A checkpoint written by a run with a different target may start at an earlier pass.
        history_slice = f"slice(history, {current_pass - checkpoint_pass - 1}, {checkpoint_pass - current_pass + 1})"
        checkpoint = (
            open_checkpoint(checkpoint_pass)
            .read()
            .withColumn("history", F.expr(history_slice))
        )
        count_dfs.append(_block_counts_per_pass(checkpoint, current_pass))
        blocks = checkpoint.selectExpr(
            "* EXCEPT (history)", "element_at(history, -1) AS bits"
        )
        current_pass = checkpoint_pass
    if current_pass == passes:
        VersionedTable(spark, f"{output}/cells").replace(
            unpack_blocks(blocks).drop(*EXTENT_COLUMNS)
        )

    initial_grids = count_dfs[0].filter("pass_no = 0").selectExpr(*GRID_KEY).distinct()
    grid_passes = initial_grids.selectExpr(
        "*", f"explode(sequence(0, {current_pass})) AS pass_no"
    )
    agg_exprs = (
        f"nvl(sum({name}), 0) AS {name}"
        for name in ("n_cells", "n_filled", "n_removed")
    )
    return (
        union_all([grid_passes, *count_dfs])
        .groupBy(*GRID_KEY, "pass_no")
        .agg(*map(F.expr, agg_exprs))
    )

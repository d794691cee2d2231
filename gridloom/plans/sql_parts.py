"""Shared DuckDB SQL fragments used to build the reference SQL that accompanies the queries."""

IN_BOUNDS_CONDITION = "i BETWEEN 1 AND height AND j BETWEEN 1 AND width"
OFFSET_RANGES = "range(-1, 2) a(di), range(-1, 2) b(dj)"
READINGS_CTE = f"""readings AS (
    SELECT DISTINCT r.*, height, width, layer
    FROM cell_readings r JOIN grids USING (grid_id) WHERE {IN_BOUNDS_CONDITION})"""
SEEN_CTE = f"""seen AS (
    SELECT DISTINCT grid_id, height, width, i, j
    FROM cell_readings JOIN grids USING (grid_id) WHERE {IN_BOUNDS_CONDITION})"""
STORED_CTE = f"""stored AS (
    SELECT grid_id, height, width, i, j, v::BIGINT AS v
    FROM stored_cells JOIN grids USING (grid_id) WHERE {IN_BOUNDS_CONDITION})"""
PIXELS_CTE = f"""pixels AS (
    SELECT DISTINCT grid_id, height, width, i, j, v::BIGINT AS v
    FROM (SELECT grid_id, i, unnest(vals) AS v, generate_subscripts(vals, 1) AS j FROM raster_rows)
    JOIN grids USING (grid_id) WHERE {IN_BOUNDS_CONDITION} AND v IS NOT NULL)"""
BOARD_CELLS_CTE = """well_formed AS (
    SELECT * FROM dense_boards WHERE side >= 1 AND len(cells) = (side + 2::BIGINT) ** 2),
board_cells AS (
    SELECT board_id, side AS height, side AS width, k // (side + 2) AS i, k % (side + 2) AS j, k
    FROM (SELECT board_id, side, unnest(cells) AS x, generate_subscripts(cells, 1) - 1 AS k
          FROM well_formed)
    WHERE x = 1 AND i BETWEEN 1 AND side AND j BETWEEN 1 AND side)"""
MERGED_CTE = f"""winners AS (
    SELECT * FROM cell_changes JOIN grids USING (grid_id) WHERE {IN_BOUNDS_CONDITION} AND op IN ('set', 'clear')
    QUALIFY row_number() OVER (
        PARTITION BY grid_id, i, j ORDER BY changed_at DESC, change_id DESC) = 1),
merged AS (
    SELECT grid_id, height, width, i, j, coalesce(v, 0)::BIGINT AS v, change_id
    FROM winners WHERE op = 'set'
    UNION ALL SELECT *, NULL FROM stored ANTI JOIN winners USING (grid_id, i, j))"""
VALID_RULES_CTE = """valid_rules AS (
    SELECT * FROM grid_rules
    WHERE len(fill_counts) = len([n FOR n IN fill_counts IF n BETWEEN 1 AND 8])
      AND len(keep_counts) = len([n FOR n IN keep_counts IF n BETWEEN 0 AND 8]))"""

DENOISE_CONDITION = "n >= 5 OR occupied AND n >= 2"
ALIVE_CONDITION = "n = 3 OR occupied AND n = 2"
RULE_CONDITION = "list_contains(if(occupied, keep_counts, fill_counts), n)"


def band_sql(row_expr: str) -> str:
    """Build an expression that maps a row index to its band index."""
    return f"if(height < 4, 3, least(({row_expr} - 1) // greatest(height // 4, 1), 3))::INT"


def states_sql(cells_table: str, keys: str = "grid_id") -> str:
    """Build a subquery of `occupied` and neighbor count `n` for each cell and adjacent position."""
    return f"""(
    SELECT {keys}, height, width, i, j, count(*) FILTER (NOT own) AS n, bool_or(own) AS occupied
    FROM (SELECT {keys}, height, width, i + di AS i, j + dj AS j, di = 0 AND dj = 0 AS own
          FROM {cells_table}, {OFFSET_RANGES})
    WHERE {IN_BOUNDS_CONDITION} GROUP BY ALL)"""


def passes_sql(
    cells_table: str, n_passes: int, condition: str, keys: str = "grid_id"
) -> str:
    """Build CTEs `pass_0` to `pass_<n_passes>`, where `pass_k` holds the cells after k passes."""
    columns = f"{keys}, height, width, i, j"
    pass_ctes = (
        f"""pass_{k + 1} AS MATERIALIZED (
        SELECT {columns} FROM {states_sql(f"pass_{k}", keys)} WHERE {condition})"""
        for k in range(n_passes)
    )
    return ",\n".join([f"pass_0 AS (SELECT {columns} FROM {cells_table})", *pass_ctes])


def sweep_sql(sides_sql: str) -> str:
    """Build recursive CTEs ending in `swept`, the final `board_cells` of the given board sizes."""
    return f"""history AS (
    SELECT board_id, 2 * (width - 3) AS to_go, height, width, i, j
    FROM board_cells WHERE width IN ({sides_sql})
    UNION ALL
    SELECT board_id, to_go - 1, height, width, i, j
    FROM {states_sql("history", "board_id, to_go")} WHERE to_go > 0 AND ({ALIVE_CONDITION})),
swept AS (SELECT * FROM history WHERE to_go = 0)"""


def windows_sql(cells_table: str, radius: int = 1) -> str:
    """Build a self-join pairing each cell with the value `w` at each (di, dj) within `radius`."""
    offset_range = f"range({-radius}, {radius + 1})"
    return f"""(
    WITH probes AS MATERIALIZED (
        SELECT *, i + di AS ni, j + dj AS nj FROM {cells_table}, {offset_range} a(di), {offset_range} b(dj))
    SELECT probes.*, other.v AS w FROM probes
    JOIN {cells_table} other ON other.grid_id = probes.grid_id AND other.i = ni AND other.j = nj)"""

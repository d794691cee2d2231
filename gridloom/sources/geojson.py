"""Read and write polygons as newline-delimited GeoJSON features (RFC 7946), which is splittable.

A `geotransform` maps grid coordinates (i, j) to map coordinates (y, x), such as latitude and
longitude. The files list x first. Reading and writing stay in the JVM and need no shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.affine import AffineMap

IDENTITY_TRANSFORM = AffineMap(1, 0, 0, 0, 1, 0)
RINGS_TYPE = "ARRAY<ARRAY<ARRAY<DOUBLE>>>"
# Trimmed from each line: whitespace, the RFC 8142 record separator and the byte order mark.
TRIM_CHARS = " \t\x1e\N{ZERO WIDTH NO-BREAK SPACE}"
# Vertices more than this many cells from the origin cannot be rasterized.
MAX_COORDINATE = 1e14


def _transform_point_exprs(affine: AffineMap, y: str, x: str) -> list[str]:
    """Return SQL expressions for the two coordinates of the transformed point."""
    coefficients = (affine.yy, affine.yx, affine.y0), (affine.xy, affine.xx, affine.x0)
    return [
        f"({float(a)}D * {y} + {float(b)}D * {x} + {float(c)}D)"
        for a, b, c in coefficients
    ]


def _orient_ring_expr(ring: str, geotransform: AffineMap) -> str:
    """Return SQL that reverses a closed ring if the geotransform flips its winding order."""
    return ring if geotransform.determinant > 0 else f"reverse({ring})"


def write_features(
    polygons: DataFrame, folder: str, geotransform: AffineMap = IDENTITY_TRANSFORM
) -> None:
    """Write polygons to a new folder. All columns except `rings` become feature properties.

    Each ring is closed by repeating its first vertex. Rings from `polygonize` are written in the
    winding order that GeoJSON requires, even if the geotransform mirrors them.
    """
    y, x = _transform_point_exprs(geotransform, "at.i", "at.j")
    closed_ring = _orient_ring_expr("concat(ring, slice(ring, 1, 1))", geotransform)
    coordinates = (
        f"transform(rings, ring -> transform({closed_ring}, at -> array({x}, {y})))"
    )
    polygons.selectExpr(
        "'Feature' AS type",
        "struct(* EXCEPT (rings)) AS properties",
        f"struct('Polygon' AS type, {coordinates} AS coordinates) AS geometry",
    ).write.json(folder, ignoreNullFields=False)


def read_features(
    spark: SparkSession,
    path: str,
    properties_schema: str,
    geotransform: AffineMap = IDENTITY_TRANSFORM,
) -> DataFrame:
    """Read GeoJSON features, returning one row per non-blank line, including malformed lines.

    The `properties` struct follows `properties_schema`, with nulls for fields that are missing or
    cannot be cast. `parts` holds the single part of a Polygon or all parts of a MultiPolygon, each
    as `rings` of `i`, `j` points. Z coordinates are ignored. An invalid record has its raw text in
    `line`, null `parts`, and a `fault` of `not_a_feature`, `not_a_polygon`, `bad_coordinates` or
    `open_ring`.
    """

    def field_expr(name: str, data_type: str) -> str:
        return f"try_variant_get(feature, '$.{name}', '{data_type}')"

    def all_rings_expr(condition: str) -> str:
        return f"forall(parts, rings -> size(rings) > 0 AND forall(rings, ring -> {condition}))"

    i, j = _transform_point_exprs(geotransform.inverse(), "get(at, 1)", "get(at, 0)")
    polygon, multipolygon = (
        field_expr("geometry.coordinates", dtype)
        for dtype in (RINGS_TYPE, f"ARRAY<{RINGS_TYPE}>")
    )
    vertices = f"transform({_orient_ring_expr('ring', geotransform)}, at -> struct({i} AS i, {j} AS j))"
    rings = f"transform(rings, ring -> {vertices})"
    is_finite = f"forall(ring, at -> abs(at.i) + abs(at.j) <= {MAX_COORDINATE}D)"
    is_closed = "size(ring) >= 4 AND get(ring, 0) = get(ring, size(ring) - 1)"
    unclosed_parts = "transform(parts, rings -> transform(rings, ring -> slice(ring, 1, size(ring) - 1)))"
    return (
        spark.read.text(path)
        .select(F.btrim("value", F.lit(TRIM_CHARS)).alias("line"))
        .filter("line != ''")
        .selectExpr("line", "try_parse_json(line) AS feature")
        .selectExpr("*", f"{field_expr('geometry.type', 'STRING')} AS kind")
        .selectExpr(
            "*",
            f"if(kind = 'Polygon', array({polygon}), {multipolygon}) AS coordinates",
        )
        .selectExpr("*", f"transform(coordinates, rings -> {rings}) AS parts")
        .selectExpr(
            "*",
            f"""CASE WHEN {field_expr("type", "STRING")} IS DISTINCT FROM 'Feature' THEN 'not_a_feature'
                     WHEN nvl(kind, '') NOT IN ('Polygon', 'MultiPolygon') THEN 'not_a_polygon'
                     WHEN {all_rings_expr(is_finite)} IS NOT TRUE THEN 'bad_coordinates'
                     WHEN NOT {all_rings_expr(is_closed)} THEN 'open_ring' END AS fault""",
        )
        .selectExpr(
            f"{field_expr('properties', f'STRUCT<{properties_schema}>')} AS properties",
            f"if(fault IS NULL, {unclosed_parts}, NULL) AS parts",
            "fault",
            "if(fault IS NULL, NULL, line) AS line",
        )
    )


def extract_feature_rings(features: DataFrame, id_col: str) -> DataFrame:
    """Explode `parts` into one row per ring. The column `id_col` uniquely identifies a feature."""
    return (
        features.selectExpr("* EXCEPT (parts)", "posexplode(parts) AS (part, rings)")
        .selectExpr("* EXCEPT (rings)", "posexplode(rings) AS (number, corners)")
        .selectExpr(
            "* EXCEPT (part, number)",
            f"struct({id_col}, part, number) AS ring",
            "number > 0 AS is_hole",
        )
    )

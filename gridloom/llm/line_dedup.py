"""Remove repeated runs of lines, detected by winnowing over line hashes.

A window is the shortest run starting at a given line that is long enough to delete. Its fingerprint
is its minimum line hash (Schleimer et al., "Winnowing", 2003), so identical windows always share a
fingerprint. Positions whose fingerprint occurs elsewhere are extended in both directions to the
surrounding runs. Identical runs are grouped rather than compared pairwise, which keeps the work
linear however often a line recurs. All but the first occurrence in each group are merged into
maximal runs and deleted. `line_passages` applies the same approach to words, to find long passages
within lines that otherwise differ.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.llm.frames import (
    left_join_on_doc_id,
    join_skewed,
    let,
    deduplicate_by_id,
    quoted,
)
from gridloom.llm.line_copies import likely_origins, find_preserved_copies
from gridloom.llm.line_passages import remove_repeated_passages, find_matches
from gridloom.sources.scratch import ScratchScope, Stored, materialize, store

TRIM_CHARS = " \t\r\x0b\x0c"
RUNS_TYPE = "ARRAY<STRUCT<first_line: INT, last_line: INT>>"


def _hash_lines(text: Column) -> Column:
    """Return the 1-based `number`, `hash` and length (`chars`) of each non-blank line."""
    trimmed = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(TRIM_CHARS))
    )
    lines = F.transform(
        trimmed,
        lambda line, i: F.struct(
            (i + 1).alias("number"),
            F.xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
        ),
    )
    return F.filter(lines, lambda line: line.chars > 0)


def _add_window_widths(lines: Column, min_lines: int, min_chars: int) -> Column:
    """Add the `width` of the window starting at each line, or null if too little text remains."""

    def window_width(lookahead: Column) -> Column:
        def is_long_enough(count: Column) -> Column:
            chars = F.aggregate(
                F.slice(lookahead, 1, count),
                F.lit(0),
                lambda acc, line: acc + line.chars,
            )
            return (count == min_lines) | (chars >= min_chars)

        return F.array_min(
            F.filter(F.sequence(F.lit(1), F.size(lookahead)), is_long_enough)
        )

    return F.transform(
        lines,
        lambda line, i: F.struct(
            F.struct(i.alias("rank"), line.number.alias("number")).alias("place"),
            line.hash.alias("hash"),
            let(F.slice(lines, i + 1, min_lines), window_width).alias("width"),
        ),
    )


def _compute_fingerprints(lines: DataFrame, min_lines: int) -> DataFrame:
    """Return one row per window minimum.

    Each row has the `fingerprint`, the surrounding lines (`around`) and its index in them (`at`).
    """
    minima = """array_distinct(array_compact(transform(lines, (line, start) ->
        start - array_min(transform(
            slice(lines, start + 1, line.width), (other, k) -> struct(other.hash, -k AS back)
        )).back
    )))"""
    positions = f"""inline(transform({minima}, k -> named_struct(
        'fingerprint', lines[k].hash,
        'at', least(k, {min_lines - 1}),
        'around', slice(lines, greatest(k + 2 - {min_lines}, 1), {2 * min_lines - 1})
    )))"""
    return lines.selectExpr("doc_id", positions)


def _extend_matches(matches: DataFrame, min_lines: int) -> DataFrame:
    """Extend each match in both directions to every qualifying run of up to `min_lines` lines.

    Returns each run's `content` hash and its `first` and `last` line. Longer runs are covered by
    these overlapping shorter ones.
    """
    widths = f"sequence(line.width, least({min_lines}, size(around) - start))"
    return (
        matches.selectExpr("*", "posexplode(around) AS (start, line)")
        .filter("start <= at AND at < start + line.width")
        .selectExpr("*", f"explode({widths}) AS width")
        .selectExpr(
            "doc_id",
            "xxhash64(slice(around, start + 1, width).hash) AS content",
            "line.place AS first",
            "around[start + width - 1].place AS last",
        )
    )


def _merged(parts: Column) -> Column:
    """Merge runs that overlap or are separated only by blank lines.

    The runs must be sorted, and none may be nested in another.
    """

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left.last.rank + 1 < right.first.rank, F.lit(True))

    return F.zip_with(
        F.filter(parts, lambda part, i: has_gap(F.get(parts, i - 1), part)),
        F.filter(parts, lambda part, i: has_gap(part, F.get(parts, i + 1))),
        lambda first_part, last_part: F.struct(
            first_part.first.number, last_part.last.number
        ),
    ).cast(RUNS_TYPE)


def _find_repeated_runs(docs: DataFrame, min_lines: int, min_chars: int) -> Stored:
    """Find the `runs` to delete and their `line_origins` for each document with repeats."""
    hashed = let(
        _hash_lines(F.col("text")),
        lambda lines: _add_window_widths(lines, min_lines, min_chars),
    )
    with ScratchScope(docs.sparkSession) as scope:
        lines = store(docs.select("doc_id", hashed.alias("lines")), "lines").rows
        positions = _compute_fingerprints(lines, min_lines)
        shared = (
            positions.groupBy("fingerprint").count().filter("count > 1").drop("count")
        )
        matches = join_skewed(
            positions, store(shared, "fingerprints"), "fingerprint", "doc_id"
        )
        extended = store(_extend_matches(matches, min_lines), "extensions").rows
        location = F.struct("doc_id", "first.number")
        bounds = F.min(location).alias("origin"), F.max(location).alias("latest")
        repeated = extended.groupBy("content").agg(*bounds).filter("origin != latest")
        origins = store(repeated.drop("latest"), "origins")
        sorted_runs = F.sort_array(F.collect_list(F.struct("first", "last")))
        runs = (
            join_skewed(extended, origins, "content", "doc_id")
            .filter(location != F.col("origin"))
            .groupBy("doc_id", "first")
            .agg(F.max("last").alias("last"), F.min("origin.doc_id").alias("origin"))
            .groupBy("doc_id")
            .agg(
                let(sorted_runs, _merged).alias("runs"), likely_origins("line_origins")
            )
        )
        return scope.keep(store(runs, "repeated-runs", n_runs=F.sum(F.size("runs"))))


def _remove_line_runs(text: Column, runs: Column) -> Column:
    """Return `text` without the lines covered by `runs`."""

    def join_remaining(lines: Column) -> Column:
        gaps = F.zip_with(
            F.array_prepend(runs.last_line, 0),
            F.array_append(runs.first_line, F.size(lines) + 1),
            lambda prev_end, next_start: F.slice(
                lines, prev_end + 1, next_start - prev_end - 1
            ),
        )
        return F.array_join(F.flatten(gaps), "\n")

    return F.when(runs.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining)
    )


def _preserve_copies(docs: DataFrame) -> DataFrame:
    origins = (
        F.coalesce(name, F.array())
        for name in docs.columns
        if name.endswith("_origins")
    )
    docs = materialize(
        docs.withColumn("origins", F.array_distinct(F.concat(*origins))), "involved"
    )
    preserved = find_preserved_copies(
        docs.select("doc_id", "origins", "before", "text")
    )
    joined = docs.join(preserved.hint("merge"), "doc_id", "left")
    return joined.withColumn("text", F.coalesce("spared", "text"))


def _temp_column_names(docs: DataFrame) -> dict[str, str]:
    """Map each input column to a temporary name that cannot collide with intermediate columns."""
    return {name: f"own_{i}" for i, name in enumerate(docs.columns)} | {
        "text": "before"
    }


def _remove_repeats(
    docs: DataFrame,
    min_lines: int,
    min_chars: int,
    min_words: int | None,
    spare_copies: bool,
) -> DataFrame:
    """Return each document's deduplicated `text` with the removed `runs` and `passages`.

    Input columns are carried through under the names from `_temp_column_names`. The full set of
    texts is joined twice: with the runs, and with the ids that need further processing.
    """
    validate_int("min_lines", min_lines, 1)
    validate_int("min_chars", min_chars, 1)
    if min_words is not None:
        validate_int("min_words", min_words, 2)
    docs = deduplicate_by_id(docs, "doc_id", "text")
    runs = _find_repeated_runs(docs, min_lines, min_chars)
    renamed = docs.select(
        "doc_id",
        *(quoted(old).alias(new) for old, new in _temp_column_names(docs).items()),
    )
    deduped = left_join_on_doc_id(renamed, runs, runs.measures["n_runs"])
    deduped = deduped.withColumn(
        "text", _remove_line_runs(F.col("before"), F.col("runs"))
    )
    id_dfs = []
    if min_words:
        matches = find_matches(deduped, min_words)
        id_dfs.append(matches.rows.select("doc_id"))
    if spare_copies:
        id_dfs.append(
            runs.rows.selectExpr(
                "explode(array_append(line_origins, doc_id)) AS doc_id"
            )
        )
    if not id_dfs:
        return deduped
    affected_ids = (
        reduce(DataFrame.union, id_dfs)
        .distinct()
        .withColumn("is_involved", F.lit(True))
    )
    deduped = left_join_on_doc_id(deduped, store(affected_ids, "involved-ids"))
    affected = deduped.filter("is_involved")
    if min_words:
        affected = remove_repeated_passages(affected, matches, min_words)
    if spare_copies:
        affected = _preserve_copies(affected)
    return deduped.filter("is_involved IS NULL").unionByName(
        affected, allowMissingColumns=True
    )


def _restore_columns(docs: DataFrame, overrides: dict[str, Column]) -> list[Column]:
    return [
        overrides.get(old, F.col(new)).alias(old)
        for old, new in _temp_column_names(docs).items()
    ]


def delete_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = 200,
    min_words: int | None = None,
) -> DataFrame:
    """Delete from `text` every run of lines that also starts at an earlier position.

    A run qualifies if it has at least `min_lines` lines or `min_chars` characters. Positions are
    ordered by `doc_id`, then by line, so repeats within a document are also deleted and the first
    occurrence of each line is kept. Lines are split on LF, trimmed and compared by a 64-bit hash.
    Blank lines neither count toward a run nor break it, and are deleted if the lines on both sides
    are.

    Returns the columns of `docs` with the updated `text`, plus `deleted_runs`: the 1-based
    `first_line` and `last_line` of each deleted run. An input column of that name is replaced. Null
    and empty texts are unchanged, a fully duplicated text becomes blank, and long texts are never
    truncated. Rows with a null id are dropped, and for duplicate ids the row with the greatest text
    is used. Empty input produces empty output.

    If `min_words` is set, a second pass over the remaining text deletes every passage of at least
    that many words that still occurs in an earlier document, regardless of line breaks, along with
    one trailing space. These are listed in `deleted_passages`, which also replaces any input column
    of that name. Words are split on ASCII whitespace, and A-Z is matched case-insensitively.
    """
    added_columns = {"deleted_runs": F.coalesce("runs", F.array().cast(RUNS_TYPE))}
    if min_words is not None:
        added_columns["deleted_passages"] = F.coalesce("passages", F.array())
    docs = docs.drop(*added_columns)
    return _remove_repeats(docs, min_lines, min_chars, min_words, False).select(
        *_restore_columns(docs, {"text": F.col("text")}),
        *(column.alias(name) for name, column in added_columns.items()),
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = 200,
    length_column: str | None = None,
    min_words: int | None = None,
    spare_copies: bool = False,
) -> DataFrame:
    """Like `delete_repeated_lines`, but return only the input columns and drop rows made blank.

    If `docs` has `length_column`, it is updated to the new length of each modified text.

    Set `spare_copies` when this step is followed by `minhash.drop_near_duplicates` with its default
    method. A text then keeps its repeated lines and passages if it is a verified near duplicate of
    the earlier text that most of them come from, in both the input and the output. It is better to
    drop such an edited copy entirely than to reduce it to fragments that no longer match the
    original.
    """
    deduped = _remove_repeats(docs, min_lines, min_chars, min_words, spare_copies)
    overrides = {"text": F.col("text")}
    is_unchanged = F.expr("text <=> before")
    if length_column in docs.columns:
        length = F.when(is_unchanged, F.col(_temp_column_names(docs)[length_column]))
        overrides[length_column] = length.otherwise(F.length("text"))
    return deduped.filter(is_unchanged | F.col("text").rlike(r"\S")).select(
        _restore_columns(docs, overrides)
    )

"""Deduplicate chat logs by prefix and render them as training text.

A service that logs the full history with every request stores one snapshot of a chat per turn.
Each turn gets a rolling hash of the conversation up to that point. A conversation whose final hash
matches a proper prefix hash of another is such a snapshot, and an anti-join drops it. This step
shuffles only hashes; the message text is shuffled once, for rendering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.llm.frames import join_skewed
from gridloom.sources.scratch import ScratchScope, Stored, store

# Long conversations are hashed in chunks of this many turn numbers. Does not affect the result.
TURNS_PER_PART = 1024
PART = ["conv_id", "part"]
# The rolling hash consists of two 64-bit halves.
HALVES = ["upper", "lower"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a message as `start`, role, `separator`, text, `end`, `separator`."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def defused(self, content: Column) -> Column:
        """Escape each marker in `content` by inserting a space after its first character."""
        for marker in (self.start, self.end):
            content = F.replace(
                content, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}")
            )
        return content


def _hash_messages(turns: DataFrame) -> DataFrame:
    messages = turns.filter("conv_id IS NOT NULL AND turn IS NOT NULL").selectExpr(
        "conv_id",
        "turn",
        f"turn div {TURNS_PER_PART} AS part",
        "nvl(role, 'unknown') AS role",
        "nvl(text, '') AS text",
    )
    return messages.selectExpr("*", "xxhash64(length(role), role, text) AS content")


def _add_running_aggregates(
    rows: DataFrame, agg_func: str, combine_op: str, exprs: dict[str, str]
) -> DataFrame:
    """Add running aggregates per conversation in two levels: within chunks, then across chunks."""
    running_window = (
        Window.partitionBy(PART)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    chunk_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_chunks = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    aggs = {name: F.expr(f"{agg_func}({expr})") for name, expr in exprs.items()}
    offset_cols = [
        F.expr(f"{agg_func}({name})").over(preceding_chunks).alias(name)
        for name in exprs
    ]
    chunk_offsets = (
        rows.groupBy(PART)
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
        .select(*PART, F.struct(*offset_cols).alias("carried"))
    )
    within_chunk = rows.withColumns(
        {name: agg.over(running_window) for name, agg in aggs.items()}
    )
    combined_cols = {
        name: F.expr(f"{name} {combine_op} nvl(carried.{name}, 0)") for name in exprs
    }
    return (
        within_chunk.join(chunk_offsets, PART)
        .withColumns(combined_cols)
        .drop("carried")
    )


def _find_maximal_conversations(messages: DataFrame) -> Stored:
    """Return `conv_id`, `n_turns` and `n_copies` for each conversation that survives dedup."""
    with ScratchScope(messages.sparkSession) as scope:
        turns = messages.groupBy(*PART, "turn").agg(F.max("content").alias("content"))
        numbered = _add_running_aggregates(
            store(turns, "turns").rows, "sum", "+", {"n_turns": "1"}
        )
        hash_exprs = {half: f"xxhash64('{half}', n_turns, content)" for half in HALVES}
        prefixes = _add_running_aggregates(numbered, "bit_xor", "^", hash_exprs)
        previous_hash = ", ".join(
            f"{half} ^ {expr} AS {half}" for half, expr in hash_exprs.items()
        )
        prefixes = prefixes.selectExpr(
            "conv_id",
            f"struct(n_turns, {', '.join(HALVES)}) AS prefix",
            f"struct(n_turns - 1 AS n_turns, {previous_hash}) AS continued",
        )
        prefixes = store(prefixes, "prefixes").rows
        final_hashes = prefixes.groupBy("conv_id").agg(F.max("prefix").alias("prefix"))
        deduplicated = final_hashes.groupBy("prefix").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
        )
        proper_prefixes = prefixes.selectExpr("continued AS prefix").distinct()
        maximal = deduplicated.join(proper_prefixes, "prefix", "left_anti")
        return scope.keep(
            store(maximal.select("conv_id", "prefix.n_turns", "n_copies"), "maximal")
        )


def _split_conversations(messages: DataFrame, max_turns: int) -> DataFrame:
    """Reassign `part` to chunks of `max_turns` messages, regardless of how turns are numbered."""
    turns = store(messages.select(*PART, "turn").distinct(), "turns").rows
    ranks = _add_running_aggregates(turns, "sum", "+", {"rank": "1"})
    chunks = ranks.selectExpr("conv_id", "turn", f"(rank - 1) div {max_turns} AS part")
    return messages.drop("part").join(chunks.hint("merge"), ["conv_id", "turn"])


def _render(messages: DataFrame, template: ChatTemplate, key: list[str]) -> DataFrame:
    deduplicated = (
        messages.repartition(*key)
        .groupBy(*key, "n_turns", "n_copies", "turn")
        .agg(F.max(F.struct("content", "role", "text")).alias("message"))
        .select("*", "message.role", "message.text")
    )
    separator = F.lit(template.separator)
    header = F.concat(F.lit(template.start), template.defused(F.col("role")), separator)
    body = F.concat(template.defused(F.col("text")), F.lit(template.end))
    running_window = Window.partitionBy(key).orderBy("turn")
    end_offset = F.sum(F.length("rendered")).over(running_window) - len(
        template.separator
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    with_spans = (
        deduplicated.withColumn("body", body)
        .withColumn("rendered", F.concat(header, "body", separator))
        .withColumn("end", end_offset)
        .withColumn("span", F.when(F.col("role") == template.trained_role, span))
    )
    sorted_messages = F.sort_array(F.collect_list(F.struct("turn", "rendered", "span")))
    return (
        with_spans.groupBy(*key, "n_turns", "n_copies")
        .agg(sorted_messages.alias("messages"))
        .withColumn("text", F.array_join("messages.rendered", ""))
        .withColumn("trained_spans", F.array_compact("messages.span"))
        .drop("messages")
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int | None = None,
) -> DataFrame:
    """Deduplicate and render the conversations in `turns` (`conv_id`, `turn`, `role`, `text`).

    Conversations are compared by their roles and texts in `turn` order, ignoring the actual turn
    numbers. A conversation is dropped if it is a prefix of a longer one; among exact duplicates,
    the smallest id is kept. Diverging branches are all kept.

    Returns one row per conversation: `conv_id`, `n_turns`, `n_copies`, the rendered `text`, and
    `trained_spans`: the `start` and `end` character offsets in `text` of the trained role's
    messages, including the end marker. With `max_turns`, returns one row per `part` of up to that
    many messages instead, so that a conversation does not have to fit in a single task.

    Rows with a null id or turn number are dropped. A null role becomes "unknown" and a null text
    becomes empty. Rows that share a turn are deduplicated, keeping the one with the largest hash.
    Markers inside a message are escaped, and other columns are ignored. Empty input gives an empty
    result.
    """
    if max_turns is not None:
        validate_int("max_turns", max_turns, 1)
    messages = _hash_messages(turns)
    retained_messages = join_skewed(
        messages, _find_maximal_conversations(messages), "conv_id", "turn"
    )
    if max_turns is None:
        return _render(retained_messages, template, ["conv_id"])
    return _render(_split_conversations(retained_messages, max_turns), template, PART)

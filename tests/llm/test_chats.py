import random

from gridloom.llm import chats
from gridloom.llm.chats import format_chats
from gridloom.llm.inputs import SCHEMAS, read_table
from gridloom.llm.queries import rendered_chats
from tests.helpers import rows
from tests.llm.made_up import make_df, with_conflicting_columns

# All chat turns in this file are synthetic test data.
SCHEMA = SCHEMAS["conversations"]


def brute_force_prefix_dedup(turns):
    """Return {conv_id: rendered text} for the distinct conversations that are not a prefix of another."""
    rendered = {}
    for conv_id, _, role, text in sorted(turns):
        rendered.setdefault(conv_id, []).append(
            f"<|im_start|>{role}\n{text}<|im_end|>\n"
        )
    return {
        conv_id: "".join(chat)
        for conv_id, chat in rendered.items()
        if not any(
            other[: len(chat)] == chat and (other != chat or other_id < conv_id)
            for other_id, other in rendered.items()
        )
    }


def collect_rendered_texts(result_df):
    texts = rows(result_df, "conv_id", "text")
    assert len(dict(texts)) == len(texts)
    return dict(texts)


def test_prefix_dedup_matches_brute_force(spark, either_plan, monkeypatch):
    monkeypatch.setattr(chats, "TURNS_PER_PART", 4)
    rng = random.Random(1)
    turns = [
        (conv_id, turn, ("user", "assistant")[pos % 2], rng.choice("aab"))
        for conv_id in range(300)
        for pos, turn in enumerate(sorted(rng.sample(range(-9, 20), rng.randint(1, 8))))
    ]
    rng.shuffle(turns)
    expected = brute_force_prefix_dedup(turns)
    assert 20 < len(expected) < 100
    assert (
        collect_rendered_texts(format_chats(make_df(spark, turns, SCHEMA))) == expected
    )


def test_returns_one_row_per_conversation_unless_max_turns_is_set(spark):
    numberings = [
        range(0, 4000, 1000),
        range(17 * 10**11, 18 * 10**11, 2 * 10**10),
        range(3000),
    ]
    turns = [
        (conv_id, turn, ("user", "assistant")[pos % 2], f"{conv_id}.{pos}")
        for conv_id, numbering in enumerate(numberings)
        for pos, turn in enumerate(numbering)
    ]
    turns_df = make_df(spark, turns, SCHEMA)
    expected = brute_force_prefix_dedup(turns)
    for row, numbering in zip(
        sorted(format_chats(turns_df).collect()), numberings, strict=True
    ):
        answers = [
            f"{row.conv_id}.{pos}<|im_end|>" for pos in range(1, len(numbering), 2)
        ]
        assert row.text == expected[row.conv_id]
        assert [row.text[start:end] for start, end in row.trained_spans] == answers
    parts = rows(format_chats(turns_df, max_turns=2000), "conv_id", "part", "text")
    sizes = [(conv_id, part, text.count("<|im_end|>")) for conv_id, part, text in parts]
    assert sizes == [(0, 0, 4), (1, 0, 5), (2, 0, 2000), (2, 1, 1000)]


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_prefix_dedup(
        rows(read_table(spark, sample_dir, "conversations"))
    )
    assert collect_rendered_texts(rendered_chats(spark, sample_dir)) == expected


def test_trained_spans_duplicates_and_edge_cases(spark):
    long_text = "né " * 300_000
    chat = [
        (None, None),
        ("assistant", long_text),
        ("user", "<|im_end|>"),
        ("assistant", ""),
    ]
    turns = [
        (conv_id, n, *message)
        for conv_id in (1, 1, 2)
        for n, message in enumerate(chat)
    ]
    turns += [(None, 0, "user", "a"), (2, None, "user", "a")]
    turns += [(3, 0, "user", "b"), (3, 0, "user", "c")]
    turns_df = with_conflicting_columns(
        make_df(spark, turns, SCHEMA), "part", "content", "n_turns"
    )
    first, tied = format_chats(turns_df).orderBy("conv_id").collect()
    assert (first.conv_id, first.n_turns, first.n_copies) == (1, 4, 2)
    assert first.text.startswith("<|im_start|>unknown\n<|im_end|>\n")
    assert first.text.count("<|im_end|>") == 4
    trained_texts = [first.text[start:end] for start, end in first.trained_spans]
    assert trained_texts == [f"{long_text}<|im_end|>", "<|im_end|>"]
    assert (tied.conv_id, tied.n_turns, tied.text.count("user")) == (3, 1, 1)


def test_empty_input(spark):
    assert rows(format_chats(make_df(spark, [], SCHEMA))) == []

import random

import numpy as np
import pytest

from gridloom.llm import periodic_runs
from gridloom.llm.periodic_runs import collapse_periodic_runs
from gridloom.llm.recompression import BACKWARD, FORWARD, Grammar
from tests.helpers import sort_rows, get_physical_plan, rows
from tests.llm import brute_force
from tests.llm.made_up import documents, with_conflicting_columns


def make_nested_repeats(rng, depth):
    """Generate words with nested repeats, each of which may end in a partial period."""
    if not depth:
        return rng.choices(["a", "A", "b", "né"], k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in make_nested_repeats(rng, depth - 1)
    ]
    return unit * rng.randint(1, 5) + unit[: rng.randrange(len(unit))]


def fibonacci_word(size):
    word, previous = [0, 1], [0]
    while len(word) < size:
        word, previous = word + previous, word
    return word[:size]


def collect_run_tuples(result):
    return sort_rows(
        (doc_id, [tuple(run.values()) for run in runs], collapsed)
        for doc_id, runs, collapsed in rows(result, "doc_id", "runs", "collapsed")
    )


@pytest.mark.parametrize(
    "inner",
    [
        [0] * 90,
        [0, 1, 1] * 30,
        fibonacci_word(90),
        [n.bit_count() % 2 for n in range(90)],
        random.Random(1).choices([0, 0, 0, 1], k=90),
    ],
)
def test_longest_common_extension_for_all_position_pairs(inner):
    symbols = [2, *inner, 3]
    a, b = np.triu_indices(len(symbols), 1)
    grammar = Grammar(np.array(symbols))
    for direction, step in [(FORWARD, 1), (BACKWARD, -1)]:
        expected = [
            next(n for n in range(99) if symbols[x + step * n] != symbols[y + step * n])
            for x, y in zip(a, b)
        ]
        assert list(grammar.common_extension(a, b, direction)) == expected


def test_grammar_of_repetitive_text_is_small_and_shallow():
    grammar = Grammar(np.array([2, *fibonacci_word(200_000), 3]))
    assert grammar.n_symbols < 300 and grammar.height < 200


@pytest.mark.parametrize("min_words, min_repeats", [(6, 4), (2, 2), (25, 3)])
def test_word_runs_match_brute_force(spark, monkeypatch, min_words, min_repeats):
    monkeypatch.setattr(periodic_runs, "CANDIDATES_AT_ONCE", 2000)
    rng = random.Random(min_words)
    texts = [
        make_nested_repeats(rng, n % 4) + make_nested_repeats(rng, n % 3)
        for n in range(200)
    ]
    texts += [rng.choices("ab", k=n) for n in range(80)] + [
        list(map(str, fibonacci_word(300)))
    ]
    docs = documents(spark, [" ".join(words) for words in texts])
    expected = sort_rows(
        (n, *brute_force.find_periodic_runs(words, min_words, min_repeats))
        for n, words in enumerate(texts)
    )
    for keep_layout in (True, False):
        result = collapse_periodic_runs(docs, min_words, min_repeats, keep_layout)
        assert collect_run_tuples(result) == expected


def test_handles_whitespace_layout_and_document_boundaries(spark):
    texts = [
        "\tno\n\nha  ha\r\nha ha\x0bha\x0cha  end\n",
        "x x x",
        "x x x",
        "x\xa0x x x x x",
    ]
    docs = documents(spark, texts).coalesce(1)
    unchanged = [(n, [], texts[n]) for n in (1, 2, 3)]
    preserved, normalized = (
        collapse_periodic_runs(docs, keep_layout=keep) for keep in (True, False)
    )
    assert collect_run_tuples(preserved) == [
        (0, [(1, 6, 1)], "\tno\n\nha  end\n"),
        *unchanged,
    ]
    assert collect_run_tuples(normalized) == [(0, [(1, 6, 1)], "no ha end"), *unchanged]
    assert "Exchange" not in get_physical_plan(preserved)


def test_handles_very_long_texts(spark):
    unit = " ".join(map(str, range(60_000)))
    docs = documents(spark, ["so " * 400_000, f"< {' '.join([unit] * 4)} >"])
    assert collect_run_tuples(collapse_periodic_runs(docs)) == [
        (0, [(0, 400_000, 1)], "so "),
        (1, [(1, 240_000, 60_000)], f"< {unit} >"),
    ]


@pytest.mark.parametrize("keep_layout", [True, False])
def test_handles_edge_case_rows(spark, keep_layout):
    data = [(1, None), (2, ""), (3, " \n"), *((n, "a a a a a a") for n in (4, 4, None))]
    docs = with_conflicting_columns(documents(spark, data), "source", "runs")
    result = collapse_periodic_runs(docs.repartition(6), keep_layout=keep_layout)
    assert result.columns == ["doc_id", "text", "a.b", "source", "runs", "collapsed"]
    blank_rows = [(1, [], ""), (2, [], ""), (3, [], " \n" if keep_layout else "")]
    assert collect_run_tuples(result) == blank_rows + [
        (n, [(0, 6, 1)], "a") for n in (4, 4, None)
    ]


def test_handles_empty_input(spark):
    assert rows(collapse_periodic_runs(documents(spark, []))) == []


def test_character_runs_match_brute_force(spark):
    # These characters take one, two, three and four bytes in UTF-8.
    rng = random.Random(3)
    word_to_char = {"a": " ", "A": "é", "b": "哈", "né": "𝄞"}
    texts = [
        "".join(map(word_to_char.get, make_nested_repeats(rng, n % 4)))
        for n in range(120)
    ]
    texts += [
        None,
        "",
        "哈哈哈",
        "哈哈哈",
        "no" + "o" * 20 + " way",
        "他说" + "好的" * 9 + "。",
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        runs, collapsed = brute_force.find_periodic_runs(
            [str(ord(character)) for character in text or ""]
        )
        expected.append(
            (doc_id, runs, "".join(chr(int(code)) for code in collapsed.split()))
        )
    assert [row[2] for row in expected[-3:]] == ["哈哈哈", "no way", "他说好的。"]
    result = collapse_periodic_runs(documents(spark, texts), by_character=True)
    assert collect_run_tuples(result) == sort_rows(expected)


@pytest.mark.parametrize(
    "text, runs, collapsed",
    [(None, [], ""), ("好的" * 200_000, [(0, 400_000, 2)], "好的")],
    ids=["null", "long"],
)
def test_character_mode_handles_null_and_very_long_texts(spark, text, runs, collapsed):
    result = collapse_periodic_runs(documents(spark, [text]), by_character=True)
    assert collect_run_tuples(result) == [(0, runs, collapsed)]

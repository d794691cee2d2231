import random

import pytest

from gridloom.llm.inputs import read_table
from gridloom.llm.line_dedup import delete_repeated_lines, drop_repeated_lines
from gridloom.llm.queries import documents_without_repeated_lines
from tests.helpers import rows
from tests.llm import brute_force
from tests.llm.made_up import documents, random_prose, with_conflicting_columns


def random_texts():
    rng = random.Random(1)
    lines = [
        "",
        " ",
        "a",
        "a ",
        "b",
        "cc",
        "ddd",
        "eeee",
        "f" * 9,
        "g",
        "h",
        "i" * 12,
        "j",
    ]
    return {n: "\n".join(rng.choices(lines, k=rng.randint(1, 25))) for n in range(120)}


@pytest.mark.parametrize("min_lines, min_chars", [(1, 99), (3, 99), (3, 10), (5, 14)])
def test_line_dedup_matches_brute_force(spark, min_lines, min_chars):
    texts = random_texts()
    result = delete_repeated_lines(documents(spark, texts), min_lines, min_chars)
    expected = brute_force.remove_repeated_lines(texts, min_lines, min_chars)
    assert dict(rows(result, "doc_id", "text")) == expected


def test_keeps_only_first_occurrence_of_common_passage(spark, as_at_scale):
    texts = [f"own {n}\none\ntwo\n\nthree\nfour\nend {n}" for n in range(60)]
    result = delete_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert result[0].text == texts[0]
    for n, row in enumerate(result[1:], 1):
        assert (row.text, row.deleted_runs) == (f"own {n}\nend {n}", [(2, 6)])


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(rows(read_table(spark, sample_dir, "documents"), "doc_id", "text"))
    result = dict(
        rows(documents_without_repeated_lines(spark, sample_dir), "doc_id", "text")
    )
    line_deduped = brute_force.remove_repeated_lines(texts, 3, 200)
    assert result == brute_force.remove_repeated_passages(line_deduped, 50)
    assert result != line_deduped != texts


@pytest.mark.parametrize("min_words", [2, 7])
def test_passage_dedup_matches_brute_force(spark, as_at_scale, min_words):
    rng = random.Random(2)
    words = [
        word + space
        for word in ["a", "A", "é", "水b"]
        for space in [" ", " ", "\n", " \t"]
    ]
    texts = {n: "".join(rng.choices(words, k=n % 30))[: -n % 99] for n in range(90)}
    result = delete_repeated_lines(documents(spark, texts), 99, 999, min_words)
    expected = brute_force.remove_repeated_passages(texts, min_words)
    assert dict(rows(result, "doc_id", "text")) == expected != texts


def test_passage_dedup_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(100_000)))
    data = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, f"é {long_text} y"),
        (None, long_text),
    ]
    data += [(5, "ha " * 90), (6, "ha " * 80)]
    docs = with_conflicting_columns(
        documents(spark, data), "deleted_passages", "spans", "matches"
    )
    result = delete_repeated_lines(docs, min_words=50)
    assert result.columns[-4:] == [
        "spans",
        "matches",
        "deleted_runs",
        "deleted_passages",
    ]
    actual = {row.doc_id: (row.text, row.deleted_passages) for row in result.collect()}
    expected_changes = {4: ("é y", [f"{long_text} "]), 6: ("", ["ha " * 80])}
    assert actual == {n: (text, []) for n, text in data if n} | expected_changes


def test_removes_duplicate_table_of_mostly_zeros(spark):
    table = " ".join("0" if n % 10 else str(n) for n in range(70))
    texts = [f"first {table} end", f"second {table} stop", "0 " * 49]
    result = delete_repeated_lines(documents(spark, texts), min_words=50)
    assert rows(result, "doc_id", "text") == [
        (0, texts[0]),
        (1, "second stop"),
        (2, texts[2]),
    ]


def test_spare_copies_preserves_near_duplicates_but_removes_quoted_passages(spark):
    passage = random_prose(50, 1)
    prefix = random_prose(20, 2)
    texts = [
        f"{prefix} {passage}",
        f"{prefix} {passage} edited",
        f"before {passage} after",
        passage,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "passages")
    result = drop_repeated_lines(docs, min_words=50, spare_copies=True)
    assert result.dtypes == docs.dtypes
    assert rows(result, "doc_id", "text") == [
        (0, texts[0]),
        (1, texts[1]),
        (2, "before after"),
    ]


def test_near_duplicates_lose_only_lines_removed_from_original(spark, either_plan):
    quote, first, second = (
        [random_prose(40, f"{name} {n}") for n in range(8)] for name in "abc"
    )
    texts = [quote, first, [*first[:4], "an edit", *first[4:]], quote + second]
    texts += [[*quote, *second, "an edit"], [*first[:4], random_prose(200, 1)]]
    texts = ["\n".join(lines) for lines in texts]
    result = drop_repeated_lines(
        documents(spark, texts), min_words=50, spare_copies=True
    )
    actual = dict(rows(result, "doc_id", "text"))
    remainder = "\n".join(second)
    assert list(actual.values()) == [
        *texts[:3],
        remainder,
        f"{remainder}\nan edit",
        random_prose(200, 1),
    ]
    assert [
        n for n, *_, is_kept in brute_force.near_duplicates(actual) if not is_kept
    ] == [2, 4]


def test_spare_copies_does_not_exempt_false_near_duplicates(spark, as_at_scale):
    prefix = random_prose(60, 1)
    quote = random_prose(400, 2)
    body = random_prose(60, 3)
    texts = {n: f"{prefix} {random_prose(100, 10 + n)}" for n in (0, 1)}
    # Documents 3 and 4 are near duplicates only until the quote is removed. Documents 5 and 6
    # remain near duplicates after their repeated passage is removed.
    texts |= {2: f"{random_prose(400, 4)} {quote}"}
    texts |= {n: f"{quote} {body} {random_prose(30, 10 + n)}" for n in (3, 4)}
    texts |= {
        5: f"{random_prose(400, 5)} {prefix}",
        6: f"edited {random_prose(400, 5)} {prefix}",
    }
    result = drop_repeated_lines(
        documents(spark, texts), min_words=50, spare_copies=True
    )
    expected = brute_force.remove_repeated_passages(texts, 50)
    assert expected[1] == random_prose(100, 11)
    actual = dict(rows(result, "doc_id", "text"))
    assert actual == expected | {6: actual[6]}
    assert [
        n for n, *_, is_kept in brute_force.near_duplicates(actual) if not is_kept
    ] == [6]


def test_line_dedup_handles_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(40_000)))
    data = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, f"x\n{long_text}"),
        (None, long_text),
    ]
    data += [(5, "same\n" * 20_000), (6, "a"), (6, "b")]
    docs = with_conflicting_columns(
        documents(spark, data), "deleted_runs", "runs", "lines"
    )
    result = delete_repeated_lines(docs)
    assert result.columns == ["doc_id", "text", "a.b", "runs", "lines", "deleted_runs"]
    expected = [(1, None), (2, ""), (3, long_text), (4, "x"), (5, "same\n"), (6, "b")]
    assert rows(result, "doc_id", "text") == expected


def test_drop_repeated_lines_removes_emptied_rows_and_updates_lengths(spark):
    line = random_prose(50, 1)
    docs = documents(spark, [line, line + "\n", "new\n" + line, "", None])
    docs = with_conflicting_columns(docs.selectExpr("*", "7L AS n_chars"), "runs")
    result = drop_repeated_lines(docs, length_column="n_chars")
    assert result.dtypes == docs.dtypes
    expected = [(0, line, 7), (2, "new", 3), (3, "", 7), (4, None, 7)]
    assert rows(result, "doc_id", "text", "n_chars") == expected


def test_handles_empty_input(spark):
    assert rows(delete_repeated_lines(documents(spark, []))) == []

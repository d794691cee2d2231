import random

from gridloom.llm import decontamination
from gridloom.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from gridloom.llm.inputs import read_table
from gridloom.llm.queries import contaminated_documents
from gridloom.sources.scratch import store
from tests.helpers import sort_rows, get_physical_plan, rows
from tests.llm import brute_force
from tests.llm.made_up import documents, random_prose, with_conflicting_columns, words


def make_items_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_find_leaks_matches_brute_force(spark, either_plan):
    rng = random.Random(1)
    items = [
        words(size, size) for size in (1, 2, 3, 4, 5, 6, 8, 12, 20, 21, 36, 70, 300)
    ]
    texts = []
    for doc_id in range(250):
        injected = list(rng.choice(items))
        for _ in range(rng.randint(0, 4)):
            injected.insert(rng.randrange(len(injected)), "edit")
        filler = words(rng.choice([0, 10, 400]), 1000 + doc_id)
        texts.append(filler[:5] + injected[rng.randint(0, 2) :] + filler[5:])
    texts, items = (
        {n: " ".join(row) for n, row in enumerate(corpus)} for corpus in (texts, items)
    )
    expected = brute_force.leaks(texts, items)
    assert any(4 * shared == 3 * size for *_, shared, size in expected)
    leaks_df = find_leaks(documents(spark, texts), make_items_df(spark, items))
    assert rows(leaks_df.drop("containment")) == sort_rows(expected)


def test_query_matches_brute_force_without_python_udfs(spark, sample_dir, monkeypatch):
    plans = []

    def store_spy(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return store(df, *args, **kwargs)

    monkeypatch.setattr(decontamination, "store", store_spy)
    texts = dict(rows(read_table(spark, sample_dir, "documents"), "doc_id", "text"))
    items = dict(rows(read_table(spark, sample_dir, "benchmark")))
    contaminated_ids = {doc_id for doc_id, *_ in brute_force.leaks(texts, items)}
    flags = dict(
        rows(contaminated_documents(spark, sample_dir), "doc_id", "contaminated")
    )
    assert contaminated_ids and flags == {
        doc_id: doc_id in contaminated_ids for doc_id in texts
    }
    assert plans and not any("Python" in plan or "Arrow" in plan for plan in plans)


def test_short_items_match_at_document_boundaries_but_not_across_them(spark):
    items_df = make_items_df(spark, ["a b c", "d e f g", "h i j k l"])
    texts = ["a b c", "x x x d e f g", "h i j k l x a b c", "x d e f", "g h i j k", "l"]
    leaks_df = find_leaks(documents(spark, texts), items_df)
    assert rows(leaks_df, "doc_id", "item_id") == [(0, 0), (1, 1), (2, 0), (2, 2)]


def test_matches_single_word_items_and_scripts_without_spaces(spark):
    # These questions are synthetic test data.
    items = [
        "Zyx",
        "qua, zyx",
        "一列火车每小时行驶60公里，三小时行驶多少公里？",
        "これはなんのどうぶつですか",
        "วันนี้ฝนตกไหม",
    ]
    texts = [
        "a zyx.",
        "zyxw qua",
        *(f"前面的文字{item}ตอบ" for item in items[2:]),
        "一列火车很长",
        "qua zyx",
    ]
    leaks_df = find_leaks(documents(spark, texts), make_items_df(spark, items))
    assert rows(leaks_df, "doc_id", "item_id") == [
        (0, 0),
        (2, 2),
        (3, 3),
        (4, 4),
        (6, 0),
        (6, 1),
    ]


def test_intermediate_rows_stay_linear_when_document_contains_entire_benchmark(
    spark, monkeypatch
):
    tables = []
    monkeypatch.setattr(
        decontamination,
        "store",
        lambda *args, **kwargs: tables.append(store(*args, **kwargs)) or tables[-1],
    )
    items = [f"which one of these is true {random_prose(12, n)}" for n in range(5000)]
    leaks_df = find_leaks(
        documents(spark, ["\n".join(items)]), make_items_df(spark, items)
    )
    assert rows(leaks_df, "item_id", "containment") == sort_rows(
        (n, 1.0) for n in range(5000)
    )
    assert max(table.n_rows for table in tables) < 5000 * 18


def test_edge_case_rows(spark):
    item = words(14, 1)
    obfuscated = f"{random_prose(30_000, 2)} “{',\n'.join(item).upper()}”"
    data = [
        (1, None),
        (2, ""),
        (4, "a"),
        (4, "b"),
        *((n, obfuscated) for n in (3, 3, None)),
    ]
    docs_df = with_conflicting_columns(documents(spark, data), "item_id", "shingles")
    items_df = make_items_df(
        spark, [(1, " ".join(item))] * 2 + [(2, None), (3, ""), (None, obfuscated)]
    )
    flags = rows(flag_contaminated(docs_df, find_leaks(docs_df, items_df)))
    assert flags == [
        (1, False, 0, 0),
        (2, False, 0, 0),
        (3, True, 1, 1),
        (4, False, 0, 0),
    ]
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df, "doc_id", "text") == [(1, None), (2, ""), (4, "b")]


def test_empty_tables(spark):
    texts = [random_prose(20, 1)]
    assert rows(find_leaks(documents(spark, []), make_items_df(spark, texts))) == []
    assert rows(find_leaks(documents(spark, texts), make_items_df(spark, []))) == []

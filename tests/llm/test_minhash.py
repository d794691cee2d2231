import random

import pytest
from pyspark.sql import functions as F

from gridloom.llm import minhash
from gridloom.llm.inputs import read_table
from gridloom.llm.queries import near_duplicate_documents
from tests.helpers import sort_rows, rows
from tests.llm import brute_force
from tests.llm.made_up import documents, random_prose, with_conflicting_columns, words


def edited(original, n_edits, rng):
    copy = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(copy))
        copy[pos : pos + rng.randint(0, 3)] = rng.choices(
            ["x", "y"], k=rng.randint(0, 1)
        )
    return copy


def families():
    """Generate near-duplicate clusters with transitive links and pairs just below the threshold."""
    rng, texts = random.Random(1), []
    for seed, size in enumerate((150, 30, 6, 2)):
        cluster = [words(70, seed)]
        while len(cluster) < size:
            cluster.append(edited(rng.choice(cluster), rng.randint(0, 3), rng))
        texts += cluster
    passage = words(40, 10)
    texts += [passage + words(rng.randint(2, 30), 100 + n) for n in range(80)]
    window_source = words(400, 11)
    texts += [window_source[start : start + 60] for start in range(0, 340, 7)]
    rng.shuffle(texts)
    return {3 * i - 50: " ".join(text) for i, text in enumerate(texts)}


def test_clusters_match_brute_force(spark, either_plan, monkeypatch):
    monkeypatch.setattr(minhash, "SMALL_BLOCK_LOAD", 2_000)
    texts = families()
    expected = brute_force.near_duplicates(texts)
    assert 50 < sum(is_kept for *_, is_kept in expected) < len(texts) - 100
    assert rows(minhash.near_duplicates(documents(spark, texts))) == sort_rows(expected)


def make_templated_pages(n_pages, n_blocks, blocks_per_page, rng):
    """Generate pages from one template, each with a few blocks sampled from a shared pool."""
    template = words(200, "template")
    blocks = [words(15, f"block {n}") for n in range(n_blocks)]
    samples = (rng.sample(blocks, rng.choice(blocks_per_page)) for _ in range(n_pages))
    return dict(
        enumerate(" ".join(sum(page_blocks, template)) for page_blocks in samples)
    )


def test_splitting_oversized_clusters_preserves_links(spark, either_plan, monkeypatch):
    monkeypatch.setattr(minhash, "CROWDED_BLOCKS", 1)
    texts = make_templated_pages(500, 120, [3, 4, 4, 4, 5, 6], random.Random(2))
    texts |= {1000 + doc_id: text for doc_id, text in families().items()}
    expected = brute_force.near_duplicates(texts)
    assert 100 < sum(is_kept for doc_id, *_, is_kept in expected if doc_id < 500) < 450
    assert rows(minhash.near_duplicates(documents(spark, texts))) == sort_rows(expected)


def test_candidate_pairs_scale_linearly_with_templated_pages(spark, monkeypatch):
    n_pairs = []
    verified_links = minhash._verified_links

    def spy_verified_links(tile_assignments, *args):
        tiles = tile_assignments.groupBy("tile").agg(
            F.expr("count_if(is_probe) * count_if(NOT is_probe) n")
        )
        n_pairs[-1] += tiles.selectExpr("sum(n)").first()[0]
        return verified_links(tile_assignments, *args)

    monkeypatch.setattr(minhash, "_verified_links", spy_verified_links)
    for n_pages in (2_000, 16_000):
        n_pairs.append(0)
        pages = make_templated_pages(n_pages, n_pages // 2, [4], random.Random(3))
        minhash.near_duplicates(documents(spark, pages))
    assert n_pairs[0] < 2_000**2 / 4 and n_pairs[1] < 12 * n_pairs[0]


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(rows(read_table(spark, sample_dir, "documents"), "doc_id", "text"))
    expected = brute_force.near_duplicates(texts)
    assert rows(near_duplicate_documents(spark, sample_dir)) == sort_rows(expected)


def test_handles_edge_case_texts_and_similarity_at_threshold(spark):
    long_words = words(60_000, 1)
    base_words = words(44, 2)
    texts = [None, None, "", " \n", "One two", "one\ttwo ", "one two x"]
    texts += ["É a", "é a", "a\xa0b", "a b"]
    texts += [
        " ".join(part)
        for part in (
            long_words,
            long_words[9:],
            base_words,
            base_words[:34],
            base_words[11:],
        )
    ]
    texts = dict(enumerate(texts))
    docs = with_conflicting_columns(
        documents(spark, texts), "node", "kept", "n_shingles"
    )
    result = rows(minhash.near_duplicates(docs))
    assert result == sort_rows(brute_force.near_duplicates(texts))
    assert {doc_id for doc_id, *_, is_kept in result if not is_kept} == {5, 12, 14}


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    text = random_prose(50, 1)
    data = [
        (2, text),
        (2, text),
        (3, text + " x"),
        (None, "no id"),
        (4, "a"),
        (4, "b"),
        (5, None),
    ]
    docs = with_conflicting_columns(documents(spark, data), "kept", "row")
    deduped = minhash.drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    expected = [(2, text, "own"), (4, "b", "own"), (5, None, "own")]
    assert rows(deduped, "doc_id", "text", "kept") == expected


def test_handles_empty_input(spark):
    assert rows(minhash.near_duplicates(documents(spark, []))) == []


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        minhash.MinHash(threshold=0)

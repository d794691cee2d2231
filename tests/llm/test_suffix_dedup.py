import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from gridloom.llm import suffix_dedup, suffix_sort
from gridloom.llm.inputs import read_table
from gridloom.llm.queries import repeated_substring_digests
from gridloom.llm.suffix_dedup import remove_repeated_substrings
from gridloom.llm.suffix_sort import sort_suffixes
from tests.helpers import sort_rows, rows
from tests.llm.made_up import documents, random_prose, with_conflicting_columns


def brute_force_suffix_dedup(texts, width, keep_first=False):
    """Yield (doc_id, removed spans, kept bytes) by counting every substring of `width` bytes."""
    texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        t[pos : pos + width]
        for t in texts.values()
        for pos in range(len(t) - width + 1)
    )
    seen = set()
    for doc_id, text in sorted(texts.items()):
        spans, kept_bytes = [], bytearray(text)
        for pos in range(len(text) - width + 1):
            window = text[pos : pos + width]
            if window in seen if keep_first else counts[window] > 1:
                start = (
                    spans.pop()["start"] if spans and spans[-1]["end"] >= pos else pos
                )
                spans.append({"start": start, "end": pos + width})
            seen.add(window)
        for span in reversed(spans):
            del kept_bytes[span["start"] : span["end"]]
        yield doc_id, spans, bytes(kept_bytes)


def assert_matches_brute_force(spark, texts, width, keep_first=False, **options):
    docs = documents(spark, texts)
    result = remove_repeated_substrings(docs, width, keep_first=keep_first, **options)
    expected = sort_rows(
        brute_force_suffix_dedup(dict(enumerate(texts)), width, keep_first)
    )
    assert rows(result, "doc_id", "removed_spans", "kept_bytes") == expected


def assert_sorted(text, bucket_offsets, depth):
    suffixes = np.random.default_rng(1).permutation(len(text) - depth + 1)
    bucket_offsets = np.array([0, *bucket_offsets, len(suffixes)])
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(text, np.uint8), suffixes, bucket_offsets, depth
    )
    for start, end in zip(bucket_offsets, bucket_offsets[1:]):
        expected = sorted(suffixes[start:end], key=lambda pos: text[pos : pos + depth])
        assert list(suffix_array[start:end]) == expected
        expected_lcp = [
            max(n for n in range(depth + 1) if text[a : a + n] == text[b : b + n])
            for a, b in zip(expected, expected[1:])
        ]
        assert list(lcp[start:end]) == [0, *expected_lcp]


@pytest.mark.parametrize("depth", [1, 2, 7, 13, 64])
@pytest.mark.parametrize("letters", [b"a", b"\x00\xff", b"aaaaaaab", bytes(range(256))])
def test_suffix_and_lcp_arrays_match_naive_sort(letters, depth):
    assert_sorted(
        bytes(random.Random(depth).choices(letters, k=700)), [1, 3, 6, 70, 199], depth
    )


def test_sort_retries_on_hash_collision(monkeypatch):
    verification_results = []
    verify = suffix_sort._is_verified

    def spy_is_verified(*args):
        verification_results.append(verify(*args))
        return verification_results[-1]

    monkeypatch.setattr(suffix_sort, "MODULUS", 1009)
    monkeypatch.setattr(suffix_sort, "_is_verified", spy_is_verified)
    for seed in range(20):
        assert_sorted(bytes(random.Random(seed).choices(b"abc", k=120)), [], 20)
    assert not all(verification_results)


@pytest.mark.parametrize("width", [1, 2, 9, 16])
def test_small_alphabet_texts_match_brute_force(spark, width, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "PIECE_SUFFIXES", 50)
    rng = random.Random(width)
    texts = ["".join(rng.choices("aabé", k=rng.randrange(200))) for _ in range(60)]
    assert_matches_brute_force(spark, [*texts, "xyz"], width)


def test_splits_oversized_buckets_without_changing_results(
    spark, either_plan, monkeypatch
):
    max_bucket_sizes = []
    sort_buckets = suffix_dedup._sort_buckets

    def spy_sort_buckets(passages, *args):
        sizes = passages.selectExpr("fingerprint", "length(bytes) AS n").groupBy(
            "fingerprint"
        )
        max_bucket_sizes.append(max(size for _, size in rows(sizes.sum("n"))))
        return sort_buckets(passages, *args)

    monkeypatch.setattr(suffix_dedup, "_sort_buckets", spy_sort_buckets)
    shared = [
        random_prose(40, "passage"),
        random_prose(7, "line"),
        "=" * 70,
        "tick tock " * 9,
    ]
    texts = [
        f"{random_prose(n % 30, n)} {shared[n % 4][n % 3 :]} {random_prose(9, -n)}"
        for n in range(400)
    ]
    assert_matches_brute_force(spark, texts + texts[:9], 60, max_bucket_bytes=2000)
    assert len(max_bucket_sizes) == 3 and max(max_bucket_sizes) <= 2000


@pytest.mark.parametrize("width", [9, 60])
def test_keep_first_preserves_first_occurrences(spark, width, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "PIECE_SUFFIXES", 100)
    shared = [
        random_prose(40, "passage"),
        random_prose(7, "line"),
        "=" * 170,
        "tick tock " * 9,
    ]
    texts = [
        f"{random_prose(n % 30, n)} {shared[n % 4][n % 3 :]} {random_prose(9, -n)}"
        for n in range(200)
    ]
    texts = [None, *texts[150:160], *texts, ""]
    assert_matches_brute_force(
        spark, texts, width, keep_first=True, max_bucket_bytes=2000
    )


def test_handles_min_length_repeats_overlaps_and_document_boundaries(spark):
    a, b, c = (
        random_prose(60, seed).encode("ascii", "ignore").decode() for seed in range(3)
    )
    texts = [f"<{a[:200]}>", f"[{a[:200]}]", f"<{b[:199]}>", f"[{b[:199]}]"]
    texts += [
        c[:100],
        c[100:200],
        c[:200],
        "x" * 200,
        "y" * 201,
        "ab" * 100 + "a",
        "cd" * 101,
    ]
    result = (
        remove_repeated_substrings(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.kept_text for row in result] == [
        "<>",
        "[]",
        *texts[2:8],
        "",
        texts[9],
        "",
    ]


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(rows(read_table(spark, sample_dir, "documents"), "doc_id", "text"))
    expected = [
        (
            n,
            size := len(texts[n].encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for n, spans, kept_bytes in brute_force_suffix_dedup(texts, 200)
    ]
    assert 0 < sum(n_spans > 0 for *_, n_spans, _ in expected) < len(expected)
    assert rows(repeated_substring_digests(spark, sample_dir)) == sort_rows(expected)


def test_handles_very_long_texts(spark):
    long_text = random_prose(40_000, 1)
    assert_matches_brute_force(
        spark, [long_text, long_text[60_000:140_000], f"<{'-' * 300_000}>"], 200
    )


def test_handles_edge_case_rows(spark):
    unique_text = random_prose(80, 1)
    shared_text = random_prose(80, 2)
    data = [
        (1, None),
        (2, ""),
        (3, unique_text),
        (3, unique_text),
        (3, "a"),
        (None, unique_text),
    ]
    # The two trailing characters share their first UTF-8 byte.
    data += [(4, f"{shared_text}é"), (5, f"{shared_text}ö")]
    docs = with_conflicting_columns(
        documents(spark, data), "bytes", "spans", "start", "kept_bytes"
    )
    result = remove_repeated_substrings(docs)
    assert result.columns == [
        *docs.columns[:-1],
        "removed_spans",
        "kept_bytes",
        "kept_text",
    ]
    assert rows(result, "doc_id", "spans", "kept_bytes", "kept_text") == [
        (1, "own", b"", ""),
        (2, "own", b"", ""),
        (3, "own", unique_text.encode(), unique_text),
        (4, "own", b"\xa9", "�"),
        (5, "own", b"\xb6", "�"),
    ]


def test_handles_empty_input(spark):
    assert rows(remove_repeated_substrings(documents(spark, []))) == []

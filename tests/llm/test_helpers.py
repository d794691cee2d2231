import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gridloom.llm import packing, ragged
from gridloom.llm.frames import join_salted
from gridloom.llm.words import split_on_whitespace
from tests.helpers import rows
from tests.llm import brute_force
from tests.llm.made_up import random_prose


def test_tokenization_matches_brute_force_without_hash_collisions():
    similar_words = " ".join(
        "a" * n + suffix for n in range(1, 40) for suffix in ("", "\0", "b", "B")
    )
    texts = [
        "unused",
        None,
        "",
        "Ab\x0bcd\x1cé\xa0É",
        "x",
        "y ",
        similar_words,
        random_prose(5_000, 1),
    ]
    words = split_on_whitespace(pa.array(texts).slice(1))
    actual = ragged.list_array(words.offsets, words.strings()).to_pylist()
    assert actual == [brute_force.tokenize_ascii(text) for text in texts[1:]]
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


def test_pack_unpack_round_trip():
    rng = np.random.default_rng(1)
    matrix = rng.integers(-(2**63), 2**63, (500, 3)) >> rng.integers(0, 64, (500, 3))
    shards = rng.integers(0, 7, 500)
    halves = [
        packing.pack(1, shards[part], matrix[part])
        for part in (slice(250), slice(250, 500))
    ]
    blocks = pa.concat_batches(
        [*halves, packing.pack(1, shards[:0], matrix[:0])]
    ).sort_by("shard")
    chunks = list(packing.unpack([blocks]))
    assert [chunk.shard for chunk in chunks] == list(range(7))
    for chunk in chunks:
        np.testing.assert_array_equal(chunk.rows, matrix[shards == chunk.shard])


def test_rebatch_by_key_keeps_each_group_in_one_batch():
    batch_keys = [[1, 1], [1], [], [1, 2], [3], [3, 4, 4]]
    batches = (
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in batch_keys
    )
    rebatched = [
        batch["key"].to_pylist() for batch in ragged.rebatch_by_key(batches, "key")
    ]
    assert rebatched == [[1, 1, 1, 1], [2], [3, 3], [4, 4]]


def test_salted_join_spreads_skewed_key_across_partitions(
    spark, no_broadcast, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(40_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    joined_df = join_salted(skewed_df, lookup_df, "key", "id", "left")
    by_partition = joined_df.groupBy(F.spark_partition_id().alias("task"))
    counts = rows(by_partition.agg(F.count("*"), F.count_if(F.expr("value = -key"))))
    _, sizes, matches = zip(*counts)
    assert (sum(sizes), sum(matches)) == (40_000, 35_000)
    assert max(sizes) < 12_000

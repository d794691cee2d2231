"""Detect test items inside documents with size-partitioned MinHash containment search.

A short item and a long document have near-zero Jaccard similarity, so their signatures would
rarely match. Containment MinHash (Koslicki and Zabeti, 2019) instead counts how many of the item's
smallest hashes occur in the document. Items are partitioned by size, as in LSH Ensemble (Zhu et
al., 2016), and each partition has its own sketch length, which exceeds the number of shingles a
document can miss while still containing the partition's largest item. The search therefore has no
false negatives at any document size. Candidates are verified against their full shingle sets.

Only built-in DataFrame functions are used; no Python runs on the executors.
"""

from dataclasses import replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.arguments import validate_int, validate_fraction
from gridloom.llm.frames import (
    join_skewed,
    let,
    deduplicate_by_id,
    with_join_hint,
    select_texts_by_id,
    exclude_doc_ids,
)
from gridloom.sources.scratch import ScratchScope, Stored, store

SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"
# Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han.
UNSPACED = (
    r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"
    r"\uFF66-\uFF9F\x{20000}-\x{3FFFF}]"
)
# Extra min-hashes beyond the allowed misses, so that one common phrase does not yield a candidate.
SPARE_MINIMA = 3


def _split_words(text: str) -> Column:
    is_ascii = F.length(text) == F.octet_length(text)
    spaced_text = F.when(is_ascii, F.col(text)).otherwise(
        F.regexp_replace(text, UNSPACED, " $0 ")
    )
    return F.array_remove(F.split(F.lower(spaced_text), SEPARATORS), "")


def _hash_shingles(words: Column, width: Column) -> Column:
    """Hash every shingle of `width` consecutive words."""
    n_shingles = F.size(words) - width + 1
    starts = F.sequence(F.lit(1), n_shingles)
    hashes = F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, width)))
    return F.when(n_shingles > 0, hashes).otherwise(F.array())


def _explode_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Explode texts into (`doc_id`, `shingle`) rows, matching `_hash_shingles` for each width.

    The word array is zipped with shifted copies of itself because Spark has no codegen for lambdas.
    Hashing words as separate columns gives the same result as hashing them as an array.
    """
    word_cols = [f"word_{i}" for i in range(max(widths))]
    shifted = (
        F.slice("words", start, F.size("words")).alias(name)
        for start, name in enumerate(word_cols, 1)
    )
    hashes = (
        F.when(F.isnotnull(word_cols[n - 1]), F.xxhash64(*word_cols[:n]))
        for n in widths
    )
    return (
        texts.select("doc_id", _split_words("text").alias("words"))
        .select("doc_id", F.inline(F.arrays_zip(*shifted)))
        .select("doc_id", F.explode(F.array(*hashes)).alias("shingle"))
        .filter("shingle IS NOT NULL")
    )


def _build_item_shingle_sets(
    items: DataFrame, shingle_words: int, threshold: Fraction
) -> Stored:
    """Compute each item's sorted shingles, allowed misses and per-partition sketch length."""

    def max_misses_sql(size_col: str) -> str:
        return f"{size_col} * {(1 - threshold).numerator}L div {(1 - threshold).denominator}L"

    texts = deduplicate_by_id(items.select("item_id", "text"), "item_id", "text")
    shingles = let(F.col("words"), lambda words: _hash_shingles(words, F.col("width")))
    item_sets = (
        texts.select("item_id", _split_words("text").alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("width", F.least(F.size("words"), F.lit(shingle_words)))
        .select(
            "item_id",
            "width",
            F.sort_array(F.array_distinct(shingles)).alias("shingles"),
        )
        .selectExpr("*", "size(shingles) AS n_shingles")
        .selectExpr("*", "shiftleft(1L, int(ceil(log2(n_shingles)))) AS partition_size")
        .selectExpr(
            "*",
            f"{max_misses_sql('n_shingles')} AS may_lack",
            f"int(least({max_misses_sql('partition_size')} + {SPARE_MINIMA}, n_shingles)) AS n_minima",
        )
    )
    table = store(
        item_sets, "items", widths=F.collect_set("width"), total=F.sum("n_shingles")
    )
    # Count each shingle as a row when deciding whether to broadcast.
    return replace(table, n_rows=table.measures["total"] or 0)


def _filter_matching_shingles(
    doc_shingles: DataFrame, item_shingles: Stored
) -> DataFrame:
    """Return the distinct document shingles found in `item_shingles`, before the join fans out."""
    distinct_shingles = item_shingles.view(
        item_shingles.rows.select("shingle").distinct()
    )
    matched = join_skewed(
        doc_shingles, distinct_shingles, "shingle", "doc_id", "left_semi"
    )
    return store(matched.distinct(), "held-shingles").rows


def _find_candidate_pairs(doc_shingles: DataFrame, items: DataFrame) -> Stored:
    """Return (`doc_id`, `item_id`) pairs where the document has enough of the item's min-hashes."""
    min_hashes = items.selectExpr(
        "item_id",
        "n_minima - may_lack AS min_hits",
        "explode(slice(shingles, 1, n_minima)) AS shingle",
    )
    index = store(min_hashes, "item-minima", cutoff=F.max("shingle"))
    # A document's sketch is all its hashes up to the largest min-hash, so it grows with the document.
    sketches = doc_shingles.filter(
        F.col("shingle") <= F.lit(index.measures["cutoff"] or 0)
    )
    hits = (
        join_skewed(
            _filter_matching_shingles(sketches, index), index, "shingle", "doc_id"
        )
        .groupBy("doc_id", "item_id", "min_hits")
        .agg(F.count("*").alias("hits"))
    )
    return store(
        hits.filter("hits >= min_hits").select("doc_id", "item_id"), "candidates"
    )


def _count_shared_shingles(
    texts: DataFrame, item_sets: Stored, candidates: Stored, widths: list[int]
) -> DataFrame:
    """Compute `n_shared` per candidate pair. Each document is shingled once for all its items."""
    candidate_docs = texts.join(
        with_join_hint(candidates).select("doc_id"), "doc_id", "left_semi"
    )
    item_shingles = item_sets.rows.selectExpr(
        "item_id", "n_shingles", "may_lack", "explode(shingles) shingle"
    )
    matched = _filter_matching_shingles(
        _explode_shingles(candidate_docs, widths), item_sets.view(item_shingles)
    )
    return (
        join_skewed(candidates.rows, item_sets.view(item_shingles), "item_id", "doc_id")
        .join(matched.hint("merge"), ["doc_id", "shingle"])
        .groupBy("doc_id", "item_id", "n_shingles", "may_lack")
        .agg(F.count("*").alias("n_shared"))
        .select("doc_id", "item_id", "n_shared", "n_shingles", "may_lack")
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Find the test items (`item_id`, `text`) contained in each document (`doc_id`, `text`).

    A document contains an item if it has at least `threshold` of the item's distinct shingles.
    Returns `doc_id`, `item_id`, `n_shared`, the item's `n_shingles` and their ratio `containment`.

    Text is lowercased and tokenized into runs of letters and digits, so punctuation and whitespace
    do not affect matching. In scripts without spaces, each character is a word. An item shorter
    than `shingle_words` words, even a single word, is matched as one phrase. Null or empty items
    and documents never match, and texts are never truncated. In both inputs, rows with a null id
    are dropped, duplicate ids keep the greatest text, and other columns are ignored. If either
    input is empty, so is the result.
    """
    validate_fraction("threshold", threshold)
    validate_int("shingle_words", shingle_words, 1)
    exact_threshold = Fraction(threshold).limit_denominator()
    texts = select_texts_by_id(docs)
    with ScratchScope(docs.sparkSession) as scope:
        item_sets = _build_item_shingle_sets(items, shingle_words, exact_threshold)
        widths = sorted(item_sets.measures["widths"]) or [shingle_words]
        candidates = _find_candidate_pairs(
            _explode_shingles(texts, widths), item_sets.rows
        )
        overlaps = scope.keep(
            store(_count_shared_shingles(texts, item_sets, candidates, widths), "leaks")
        ).rows
    leaks = overlaps.filter("n_shared >= n_shingles - may_lack").drop("may_lack")
    return leaks.selectExpr("*", "n_shared / n_shingles AS containment")


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Aggregate the result of `find_leaks` for each id in `docs`.

    Returns `doc_id`, `contaminated`, `n_items` and the maximum `containment`, which is 0 for an
    uncontaminated document.
    """
    default_rows = docs.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "0d AS containment"
    )
    return (
        default_rows.unionByName(leaks, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.count("item_id").alias("n_items"),
            F.max("containment").alias("containment"),
        )
        .selectExpr("doc_id", "n_items > 0 AS contaminated", "n_items", "containment")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.75
) -> DataFrame:
    """Deduplicate documents by id and drop those matched by `find_leaks`, keeping all columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    return exclude_doc_ids(docs, find_leaks(docs, items, threshold))

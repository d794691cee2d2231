import random
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridloom.llm import crf, toxicity
from gridloom.llm.inputs import read_table
from gridloom.llm.queries import is_held_out, toxicity_scores
from gridloom.llm.toxic_tokens import featurize, label_tokens, lower_case_words
from tests.helpers import rows
from tests.llm.made_up import (
    documents,
    make_df,
    random_prose,
    with_conflicting_columns,
    words,
)

# Made-up insults for the tests.
INSULTS = ["blorg", "snizzle", "fümpf"]
SEQUENCE_SCHEMA = "tokens ARRAY<STRING>, tags ARRAY<INT>"


def brute_force_marginals(scores, coupling):
    tag_sequences = np.array(list(product((0, 1), repeat=len(scores))))
    both_tagged = tag_sequences[:, :-1] * tag_sequences[:, 1:]
    weights = np.exp(tag_sequences @ scores + coupling * both_tagged.sum(axis=1))
    return (
        weights @ tag_sequences / weights.sum(),
        weights @ both_tagged / weights.sum(),
    )


@pytest.mark.parametrize("coupling", [-4.0, 0.0, 6.0])
def test_marginals_match_brute_force(coupling):
    offsets = np.array([0, 1, 1, 12, 14, 23])
    scores = np.random.default_rng(1).normal(-2, 4, offsets[-1])
    token_marginals, pair_marginals = crf.forward_backward(scores, coupling, offsets)
    for start, end in pairwise(np.unique(offsets)):
        expected = brute_force_marginals(scores[start:end], coupling)
        np.testing.assert_allclose(token_marginals[start:end], expected[0])
        np.testing.assert_allclose(pair_marginals[start : end - 1], expected[1])
    assert not pair_marginals[[0, 11, 13]].any()


@pytest.fixture(scope="module")
def tagger(spark):
    """Train a tagger on labeled documents, a third of them near duplicates of one toxic text."""
    rng, texts, labels = random.Random(1), [], []
    for doc_id in range(600):
        is_duplicate = doc_id >= 400
        text = (
            words(40, -1) + [str(doc_id)] if is_duplicate else words(40, 1000 + doc_id)
        )
        if is_toxic := is_duplicate or doc_id % 5 == 0:
            text.insert(
                rng.randrange(40), INSULTS[0] if is_duplicate else rng.choice(INSULTS)
            )
        texts.append(" ".join(text))
        labels.append((doc_id, int(is_toxic)))
    labels += [(None, 1), (1, None), (2, 7), labels[0], (600, 1)]
    labels = make_df(spark, labels, "doc_id BIGINT, toxic INT")
    return toxicity.train_from_documents(documents(spark, [*texts, None]), labels)


def test_toxic_spans_match_insult_offsets(spark, tagger):
    texts = [
        "Téka “Blorg”, vöba de SNIZZLE FÜMPF! ni",
        "blorg",
        f"{random_prose(50_000, 1)} snizzle.",
    ]
    insults = [["Blorg", "SNIZZLE FÜMPF"], ["blorg"], ["snizzle"]]
    scored = rows(toxicity.score_toxicity(documents(spark, texts), tagger))
    for (_, text, score, spans), expected in zip(scored, insults, strict=True):
        assert [text[span["start"] : span["end"]] for span in spans] == expected
        assert 0.9 < score <= 1


def test_scores_match_brute_force(spark, tagger):
    # Scale down the weights so that many tokens are uncertain and several contribute to a score.
    tagger = crf.ChainModel(tagger.keys, tagger.weights / 6, -2.4, 0.8)
    weights = dict(zip(tagger.keys, tagger.weights))
    rng = random.Random(2)
    texts = [rng.choices([*INSULTS, *words(12, 3)], k=1 + n % 10) for n in range(60)]
    expected = []
    for text in texts:
        feature_keys = (
            featurize(lower_case_words(pa.array([word]))[0]).features[0]
            for word in text
        )
        scores = [
            tagger.bias + sum(weights.get(key, 0) for key in token_keys)
            for token_keys in feature_keys
        ]
        marginals = brute_force_marginals(np.array(scores), tagger.coupling)[0]
        expected.append(max(*marginals, 1 - np.prod(1 - marginals[marginals >= 0.1])))
    scored = toxicity.score_toxicity(
        documents(spark, list(map(" ".join, texts))), tagger
    )
    assert min(expected) < 0.1 < 0.7 < max(expected)
    assert [
        row.toxicity for row in scored.orderBy("doc_id").collect()
    ] == pytest.approx(expected)


def test_handles_non_toxic_and_edge_case_rows(spark, tagger):
    data = [
        (1, None),
        (None, ""),
        (2, "?!"),
        (2, "?!"),
        (3, random_prose(50_000, 2)),
        (4, random_prose(40, -1)),
    ]
    docs = with_conflicting_columns(documents(spark, [*data, (5, "blorg")]), "toxicity")
    scored = rows(
        toxicity.score_toxicity(docs, tagger), "doc_id", "toxicity", "toxic_spans"
    )
    rows_without_tokens = [row for row in scored if row[0] in (None, 1, 2)]
    assert rows_without_tokens == [(n, 0, []) for n in (1, 2, 2, None)]
    filtered = toxicity.drop_toxic(docs, tagger, 0.3)
    assert filtered.dtypes == docs.dtypes
    assert rows(filtered, "doc_id", "toxicity") == [
        (n, "own") for n in (1, 2, 2, 3, 4, None)
    ]
    assert rows(toxicity.score_toxicity(documents(spark, []), tagger)) == []


def test_tag_depends_on_neighboring_token(spark):
    examples = []
    for seed in range(300):
        phrase = (
            [("blorg", 1), ("face", 1)] if seed % 3 == 0 else [("nice", 0), ("face", 0)]
        )
        tagged = [(word, 0) for word in words(6, seed)]
        examples.append(tuple(zip(*tagged[:3], *phrase, *tagged[3:])))
    examples += [(None, None), (["a"], [1, 1]), (["face"], [None]), ([None], [0])]
    tagger = toxicity.train_tagger(
        make_df(spark, examples, SEQUENCE_SCHEMA), max_tokens=2_500
    )
    scored = toxicity.score_toxicity(
        documents(spark, ["blorg face", "bade face"]), tagger
    )
    assert rows(scored, "doc_id", "toxic_spans.end") == [(0, [10]), (1, [])]


def test_long_duplicated_text_does_not_displace_toxic_cue_words(spark):
    duplicated_text = " ".join(f"{n:05x}" for n in range(70_000))
    texts = [duplicated_text] * 5 + [
        f"{word} {INSULTS[0]}" for word in ("one", "two", "three", "four")
    ]
    labels = make_df(
        spark, [(n, 1) for n in range(len(texts))], "doc_id BIGINT, toxic INT"
    )
    tagged = label_tokens(documents(spark, texts), labels)
    assert rows(tagged.filter("size(tokens) = 2"), "tags") == [([0, 1],)] * 4


def test_tagger_trained_without_labels_drops_nothing(spark):
    docs = documents(spark, ["blorg"])
    tagger = toxicity.train_from_documents(
        docs, make_df(spark, [], "doc_id BIGINT, toxic INT")
    )
    assert rows(toxicity.drop_toxic(docs, tagger, 0.01)) == [(0, "blorg")]


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    flipped_label = F.when(is_held_out(4), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = read_table(spark, sample_dir, "labels").withColumn("toxic", flipped_label)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    score_dfs = (
        toxicity_scores(spark, data_dir) for data_dir in (sample_dir, str(tmp_path))
    )
    original_scores, flipped_scores = (
        dict(rows(df, "doc_id", "score")) for df in score_dfs
    )
    assert flipped_scores == pytest.approx(original_scores)


def test_held_out_precision_and_recall_on_sample_data(spark, sample_dir):
    labels = dict(rows(read_table(spark, sample_dir, "labels"), "doc_id", "toxic"))
    result = toxicity_scores(spark, sample_dir).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in result)
    assert all(row.predicted == (row.score >= 0.3) for row in result)
    eval_rows = [row for row in result if row.held_out and row.doc_id in labels]
    outcomes = [(labels[row.doc_id], row.predicted) for row in eval_rows]
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_neg) > 0.6
        and true_pos / (true_pos + false_pos) > 0.8
    )

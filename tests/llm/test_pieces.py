import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from gridloom.llm import pieces
from gridloom.llm.inputs import PIECE_MODEL_FILE, load_piece_model, read_table
from gridloom.llm.piece_model import load_model
from gridloom.llm.queries import piece_digests
from tests.helpers import sort_rows, rows
from tests.llm.made_up import documents, with_conflicting_columns, words


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE))
    )


def make_edge_case_texts(model):
    rng = random.Random(1)
    fragments = [
        *"aeht nT.=-\n\t\0▁é梦🦀�\U0010ffff",
        "  ",
        "<s>",
        "</s>",
        "<0x41>",
        "<unk>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2_000)]
    texts += [
        "".join(rng.choices(model.pieces, k=rng.randrange(9))) for _ in range(5_000)
    ]
    texts += [
        unit * count
        for unit in (" ", "a", "=", "th")
        for count in (*range(40), 512, 20_001)
    ]
    return [*texts, "".join(words(5_000, 1))]


def test_encode_and_decode_match_sentencepiece(model, library):
    texts = make_edge_case_texts(model)
    codec = pieces.PieceCodec(model, add_begin=True, add_end=True)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts, add_bos=True, add_eos=True)
    assert codec.decode(ids).to_pylist() == library.decode(ids.to_pylist())


def test_decoding_arbitrary_ids_matches_sentencepiece(model, library):
    rng = random.Random(1)
    id_pool = [0, 1, 2, 259, 264, 28705, *(3 + byte for byte in "a é▁🦀".encode())]
    id_lists = [rng.choices(id_pool, k=rng.randrange(7)) for _ in range(5_000)]
    decoded = pieces.PieceCodec(model).decode(pa.array(id_lists)).to_pylist()
    assert decoded == [library.decode(ids) for ids in id_lists]


def test_query_matches_sentencepiece_on_sample_data(spark, sample_dir, library):
    expected = []
    for doc_id, text in rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = library.encode(text, add_eos=True)
        hash_inputs = " ".join(map(str, ids)), library.decode(ids)
        expected.append(
            (doc_id, len(ids), *(sha256(x.encode()).hexdigest() for x in hash_inputs))
        )
    assert rows(piece_digests(spark, sample_dir)) == sort_rows(expected)


def test_handles_edge_case_rows(spark, model):
    data = [(1, None), (None, ""), (2, "a"), (2, "a")]
    docs = with_conflicting_columns(
        documents(spark, data), "token_ids", "source", "column_0"
    )
    result = pieces.decode(pieces.encode(docs, model), model)
    assert result.columns == [
        "doc_id",
        "text",
        "a.b",
        "source",
        "column_0",
        "token_ids",
        "decoded",
    ]
    expected = [(1, [2], ""), (2, [264, 2], "a"), (2, [264, 2], "a"), (None, [2], "")]
    assert rows(result, "doc_id", "token_ids", "decoded") == expected
    assert rows(pieces.round_trip(documents(spark, []), model)) == []


def test_handles_null_empty_and_out_of_range_ids(model):
    codec = pieces.PieceCodec(model)
    id_lists = pa.array([None, [], [264, None], [32_000], [-1], [264]])
    assert codec.decode(id_lists).to_pylist() == ["", "", None, None, None, "a"]
    assert codec.encode(pa.array([None, ""])).to_pylist() == [[], []]


def test_rejects_non_bpe_model(tmp_path):
    (tmp_path / "empty.model").touch()
    with pytest.raises(ValueError, match="be of type BPE"):
        load_model(tmp_path / "empty.model")

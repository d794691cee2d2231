import pytest

import corpus_pipeline
from gridloom.llm.inputs import SCHEMAS
from tests.helpers import rows
from tests.llm.made_up import make_df, random_prose, with_conflicting_columns


def write_tables(spark, data_dir, **tables):
    for name, data in tables.items():
        df = with_conflicting_columns(
            make_df(spark, data, SCHEMAS[name]), "toxicity", "kept"
        )
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture each pipeline stage's input documents as {stage name: {doc_id: text}}."""
    captured = {}

    def spy_on_stage(name, stage):
        def wrapper(spark, docs, sf_dir):
            captured[name] = dict(rows(docs, "doc_id", "text"))
            return stage(spark, docs, sf_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    return captured


def test_each_stage_removes_only_expected_documents(spark, tmp_path, stage_inputs):
    # "blorg" is a made-up insult for this test.
    texts = {n: random_prose(60, n) + " blorg" * (n < 20) for n in range(100)}
    benchmark_text = random_prose(20, 200)
    texts |= {100: texts[50], 101: f"own line\n{texts[51]}", 102: f"{texts[52]} more"}
    texts |= {
        103: f"{random_prose(300, 201)} {benchmark_text}",
        104: None,
        105: "",
        106: f"Blorg! {random_prose(9, 202)}",
    }
    unique_text = random_prose(40, 203)
    texts[107] = f"{unique_text}\n{texts[53]}"
    docs = [
        (n, text, None, "web", text and len(text) or 0) for n, text in texts.items()
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[*docs, docs[60], (None, "no id", None, None, None)],
        labels=[(n, None, int(n < 20)) for n in range(100)],
        benchmark=[(1, benchmark_text)],
    )
    result = corpus_pipeline.run(spark, data_dir)
    input_ids = [set(docs) for docs in stage_inputs.values()]
    removed_ids = [before - after for before, after in zip(input_ids, input_ids[1:])]
    assert removed_ids == [{*range(20), 106}, {None, 100}, {101, 102}, {103}]
    output = {row.doc_id: row for row in result.collect()}
    assert result.count() == len(output) == 83
    assert (output[107].text, output[107].n_chars, output[104].token_ids) == (
        unique_text,
        len(unique_text),
        [2],
    )
    assert all(
        row.is_lossless and row.toxicity == row.kept == "own" for row in output.values()
    )


def test_very_long_text_and_conflicting_columns_pass_through_all_stages(
    spark, tmp_path
):
    long_text = " ".join(f"w{n}" for n in range(150_000))
    data = [(1, long_text, None, None, None), (2, f"{long_text} x", None, None, None)]
    column_names = [
        "decoded",
        "own_decoded",
        "own_1",
        "before",
        "runs",
        "spared",
        "shingle",
    ]
    docs = with_conflicting_columns(
        make_df(spark, data, SCHEMAS["documents"]), "n_tokens", *column_names
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    data_dir = write_tables(spark, tmp_path, labels=[], benchmark=[])
    (row,) = corpus_pipeline.run(spark, data_dir).collect()
    assert (row.doc_id, row.text, row.n_tokens) == (
        1,
        long_text,
        len(row.token_ids),
    ) and row.is_lossless
    assert all(row[name] == "own" for name in column_names)


def test_handles_empty_input(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    assert corpus_pipeline.run(spark, data_dir).count() == 0

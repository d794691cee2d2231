"""Corpus preprocessing: toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
other input tables. All stages except the last preserve the input columns.

Every stage processes full texts without truncation, returns an empty result for empty input, and
passes extra columns through regardless of their names. Documents are never dropped for having null
or empty text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm import decontamination, line_dedup, minhash, pieces, toxicity
from gridloom.llm.frames import unique_column_name
from gridloom.llm.inputs import load_piece_model, read_table
from gridloom.llm.queries import PASSAGE_WORDS, TOXICITY_THRESHOLD, fit_toxicity_tagger
from gridloom.sources.scratch import ScratchScope, discard, store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity tagger on the labeled documents and drop the documents it flags.

    Scores at or above `TOXICITY_THRESHOLD` are dropped. Null and empty texts score 0. The score
    depends only on the text, so duplicate rows and rows with a null id are treated like any other
    row with the same text.
    """
    return toxicity.drop_toxic(
        docs, fit_toxicity_tagger(docs, sf_dir), TOXICITY_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and passages, and drop documents that contain only duplicates.

    The first occurrence by `doc_id`, then position, is kept. Verified near duplicates are left for
    the next stage. Null and empty texts never count as duplicates. Rows with a null id are dropped,
    and for duplicate ids the row with the greatest text is kept. `n_chars` is updated when the text
    changes.
    """
    return line_dedup.drop_repeated_lines(
        docs, length_column="n_chars", min_words=PASSAGE_WORDS, spare_copies=True
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    The similarity threshold is 0.75, inclusive. Null and empty texts never match. Rows with a null
    id are dropped, and for duplicate ids the row with the greatest text is used.
    """
    return minhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    A document matches if it contains at least 75% of an item's shingles. Null and empty texts never
    match. Rows with a null id are dropped, and for duplicate ids the row with the greatest text is
    used.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's token ids, token count, and whether the ids decode to the original text.

    Existing `token_ids`, `n_tokens` and `is_lossless` columns are overwritten. Null or empty text
    encodes to just the EOS id. All rows are kept, including duplicates.
    """
    temp_column = unique_column_name(docs, "own_decoded")
    encoded = pieces.round_trip(
        docs.withColumnRenamed("decoded", temp_column), load_piece_model()
    )
    with_metrics = encoded.withColumns(
        {
            "n_tokens": F.size("token_ids").cast("bigint"),
            "is_lossless": F.expr("decoded = nvl(text, '')"),
        }
    )
    return with_metrics.drop("decoded").withColumnRenamed(temp_column, "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to Parquet and keeping only the last."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        with ScratchScope(spark) as scope:
            output = scope.keep(store(stage(spark, docs, sf_dir), name))
        if previous_output:
            discard(previous_output)
        docs, previous_output = output.rows, output
    return docs

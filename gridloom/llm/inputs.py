"""Loaders for the tables and tokenizer used by the built-in queries and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gridloom.llm.piece_model import PieceModel, load_model

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<data_dir>/<name>.parquet`.

    See `SCHEMAS` for the typical columns of each table.
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model from `model_dir`, which defaults to `$TOKENIZER_DIR`."""
    return load_model(Path(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE))

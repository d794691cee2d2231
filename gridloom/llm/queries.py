"""Predefined queries, each applying one operator to full tables in `data_dir`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm import (
    chats,
    decontamination,
    embedding_dedup,
    line_dedup,
    minhash,
    perplexity,
    pieces,
    pitman_yor,
    suffix_dedup,
    toxicity,
    url_filter,
    warc,
)
from gridloom.llm.crf import ChainModel
from gridloom.llm.inputs import load_piece_model, read_table
from gridloom.sources.scratch import new_scratch_path

TOXICITY_THRESHOLD = 0.3
PASSAGE_WORDS = 50
REPEAT_BYTES = 200
TOXICITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
HELD_OUT_FOLD = 2
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def is_held_out(n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the held-out fold, out of `n_folds` folds."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == HELD_OUT_FOLD


def fit_toxicity_tagger(docs: DataFrame, data_dir: str) -> ChainModel:
    """Fit a toxicity tagger to the labeled documents outside the held-out fold."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train_from_documents(
        docs, labels.filter(~is_held_out(TOXICITY_FOLDS))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, fit_toxicity_tagger(docs, data_dir)).select(
        "doc_id",
        is_held_out(TOXICITY_FOLDS).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Pitman-Yor model and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = pitman_yor.fit_language_model(docs.filter(~held_out))
    return perplexity.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"))


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as training text, dropping duplicates and prefixes of other ones."""
    return chats.format_chats(read_table(spark, data_dir, "conversations"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on `URL_RULES` and the page's aliases."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.filter_urls(pages, url_filter.create_rule_table(spark, URL_RULES))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and count the items in each."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return decontamination.flag_contaminated(docs, leaks)


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.round_trip(docs, load_piece_model()).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(token_ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the scratch directory, then read them back as an index."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_warc(
        warc.build_page_records(read_table(spark, data_dir, "pages")), archive_dir
    )
    return warc.index_pages(spark, archive_dir)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and passages from each document and report the removals."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_lines_expr = "aggregate(deleted_runs, 0L, (n, run) -> n + run.last_line - run.first_line + 1)"
    return line_dedup.delete_repeated_lines(docs, min_words=PASSAGE_WORDS).selectExpr(
        "*",
        f"{n_lines_expr} AS n_deleted_lines",
        "size(deleted_runs) + size(deleted_passages) > 0 AS has_repeats",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links, its near-duplicate cluster and whether it is retained."""
    return embedding_dedup.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def repeated_substring_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on long repeated substrings and a digest of the kept bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeated_substrings(docs, REPEAT_BYTES).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )

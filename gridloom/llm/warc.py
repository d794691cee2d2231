"""Write web pages to WARC files with deduplicated payloads, and read them back."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.llm.frames import join_salted, join_skewed, let, deduplicate_by_id
from gridloom.llm.warc_source import (
    HEADER_SCHEMA,
    SCHEMA,
    WarcDataSource,
    resolve_filesystem,
)
from gridloom.sources.files import HadoopFileSystem
from gridloom.sources.scratch import store

PAGE_HEADER = "WARC-Page-ID"
# The WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets of Spark's `conv` and of RFC 4648.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """Return the SHA-1 digest in uppercase base32, as used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            F.conv(F.substring(hex_digest, start, 10), 16, 32)
            for start in range(1, 41, 10)
        )
        return F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))

    return F.translate(let(F.sha1(payload), hex_to_base32), CONV_DIGITS, BASE32_DIGITS)


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def _resolve_path(spark: SparkSession, path: str) -> str:
    """Resolve `path` to a URI on the session's file system and check that PyArrow can access it."""
    uri = HadoopFileSystem(spark, path).location(path)
    try:
        resolve_filesystem(uri)
    except (OSError, ValueError) as error:
        raise ValueError(
            f"WARC files go through PyArrow, which cannot reach {uri}"
        ) from error
    return uri


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    payloads: bool = True,
    **options,
) -> DataFrame:
    """Read the records matching `where` from a WARC file or directory; see `warc_source`.

    If `payloads` is false, only headers are read. As a side effect, this enables filter pushdown
    for Python data sources on the session. Only `where` is pushed down; Spark evaluates any later
    filters. A path without a scheme resolves to the session's default file system.
    """
    _register_data_source(spark)
    reader = spark.read.format(WarcDataSource.name()).options(**options)
    reader = reader.schema(SCHEMA if payloads else HEADER_SCHEMA)
    records = reader.load(_resolve_path(spark, path)).filter(where)
    # Spark 4.1 keeps one set of pushed filters per loaded source, so two scans with different
    # filters return wrong rows. This nondeterministic filter blocks pushdown of later filters.
    return records.filter(F.spark_partition_id() >= 0)


def write_warc(records: DataFrame, path: str, **options: str) -> None:
    """Append `records` to the directory `path` as new WARC files; see `warc_source`."""
    _register_data_source(records.sparkSession)
    writer = (
        records.write.format(WarcDataSource.name()).options(**options).mode("append")
    )
    writer.save(_resolve_path(records.sparkSession, path))


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 0, captured_at: datetime | None = None
) -> DataFrame:
    """Build one WARC record per page (`page_id`, `url`, `html`), with the HTML encoded as UTF-8.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id becomes a response record, and the others become revisit records that refer to it and have
    no payload.

    Null HTML becomes an empty payload, and payloads are never truncated. A null or empty URL
    becomes `about:blank`, and line breaks in a URL are percent-encoded. Rows with a null id are
    dropped, and the rest are deduplicated by id, keeping the greatest `html`. Extra columns are
    ignored. Empty input returns an empty DataFrame.
    """
    validate_int("min_revisit_bytes", min_revisit_bytes)
    warc_date = F.lit(
        f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    pages = (
        deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
        .selectExpr(
            "page_id", "make_valid_utf8(url) AS url", "binary(nvl(html, '')) AS payload"
        )
        .withColumn("digest", base32_sha1(F.col("payload")))
    )
    digest_groups = pages.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    digest_groups = digest_groups.agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")
    )
    originals = store(digest_groups.filter("n > 1").drop("n"), "repeated-payloads")
    is_revisit = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))

    def build_record_id(id_col: str) -> Column:
        hex_digest = F.md5(F.concat_ws(" ", id_col, "digest", warc_date))
        return F.regexp_replace(
            hex_digest,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        )

    extra_headers = {
        PAGE_HEADER: F.col("page_id").cast("string"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
    }
    return join_skewed(pages, originals, "digest", "page_id", "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        build_record_id("page_id").alias("record_id"),
        warc_date.alias("date"),
        F.expr("nvl(nullif(url, ''), 'about:blank') AS target_uri"),
        F.when(~is_revisit, "text/html; charset=utf-8").alias("content_type"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.when(is_revisit, build_record_id("original")).alias("refers_to"),
        F.map_from_arrays(
            F.lit(list(extra_headers)), F.array(*extra_headers.values())
        ).alias("headers"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def index_pages(spark: SparkSession, path: str) -> DataFrame:
    """Build a per-page index of WARC files written from `build_page_records` output.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to`, the id of
    the page that a revisit refers to. Size and digest are computed from the stored payloads. A
    revisit takes both from its response record, or has nulls if that record is missing.
    """
    page_id = F.col("headers")[PAGE_HEADER.lower()].try_cast("bigint").alias("page_id")
    responses = read_warc(spark, path, "record_type = 'response'").select(
        page_id,
        F.length("payload").cast("bigint").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        "record_type",
        "record_id",
    )
    responses = store(responses, "responses").rows
    revisits = read_warc(spark, path, "record_type = 'revisit'", payloads=False)
    revisits = revisits.select(
        page_id, "record_type", F.col("refers_to").alias("record_id")
    )
    revisits = store(revisits, "revisits").rows
    originals = responses.drop("record_type").withColumnRenamed("page_id", "refers_to")
    resolved_revisits = join_salted(revisits, originals, "record_id", "page_id", "left")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "record_id"
    )

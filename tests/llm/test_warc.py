import gzip
import io
import re
from base64 import b32encode
from hashlib import sha1

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from gridloom.llm import warc
from gridloom.llm.inputs import SCHEMAS, read_table
from gridloom.llm.queries import archived_pages
from gridloom.llm.warc_format import MalformedArchive, format_record, read_records
from gridloom.llm.warc_source import SCHEMA, WarcReader, WarcWriter
from tests.helpers import sort_rows, get_physical_plan, rows
from tests.llm.made_up import make_df, with_conflicting_columns

# Synthetic archive that mimics the output of a third-party WARC writer.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: request\r\nWARC-Target-URI: http://example.org/a\r\n"
    b"X-Note: one\r\n two\r\nX-Note: three\r\nContent-Length: 3\r\n\r\nGET\r\n\r\n"
    b"WARC/1.0\nWARC-Type: response\nWARC-Target-URI: http://example.net/b\nContent-Length: 12\n\n"
    b"\r\nWARC/1.0\r\n\n\n"
)


def build_expected_index(payloads, min_revisit_bytes=0):
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    index = []
    for page_id, payload in payloads.items():
        is_revisit = (
            len(payload) >= min_revisit_bytes and max_id_by_payload[payload] != page_id
        )
        type_and_original = (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        index.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_original,
            )
        )
    return sort_rows(index)


def test_archived_pages_match_reference_on_sample_data(spark, sample_dir):
    pages = rows(read_table(spark, sample_dir, "pages"), "page_id", "html")
    expected = build_expected_index({page_id: html.encode() for page_id, html in pages})
    assert rows(archived_pages(spark, sample_dir)) == expected


@pytest.mark.parametrize("compression, min_bytes", [("gzip", 0), ("none", 2)])
def test_edge_case_pages_round_trip(
    spark, tmp_path, as_at_scale, compression, min_bytes
):
    htmls = [
        None,
        "",
        "é",
        "é",
        "x",
        "x",
        THIRD_PARTY_WARC.decode(),
        "long" * 1_500_000,
        *["same"] * 30,
    ]
    urls = [
        None,
        "",
        "http://example.org/\r\nWARC-Type: forged",
        *["http://example.org/"] * 35,
    ]
    data = list(zip(range(38), urls, htmls))
    pages = make_df(spark, [*data, data[2], (None, "no id", "x")], SCHEMAS["pages"])
    pages = with_conflicting_columns(pages, "digest", "payload", "original")
    records = warc.build_page_records(pages, min_bytes)
    warc.write_warc(records, str(tmp_path), compression=compression, fileBytes="2000")
    assert len(list(tmp_path.iterdir())) > 3
    payloads = {page_id: (html or "").encode() for page_id, _, html in data}
    assert rows(warc.index_pages(spark, tmp_path.as_uri())) == build_expected_index(
        payloads, min_bytes
    )


def test_path_without_scheme_uses_default_file_system(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    mount_dir = tmp_path / "mounted"
    mount_dir.mkdir()
    records = warc.build_page_records(
        make_df(spark, [(1, None, "x")], SCHEMAS["pages"])
    ).toArrow()
    original_default_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.viewfs.mounttable.archives.link./shared", mount_dir.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://archives/")
    try:
        warc.write_warc(spark.createDataFrame(records), "/shared/new crawl é")
        assert rows(warc.read_warc(spark, "/shared/new crawl é"), "payload") == [
            (b"x",)
        ]
    finally:
        hadoop_conf.set("fs.defaultFS", original_default_fs)
    assert list(mount_dir.glob("new crawl é/*.warc.gz"))


def test_http_response_body_is_used_as_payload(spark, tmp_path):
    envelope = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    body = b"one\r\n\r\ntwo"
    headers = {
        "WARC-Type": "response",
        "Content-Type": "application/http; msgtype=response",
    }
    record = format_record(headers | {warc.PAGE_HEADER: "7"}, envelope + body)
    (tmp_path / "a.warc").write_bytes(record)
    assert rows(warc.index_pages(spark, str(tmp_path))) == build_expected_index(
        {7: body}
    )
    warc.write_warc(
        warc.read_warc(spark, f"{tmp_path}/a.warc"), copy_path := f"{tmp_path}/copy"
    )
    assert rows(warc.read_warc(spark, copy_path), "envelope", "payload") == [
        (envelope, body)
    ]


def test_empty_input_produces_empty_index(spark, tmp_path):
    warc.write_warc(
        warc.build_page_records(make_df(spark, [], SCHEMAS["pages"])),
        str(tmp_path / "new"),
    )
    assert rows(warc.index_pages(spark, str(tmp_path / "new"))) == []


@pytest.mark.parametrize(
    "condition, expected",
    [
        ("record_type IN ('request', 'response') AND content_length < 5", ["request"]),
        ("NOT startswith(target_uri, 'http://example.org')", ["response"]),
        ("target_uri IS NULL", ["warcinfo"]),
    ],
)
def test_header_predicates_are_pushed_down(spark, tmp_path, condition, expected):
    (tmp_path / "a.warc").write_bytes(THIRD_PARTY_WARC)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC))
    filtered_df = warc.read_warc(spark, str(tmp_path), condition)
    assert [row.record_type for row in filtered_df.collect()] == expected * 2
    assert re.findall(r"Filter (.*)", get_physical_plan(filtered_df)) == [
        "(SPARK_PARTITION_ID() >= 0)"
    ]


def test_filters_on_same_dataframe_are_independent(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(THIRD_PARTY_WARC)
    records = warc.read_warc(spark, str(tmp_path / "a.warc"))
    requests_df, responses_df = (
        records.filter(records.record_type == record_type)
        for record_type in ("request", "response")
    )
    assert rows(requests_df.union(responses_df), "record_type") == [
        ("request",),
        ("response",),
    ]
    assert records.count() == 3


def test_parses_headers_and_payloads_of_third_party_archive():
    records = list(
        read_records(
            io.BytesIO(THIRD_PARTY_WARC), lambda headers: True, with_payloads=True
        )
    )
    assert [payload for _, payload in records] == [b"", b"GET", b"\r\nWARC/1.0\r\n"]
    assert records[1][0]["x-note"] == "one two, three"


def test_payloads_of_filtered_out_records_are_not_read():
    class ByteCountingStream(io.BytesIO):
        n_read = 0

        def read(self, size):
            self.n_read += size
            return super().read(size)

    stream = ByteCountingStream(
        format_record({"X": "no"}, bytes(10**6)) + format_record({"X": "yes"}, b"ok")
    )
    records = read_records(
        stream, lambda headers: headers["x"] == "yes", with_payloads=True
    )
    assert [payload for _, payload in records] == [b"ok"] and stream.n_read < 10


def count_rows_per_partition(input_dir, **options):
    reader = WarcReader(StructType.fromDDL(SCHEMA), {"path": str(input_dir), **options})
    return [sum(map(len, reader.read(partition))) for partition in reader.partitions()]


def test_packs_files_into_partitions_and_rejects_or_skips_corrupt_data(spark, tmp_path):
    for name in "abc":
        (tmp_path / f"{name}.warc").write_bytes(THIRD_PARTY_WARC)
    assert count_rows_per_partition(
        tmp_path, partitionBytes=str(2 * len(THIRD_PARTY_WARC))
    ) == [6, 3]
    # These two files are intentionally truncated.
    (tmp_path / "d.warc").write_bytes(THIRD_PARTY_WARC[:-8])
    (tmp_path / "e.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC)[:20])
    with pytest.raises(MalformedArchive, match="cut off"):
        count_rows_per_partition(tmp_path)
    assert count_rows_per_partition(tmp_path, skipDamaged="true") == [11]


def test_uncommitted_task_attempt_leaves_no_records(spark, tmp_path):
    batch = pa.record_batch(
        {"record_type": ["resource"], "record_id": ["<a>"], "date": ["2025"]}
    )
    writer = WarcWriter({"path": str(tmp_path)})
    writer.write(iter([batch]))
    writer.commit([writer.write(iter([batch]))])
    assert count_rows_per_partition(tmp_path) == [1]

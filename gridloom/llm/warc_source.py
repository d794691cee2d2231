"""Spark data source "warc" for plain and gzip archives on any file system PyArrow supports.

Read options: `partitionBytes`, the target size when packing small files into one partition;
`skipDamaged`, to continue with the next file after a malformed record instead of failing. Write
options: `compression` ("gzip", one member per record, or "none") and `fileBytes`, the size at which
a task rolls over to a new file. Files are not splittable, so each is read by a single task.

Filters on single-header columns are pushed down and evaluated before the payload is read. Payloads
are skipped entirely if the schema omits `envelope` and `payload`. Read through `warc.read_warc`,
which resolves the path as the session does and makes the result safe to reuse across queries.
"""

import io
import operator
import re
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridloom.llm.warc_format import (
    Headers,
    MalformedArchive,
    format_record,
    read_records,
    split_envelope,
)

# Columns that each map to a single WARC header.
COLUMN_TO_HEADER = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
REQUIRED_COLUMNS = {"record_type", "record_id", "date"}
HEADER_SCHEMA = ", ".join(f"{column} STRING" for column in COLUMN_TO_HEADER)
HEADER_SCHEMA += ", content_length BIGINT, headers MAP<STRING, STRING>"
SCHEMA = f"{HEADER_SCHEMA}, envelope BINARY, payload BINARY"
PARTITION_BYTES = 1 << 24
FILE_BYTES = 1 << 27
BATCH_BYTES = 1 << 22
BUFFER_BYTES = 1 << 16
HEADER_OVERHEAD_BYTES = 1024
COMPRESSION_TO_SUFFIX = {"gzip": ".warc.gz", "none": ".warc"}
GZIP_LEVEL, GZIP_WINDOW = 1, 31
COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, options: value in options
    or (None if None in options else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI or local path to a PyArrow file system and the path within it."""
    if not re.match(r"[a-z][a-z0-9+.-]*:/", uri):
        return FileSystem.from_uri(Path(uri).absolute())
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=string.punctuation)
    )


def _get_header_value(headers: Headers, column: str) -> str | int | None:
    if column == "content_length":
        return int(headers["content-length"])
    return headers.get(COLUMN_TO_HEADER[column].lower())


def _is_header_filter(predicate: ds.Filter) -> bool:
    if isinstance(predicate, ds.Not):
        return _is_header_filter(predicate.child)
    is_supported = type(predicate) in (
        *COMPARISONS,
        ds.IsNull,
        ds.IsNotNull,
        ds.EqualNullSafe,
    )
    return is_supported and ".".join(predicate.attribute) in (
        *COLUMN_TO_HEADER,
        "content_length",
    )


def _evaluate_filter(predicate: ds.Filter, headers: Headers) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_filter(predicate.child, headers)
        return None if child_result is None else not child_result
    value = _get_header_value(headers, predicate.attribute[0])
    if isinstance(predicate, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(predicate, ds.IsNull)
    if isinstance(predicate, ds.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    return COMPARISONS[type(predicate)](value, predicate.value)


def _is_corruption_error(error: Exception) -> bool:
    """Return whether the error comes from corrupt file content rather than a storage failure."""
    return isinstance(error, MalformedArchive) or bool(
        re.search("zlib|Truncated", str(error))
    )


class WarcReader(ds.DataSourceReader):
    """Packs files into partitions and reads each partition as size-bounded Arrow batches."""

    def __init__(self, schema: StructType, options: dict[str, str]) -> None:
        self._schema = to_arrow_schema(schema)
        self._uri = options["path"]
        self._partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        self._skip_damaged = options.get("skipDamaged", "false").lower() == "true"
        self._tests: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self._tests = [
            predicate for predicate in filters if _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> list[ds.InputPartition]:
        file_groups, group_bytes = [[]], 0
        for file in self._files():
            if group_bytes and group_bytes + file.size > self._partition_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [ds.InputPartition(paths) for paths in file_groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        records, batch_bytes = [], 0
        for record in chain.from_iterable(map(self._records, partition.value)):
            records.append(record)
            batch_bytes += HEADER_OVERHEAD_BYTES + len(record[1] or b"")
            if batch_bytes >= BATCH_BYTES:
                yield self._batch(records)
                records, batch_bytes = [], 0
        if records:
            yield self._batch(records)

    def _files(self) -> list[FileInfo]:
        filesystem, path = resolve_filesystem(self._uri)
        if (path_info := filesystem.get_file_info(path)).type == FileType.File:
            return [path_info]
        listing = filesystem.get_file_info(FileSelector(path, recursive=True))
        suffixes = tuple(COMPRESSION_TO_SUFFIX.values())
        archives = (
            file for file in listing if file.is_file and file.path.endswith(suffixes)
        )
        return sorted(archives, key=lambda file: file.path)

    def _records(self, path: str) -> Iterator[tuple[Headers, bytes | None]]:
        filesystem = resolve_filesystem(self._uri)[0]
        open_compressed = filesystem.open_input_stream
        open_seekable = filesystem.open_input_file
        file = open_compressed(path) if path.endswith(".gz") else open_seekable(path)
        with io.BufferedReader(file, BUFFER_BYTES) as stream:
            try:
                yield from read_records(
                    stream,
                    lambda headers: all(
                        _evaluate_filter(pred, headers) for pred in self._tests
                    ),
                    not {"envelope", "payload"}.isdisjoint(self._schema.names),
                )
            except (MalformedArchive, OSError) as error:
                if not (self._skip_damaged and _is_corruption_error(error)):
                    error.add_note(f"while reading {path}")
                    raise

    def _batch(self, records: list[tuple[Headers, bytes | None]]) -> pa.RecordBatch:
        all_headers = [headers for headers, _ in records]
        envelopes, payloads = zip(*(split_envelope(*record) for record in records))
        prebuilt = {"headers": all_headers, "envelope": envelopes, "payload": payloads}
        columns = [
            prebuilt.get(column)
            or [_get_header_value(headers, column) for headers in all_headers]
            for column in self._schema.names
        ]
        return pa.record_batch(columns, self._schema)


@dataclass
class StagedFiles(ds.WriterCommitMessage):
    """Commit message listing the final paths of the files staged by one task attempt."""

    paths: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes staging files, which readers ignore, and renames only those of committed attempts."""

    def __init__(self, options: dict[str, str]) -> None:
        self._uri = options["path"]
        self._file_bytes = int(options.get("fileBytes", FILE_BYTES))
        self._suffix = COMPRESSION_TO_SUFFIX[options.get("compression", "gzip")]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedFiles:
        filesystem, folder = resolve_filesystem(self._uri)
        filesystem.create_dir(folder)
        records = (self._encode(row) for batch in iterator for row in batch.to_pylist())
        paths = []
        for first_record in records:
            paths.append(f"{folder}/part-{uuid.uuid4().hex}{self._suffix}")
            with filesystem.open_output_stream(
                f"{paths[-1]}.draft", None, BUFFER_BYTES
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return StagedFiles(paths)

    def commit(self, messages: list[StagedFiles | None]) -> None:
        filesystem, folder = resolve_filesystem(self._uri)
        filesystem.create_dir(folder)
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            filesystem.move(f"{path}.draft", path)

    def abort(self, messages: list[StagedFiles | None]) -> None:
        filesystem = resolve_filesystem(self._uri)[0]
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            filesystem.delete_file(f"{path}.draft")

    def _encode(self, row: dict) -> bytes:
        headers = {
            name: row[column]
            for column, name in COLUMN_TO_HEADER.items()
            if row.get(column)
        }
        reserved_names = {"content-length", *map(str.lower, headers)}
        for name, value in row.get("headers") or ():
            if name.lower() not in reserved_names and value is not None:
                headers[name] = value
        record = format_record(
            headers, (row.get("envelope") or b"") + (row.get("payload") or b"")
        )
        if self._suffix.endswith(".gz"):
            return zlib.compress(record, GZIP_LEVEL, GZIP_WINDOW)
        return record


class WarcDataSource(ds.DataSource):
    """Exposes one row per WARC record. `headers` holds all headers, keyed by lowercase name.

    `payload` is the record's content block or, for an HTTP message, the raw body as sent.
    `envelope` holds the status line and HTTP headers that precede that body.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or write to a new folder"
            )
        if missing_columns := sorted(REQUIRED_COLUMNS - set(schema.names)):
            raise ValueError(f"records need the columns {', '.join(missing_columns)}")
        return WarcWriter(self.options)

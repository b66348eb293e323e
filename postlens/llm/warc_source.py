"""The ``warc`` data source for web archives, with filter pushdown to avoid reading payloads.

Read options are ``path`` (a file or directory), ``payloads`` (false to read headers only),
``partitionBytes``, ``minPartitions`` and ``pushdown``. Write options are ``path``, ``fileBytes``
and ``level`` (gzip compression level). Paths may use any filesystem that PyArrow supports.

``pushdown`` is opt-in because Spark 4.1.2 caches the filters it pushes into a Python data source
and applies them to later queries on the same loaded DataFrame. `web_archive.read_warc` enables
it with a workaround for this.
"""

import io
import operator
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from postlens.llm import warc_records

# Columns that support filter pushdown, mapped to their WARC headers.
_COLUMN_TO_HEADER = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "content_type": "content-type",
    "content_length": "content-length",
}
_FIELDS = pa.map_(pa.string(), pa.string())
_SCHEMA = pa.schema(
    dict.fromkeys(_COLUMN_TO_HEADER, pa.string())
    | {
        "content_length": pa.int64(),
        "headers": _FIELDS,
        "file": pa.string(),
        "offset": pa.int64(),
    }
    | {"http_status": pa.int32(), "http_headers": _FIELDS, "payload": pa.binary()}
)
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, in_list: value in in_list
    or (None if None in in_list else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}
_BATCH_BYTES = 4 * 2**20
_HEADER_BYTES = 2**10
_OPENING_COST_BYTES = 2**16


class WarcSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(_SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            payloads=self.options.get("payloads", "true").lower() == "true",
            pushdown=self.options.get("pushdown", "false").lower() == "true",
            partition_bytes=int(self.options.get("partitionBytes", 128 * 2**20)),
            min_partitions=int(self.options.get("minPartitions", 1)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives can only be appended to")
        file_bytes = int(self.options.get("fileBytes", 2**28))
        return WarcWriter(
            self.options["path"], file_bytes, int(self.options.get("level", 3))
        )


class WarcReader(api.DataSourceReader):
    """Reads each record's headers, and its content block only if they pass the pushed filters."""

    def __init__(
        self,
        path: str,
        payloads: bool,
        pushdown: bool,
        partition_bytes: int,
        min_partitions: int = 1,
    ):
        self._path = path
        self._payloads = payloads
        self._pushdown = pushdown
        self._partition_bytes = partition_bytes
        self._min_partitions = min_partitions
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self._filters = [
            predicate
            for predicate in filters
            if self._pushdown and _is_supported_filter(predicate)
        ]
        return [predicate for predicate in filters if predicate not in self._filters]

    def partitions(self) -> list[api.InputPartition]:
        """Bin-pack whole files into partitions, largest first, up to the target partition size.

        The target size is reduced if it would produce fewer than ``min_partitions``.
        """
        filesystem, root = _resolve_filesystem(self._path)
        file_infos = [filesystem.get_file_info(root)]
        if not file_infos[0].is_file:
            listing = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            file_infos = [info for info in listing if _is_archive(info, root)]
        total_bytes = sum(info.size + _OPENING_COST_BYTES for info in file_infos)
        target_bytes = min(self._partition_bytes, total_bytes // self._min_partitions)
        groups, remaining_bytes = [[]], target_bytes
        for info in sorted(file_infos, key=lambda info: (-info.size, info.path)):
            if groups[-1] and info.size > remaining_bytes:
                groups.append([])
                remaining_bytes = target_bytes
            groups[-1].append(info.path)
            remaining_bytes -= info.size + _OPENING_COST_BYTES
        return [api.InputPartition(group) for group in groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in partition.value:
            for row in self._rows(path):
                rows.append(row)
                buffered_bytes += _HEADER_BYTES + len(row.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    def _rows(self, path: str) -> Iterator[dict]:
        filesystem, _ = _resolve_filesystem(self._path)
        try:
            with io.BufferedReader(filesystem.open_input_file(path), 2**20) as file:
                for record in warc_records.read_records(file):
                    row = {
                        column: record.headers.get(name)
                        for column, name in _COLUMN_TO_HEADER.items()
                    }
                    row["content_length"] = record.unread
                    if all(
                        _evaluate_filter(predicate, row) for predicate in self._filters
                    ):
                        row |= {
                            "headers": record.headers,
                            "file": path,
                            "offset": record.offset,
                        }
                        yield row | _parse_content(record) if self._payloads else row
        except (warc_records.WarcError, zlib.error) as error:
            raise warc_records.WarcError(f"{path}: {error}") from error


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes rows of ``headers`` (a map) and ``block`` (binary) as one gzip member each.

    Files are staged under hidden names until the job succeeds, and only those from each task's
    committed attempt are published. A lost executor therefore never causes duplicate records.
    """

    def __init__(self, path: str, file_bytes: int, level: int):
        self._path = path
        self._file_bytes = file_bytes
        self._level = level

    def write(self, batches: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, root = _resolve_filesystem(self._path)
        filesystem.create_dir(root)
        members, file_names = self._members(batches), []
        member = next(members, None)
        while member:
            file_names.append(f"part-{uuid.uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                f"{root}/_{file_names[-1]}", None, 2**20
            ) as file:
                while member and file.tell() < self._file_bytes:
                    file.write(member)
                    member = next(members, None)
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, root = _resolve_filesystem(self._path)
        filesystem.create_dir(root)
        for name in (name for message in messages for name in message.names):
            filesystem.move(f"{root}/_{name}", f"{root}/{name}")

    def _members(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for headers, block in zip(
                batch["headers"].to_pylist(), batch["block"].to_pylist()
            ):
                record = warc_records.format_record(headers or [], block or b"")
                yield warc_records.gzip_member(record, self._level)


def _parse_content(record: warc_records.Record) -> dict:
    block = record.read_block()
    if (
        not record.headers.get("content-type", "")
        .lower()
        .startswith("application/http")
    ):
        return {"payload": block}
    return dict(
        zip(("http_status", "http_headers", "payload"), warc_records.parse_http(block))
    )


def _is_supported_filter(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _is_supported_filter(predicate.child)
    is_supported_type = isinstance(
        predicate, (api.IsNull, api.IsNotNull, api.EqualNullSafe, *_COMPARISONS)
    )
    return (
        is_supported_type
        and len(predicate.attribute) == 1
        and predicate.attribute[0] in _COLUMN_TO_HEADER
    )


def _evaluate_filter(predicate: api.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    return _COMPARISONS[type(predicate)](value, predicate.value)


def _is_archive(info: fs.FileInfo, root: str) -> bool:
    is_hidden = any(
        part.startswith(("_", ".")) for part in info.path[len(root) :].split("/")
    )
    return info.is_file and info.path.endswith((".warc", ".warc.gz")) and not is_hidden


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path. As in Spark, local paths are literal, not URI-decoded."""
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))

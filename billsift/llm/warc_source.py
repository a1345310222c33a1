"""WARC files as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

``http_head`` and ``payload`` hold a record's block. Every other column maps to the header field of
the same name, with underscores for hyphens, so a schema can select any field, such as
``warc_ip_address``. Blocks are not decompressed if the schema has no block column. Files are not
splittable, because a record boundary is indistinguishable from payload bytes that look like one.

Options:

- ``pushDown``: if true, filters on header fields are applied before a block is read. Spark 4.1
  retains pushed filters on the loaded table, so the table must be scanned with only one filter;
  reload it to apply a different one.
- ``partitionBytes``: the size limit for packing small files into one partition.
- ``fileBytes``: the size at which a writer rolls over to a new file.
"""

import io
import operator
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from billsift.llm.files import resolve_filesystem
from billsift.llm.warc_format import (
    CorruptArchive,
    encode_record,
    join_http,
    read_records,
    split_http,
)

_BLOCK_COLUMNS = ("http_head", "payload")
_DEFAULT_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 512
_ACRONYMS = {"warc", "id", "uri", "ip"}
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, options: value in options
    or (None if None in options else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def register_warc(spark: SparkSession) -> None:
    """Register the WARC format with a session and enable filter pushdown for Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    # Writers resolve formats through the active session, which is unset in a new thread.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)


class WarcSource(datasource.DataSource):
    """Data source with one row per record in a file or a tree of ``.warc``/``.warc.gz`` files."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return (
            "warc_type string, warc_record_id string, warc_date string, warc_target_uri string, "
            "warc_payload_digest string, warc_refers_to string, content_type string, "
            "content_length long, http_head string, payload binary"
        )

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partitionBytes", _DEFAULT_BYTES))
        push_down = self.options.get("pushDown", "false").lower() == "true"
        reader_cls = FilteringWarcReader if push_down else WarcReader
        return reader_cls(self.options["path"], schema, partition_bytes)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError('archives are never overwritten; use mode("append")')
        return WarcWriter(
            self.options["path"], int(self.options.get("fileBytes", _DEFAULT_BYTES))
        )


@dataclass
class WarcFileGroup(datasource.InputPartition, datasource.WriterCommitMessage):
    """The files read or written by a single task."""

    paths: list[str]


class WarcReader(datasource.DataSourceReader):
    """Reads whole WARC files. A corrupt file fails the job with an error that includes its path."""

    def __init__(self, uri: str, schema: StructType, partition_bytes: int):
        self._uri = uri
        self._partition_bytes = partition_bytes
        self._schema = to_arrow_schema(schema)
        self._converters = {
            column.name: int if isinstance(column.dataType, IntegralType) else str
            for column in schema
            if column.name not in _BLOCK_COLUMNS
        }
        self._filters: list[datasource.Filter] = []

    def partitions(self) -> list[WarcFileGroup]:
        partitions = [WarcFileGroup([])]
        remaining_bytes = self._partition_bytes
        for file in sorted(
            _list_archives(self._uri), key=lambda file: (-file.size, file.path)
        ):
            if file.size > remaining_bytes and partitions[-1].paths:
                partitions.append(WarcFileGroup([]))
                remaining_bytes = self._partition_bytes
            partitions[-1].paths.append(file.path)
            remaining_bytes -= file.size
        return partitions

    def read(self, partition: WarcFileGroup) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for path in partition.paths:
            for row in self._rows(path):
                buffer.append(row)
                buffer_bytes += _HEADER_BYTES + len(row.get("payload", b""))
                if buffer_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, self._schema)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, self._schema)

    def _rows(self, path: str) -> Iterator[dict]:
        needs_block = len(self._converters) < len(self._schema)
        mappings = [
            (c, c.lower().replace("_", "-"), convert)
            for c, convert in self._converters.items()
        ]
        with io.BufferedReader(
            resolve_filesystem(self._uri)[0].open_input_file(path), 1 << 16
        ) as stream:
            try:
                for fields, read_block in read_records(stream):
                    row = {
                        c: convert(fields[name])
                        for c, name, convert in mappings
                        if name in fields
                    }
                    if all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    ):
                        if needs_block:
                            row.update(
                                zip(_BLOCK_COLUMNS, split_http(fields, read_block()))
                            )
                        yield row
            except (CorruptArchive, EOFError, zlib.error) as error:
                raise CorruptArchive(f"{path}: {error}") from error


class FilteringWarcReader(WarcReader):
    """Pushes down filters on header fields and skips the blocks of non-matching records."""

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self._filters = [
            condition for condition in filters if self._is_on_header(condition)
        ]
        return [condition for condition in filters if not self._is_on_header(condition)]

    def _is_on_header(self, condition: datasource.Filter) -> bool:
        if isinstance(condition, datasource.Not):
            return self._is_on_header(condition.child)
        is_supported = type(condition) in (
            *_COMPARISONS,
            datasource.IsNull,
            datasource.IsNotNull,
        )
        return is_supported and condition.attribute[0] in self._converters


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes temporary files that readers ignore and renames successful tasks' files on commit."""

    def __init__(self, uri: str, file_bytes: int):
        self._uri, self._file_bytes = uri, file_bytes

    def write(self, batches: Iterator[pa.RecordBatch]) -> WarcFileGroup:
        filesystem, output_dir = resolve_filesystem(self._uri)
        filesystem.create_dir(output_dir)
        written = WarcFileGroup([])
        records = _encode_batches(batches)
        for record in records:
            written.paths.append(
                posixpath.join(output_dir, f"{uuid.uuid4().hex}.warc.gz.open")
            )
            with filesystem.open_output_stream(
                written.paths[-1], buffer_size=1 << 20
            ) as out:
                size = out.write(record)
                while size < self._file_bytes and (record := next(records, None)):
                    size += out.write(record)
        return written

    def commit(self, messages: list[WarcFileGroup | None]) -> None:
        filesystem, output_dir = resolve_filesystem(self._uri)
        filesystem.create_dir(output_dir)
        _for_each_file(
            messages, lambda path: filesystem.move(path, path.removesuffix(".open"))
        )

    def abort(self, messages: list[WarcFileGroup | None]) -> None:
        _for_each_file(messages, resolve_filesystem(self._uri)[0].delete_file)


def _list_archives(uri: str) -> list[fs.FileInfo]:
    filesystem, path = resolve_filesystem(uri)
    if (file_info := filesystem.get_file_info(path)).is_file:
        return [file_info]
    entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    return [
        file
        for file in entries
        if file.is_file and file.path.endswith((".warc", ".warc.gz"))
    ]


def _evaluate_filter(
    condition: datasource.Filter, row: Mapping[str, object]
) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, treating missing fields as null."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row.get(condition.attribute[0])
    if isinstance(condition, (datasource.IsNull, datasource.IsNotNull)):
        return (value is None) == isinstance(condition, datasource.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )


def _encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
    for batch in batches:
        header_names = {
            c: _to_header_name(c) for c in batch.schema.names if c not in _BLOCK_COLUMNS
        }
        for row in batch.to_struct_array():
            row = row.as_py()
            block = join_http(row.get("http_head"), row.get("payload"))
            yield encode_record(
                {name: row[column] for column, name in header_names.items()}, block
            )


def _to_header_name(column: str) -> str:
    parts = column.lower().split("_")
    return "-".join(
        part.upper() if part in _ACRONYMS else part.title() for part in parts
    )


def _for_each_file(
    messages: Iterable[WarcFileGroup | None], action: Callable[[str], None]
) -> None:
    for message in filter(None, messages):
        for path in message.paths:
            action(path)

"""A Spark data source for WARC archives with filter pushdown on record headers."""

import io
import operator
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from twotrack import storage
from twotrack.llm.warc_records import CorruptArchiveError, RecordReader, extract_payload

# Header fields exposed as top-level columns, keyed by column name.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_PUSHDOWN_COLUMNS = {(name,) for name in (*HEADER_COLUMNS, "content_length", "file")}
_COMPARISONS: dict[type, Callable[[Any, Any], bool]] = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, choices: value in choices,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}
_SUFFIXES = (".warc", ".warc.gz")
_PARTITION_BYTES = 32 << 20
_OPEN_COST_BYTES = 256 << 10
_READ_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096


class WarcDataSource(ds.DataSource):
    """The 'warc' format: one row per record, from a file or recursively from a folder's .warc and .warc.gz files.

    Options:
        payload: If false, omit the payload column and read only headers. Defaults to true.
        partitionBytes: Target partition size when combining small files. Defaults to 32 MiB.
        ignoreDamaged: If true, keep a corrupt file's records up to the corruption. Defaults to false.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        schema = StructType(
            [StructField(name, StringType()) for name in ("file", *HEADER_COLUMNS)]
        )
        schema.add("content_length", LongType()).add(
            "headers", MapType(StringType(), StringType())
        )
        return (
            schema.add("payload", BinaryType())
            if self._flag("payload", True)
            else schema
        )

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partitionBytes", _PARTITION_BYTES))
        return WarcReader(
            self.options["path"],
            schema,
            partition_bytes,
            self._flag("ignoreDamaged", False),
        )

    def _flag(self, name: str, default: bool) -> bool:
        return str(self.options.get(name, default)).lower() == "true"


@dataclass
class WarcPartition(ds.InputPartition):
    """The locations and sizes of the files that one task reads."""

    files: list[tuple[str, int]]


@dataclass
class WarcReader(ds.DataSourceReader):
    """Plan and read the input partitions of a WARC scan."""

    location: str
    schema: StructType
    partition_bytes: int = _PARTITION_BYTES
    ignore_damaged: bool = False
    filters: Sequence[ds.Filter] = ()

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        self.filters = [predicate for predicate in filters if _can_push_down(predicate)]
        return [predicate for predicate in filters if not _can_push_down(predicate)]

    def partitions(self) -> list[WarcPartition]:
        """Bin-pack files into partitions, largest first.

        Files are not splittable because record boundaries can't be detected from an arbitrary offset.
        """
        file_filters = [
            predicate
            for predicate in self.filters
            if _get_filter_column(predicate) == "file"
        ]
        partitions, remaining_bytes = [], 0
        for location, size in sorted(
            _list_archives(self.location), key=lambda file: (-file[1], file[0])
        ):
            if all(
                _evaluate_filter(predicate, {"file": location})
                for predicate in file_filters
            ):
                if size + _OPEN_COST_BYTES > remaining_bytes:
                    partitions.append(WarcPartition([]))
                    remaining_bytes = self.partition_bytes
                partitions[-1].files.append((location, size))
                remaining_bytes -= size + _OPEN_COST_BYTES
        return partitions or [WarcPartition([])]

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows = []
        pending_bytes = 0
        for location, size in partition.files:
            for row in self._rows(location, size):
                rows.append(row)
                pending_bytes += len(row.get("payload", b""))
                if pending_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, pending_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, location: str, size: int) -> Iterator[dict]:
        with io.BufferedReader(storage.open_file(location), _READ_BUFFER_BYTES) as file:
            records = RecordReader(file, size)
            try:
                for fields in records:
                    row = {
                        column: fields.get(name)
                        for column, name in HEADER_COLUMNS.items()
                    }
                    row.update(
                        file=location,
                        content_length=int(fields["content-length"]),
                        headers=fields,
                    )
                    if all(
                        _evaluate_filter(predicate, row) for predicate in self.filters
                    ):
                        if "payload" in self.schema.names:
                            row["payload"] = extract_payload(fields, records.block())
                        yield row
            except CorruptArchiveError as error:
                if not self.ignore_damaged:
                    raise CorruptArchiveError(f"{location}: {error}") from error


def _list_archives(location: str) -> Iterator[tuple[str, int]]:
    if not storage.exists(location):
        raise FileNotFoundError(location)
    if storage.is_file(location):
        yield location, storage.info(location).size
        return
    for entry in storage.list_children(location):
        if entry.base_name.startswith(("_", ".")):
            continue
        if not entry.is_file:
            yield from _list_archives(storage.join(location, entry.base_name))
        elif entry.base_name.endswith(_SUFFIXES):
            yield storage.join(location, entry.base_name), entry.size


def _can_push_down(predicate: ds.Filter) -> bool:
    if isinstance(predicate, ds.Not):
        return _can_push_down(predicate.child)
    if isinstance(predicate, ds.In) and None in predicate.value:
        return False
    return (
        type(predicate) in (ds.IsNull, ds.IsNotNull, *_COMPARISONS)
        and predicate.attribute in _PUSHDOWN_COLUMNS
    )


def _get_filter_column(predicate: ds.Filter) -> str:
    return (
        _get_filter_column(predicate.child)
        if isinstance(predicate, ds.Not)
        else predicate.attribute[0]
    )


def _evaluate_filter(predicate: ds.Filter, row: dict) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic: comparisons on a missing field return None."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(predicate, ds.IsNull)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )

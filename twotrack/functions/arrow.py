"""Adapters between Arrow batches and functions that process one recording at a time.

Bytes and samples are passed as zero-copy views of the batch. Structs are passed as dicts, and results
use the same representation.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import starmap
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from twotrack.runtime import ship_package

_BATCH_ROWS = 4096
_BATCH_BYTES = 8 << 20


def batch_udf(function: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF for small results. Such UDFs in the same projection share a single input transfer."""
    arrow_type = _prepare_arrow_type(return_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(list(starmap(function, _rows(columns))), arrow_type)

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, return_type)


def audio_udf(function: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Create an iterator Arrow UDF that takes or returns decoded audio and flushes results every few megabytes.

    Spark runs nested calls of such UDFs in one worker, so the intermediate audio never passes through the JVM.
    """
    arrow_type = _prepare_arrow_type(return_type)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            yield from _iter_arrow_batches(
                starmap(function, _rows(columns)), arrow_type
            )

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, return_type)


def map_rows(
    df: DataFrame, function: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``function``, which may yield any number of rows matching ``schema``."""
    arrow_type = _prepare_arrow_type(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in _values(batch.to_struct_array())
        )
        return map(
            pa.RecordBatch.from_struct_array,
            _iter_arrow_batches(function(input_rows), arrow_type),
        )

    apply.__name__ = function.__name__
    return df.mapInArrow(apply, schema)


def _prepare_arrow_type(return_type: str) -> pa.DataType:
    ship_package(SparkSession.active().sparkContext)
    return to_arrow_type(DataType.fromDDL(return_type))


def _rows(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    return zip(*map(_values, columns))


def _values(column: pa.Array) -> Iterable:
    arrow_type = column.type
    if pa.types.is_binary(arrow_type) or pa.types.is_large_binary(arrow_type):
        return (
            memoryview(item.as_buffer()) if item.is_valid else None for item in column
        )
    if pa.types.is_list(arrow_type) and pa.types.is_floating(arrow_type.value_type):
        return (
            item.values.to_numpy(zero_copy_only=False) if item.is_valid else None
            for item in column
        )
    if pa.types.is_struct(arrow_type):
        field_names = [field.name for field in arrow_type]
        items = zip(column.is_valid().to_pylist(), _rows(column.flatten()))
        return (
            dict(zip(field_names, field_values)) if is_valid else None
            for is_valid, field_values in items
        )
    return column.to_pylist()


def _iter_arrow_batches(
    results: Iterable, arrow_type: pa.DataType
) -> Iterator[pa.Array]:
    buffer, buffered_bytes = [], 0
    for result in results:
        buffer.append(result)
        buffered_bytes += _audio_bytes(result)
        if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield pa.array(buffer, arrow_type)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.array(buffer, arrow_type)


def _audio_bytes(value: Any) -> int:
    if isinstance(value, dict):
        return sum(map(_audio_bytes, value.values()))
    if isinstance(value, np.ndarray | memoryview):
        return value.nbytes
    return len(value) if isinstance(value, bytes) else 0

"""Read and overwrite tables."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from twotrack import storage
from twotrack.runtime import repartition_by_keys, build_writer
from twotrack.schemas import TABLES

# Entries expected in a table or partition directory: markers, logs, checksums and data files.
_TABLE_ENTRY = re.compile(r"(?!.*\.wav$)([_.]|part-\d{5}|.*\.parquet$)", re.IGNORECASE)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the call table ``NAME.parquet`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(
        storage.join(data_dir, f"{name}.parquet")
    )


def load_recordings(
    spark: SparkSession, data_dir: str, name: str = "recordings"
) -> DataFrame:
    """Load a recordings table, partitioned for expensive per-row processing.

    Audio that compresses into a few splits would leave most cores idle, so it is repartitioned. A table that is
    large enough to keep the cluster busy is never shuffled.
    """
    recordings = load_table(spark, data_dir, name)
    too_few_splits = (
        2 * recordings.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    )
    return repartition_by_keys(recordings, "path") if too_few_splits else recordings


def overwrite_table(
    df: DataFrame,
    location: str,
    table_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the data and schema of the table at ``location``, then read it back.

    ``table_format`` is any format the session supports. With 'delta', for example, the overwrite is atomic.
    """
    _build_overwrite_writer(df, location).save(
        location, table_format, partitionBy=list(partition_by) or None
    )
    reader = df.sparkSession.read.format(table_format)
    return (reader if table_format == "delta" else reader.schema(df.schema)).load(
        location
    )


def read_table(
    spark: SparkSession, location: str, table_format: str = "parquet"
) -> DataFrame:
    """Read a table written by ``overwrite_table``."""
    return spark.read.format(table_format).load(location)


def is_complete(location: str) -> bool:
    """Return whether ``location`` has the ``_SUCCESS`` marker of a completed Parquet write."""
    return storage.is_file(storage.join(location, "_SUCCESS"))


def write_by_destination(
    df: DataFrame, destination: Column, location: str
) -> DataFrame:
    """Write ``df`` partitioned by ``destination`` in a single pass, then read all partitions back.

    Each non-empty partition is a ``destination=NAME`` folder in ``location`` and can be read as a standalone table.
    """
    return overwrite_table(
        df.withColumn("destination", destination),
        location,
        partition_by=["destination"],
    )


def _build_overwrite_writer(df: DataFrame, location: str) -> DataFrameWriter:
    """Build an overwrite-mode writer. Rejects non-table locations, such as a recordings folder passed by mistake."""
    _require_table(location)
    return (
        build_writer(df)
        .mode("overwrite")
        .options(overwriteSchema=True, partitionOverwriteMode="static")
    )


def _require_table(location: str) -> None:
    for entry in (
        [storage.info(location)]
        if storage.is_file(location)
        else storage.list_children(location)
    ):
        if "=" in entry.base_name and not entry.is_file:
            _require_table(storage.join(location, entry.base_name))
        elif not _TABLE_ENTRY.match(entry.base_name):
            raise ValueError(
                f"Not replacing {location}: {entry.base_name!r} is no part of a table."
            )

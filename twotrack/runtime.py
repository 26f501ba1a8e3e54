"""Cluster runtime helpers for shared scratch storage, materializing intermediate results and shipping this package."""

import atexit
import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from twotrack import storage

Store = Callable[[DataFrame], DataFrame]

# By default the Parquet writer buffers 100 rows before its first size check, and the reader loads up to 4,096 rows
# of a row group per batch. When rows contain recordings, either can exhaust executor memory.
_AUDIO_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}

# Shuffle files are never read again after materialization, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """An unused location below ``spark.checkpoint.dir`` that lasts until this process ends.

    Only a local session may leave that setting out; it then works in the machine's temporary folder.
    """
    return storage.join(
        _get_run_folder(_get_scratch_root(spark)), f"{purpose}-{uuid.uuid4().hex[:12]}"
    )


def _get_scratch_root(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can read and write."
        )
    return tempfile.gettempdir()


@cache
def _get_run_folder(shared: str) -> str:
    exit_stack = ExitStack()
    atexit.register(exit_stack.close)
    return exit_stack.enter_context(storage.temporary_folder(shared, "twotrack-"))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once by writing it to shared scratch storage and reading it back.

    This truncates the lineage in a way that survives executor loss, and gives Spark accurate size statistics
    for choosing between broadcast and shuffle joins.
    """
    return _write_and_read_back(df, scratch_folder(df.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like ``materialize`` for intermediate tables that are deleted when the context exits."""
    with storage.temporary_folder(
        _get_run_folder(_get_scratch_root(spark)), f"{purpose}-"
    ) as folder:

        def materialize_intermediate(df: DataFrame) -> DataFrame:
            with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
                return _write_and_read_back(df, storage.join(folder, uuid.uuid4().hex))

        yield materialize_intermediate


def _write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    build_writer(df).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_and_count(
    df: DataFrame, purpose: str, condition: Column | str
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and, in the same pass, count the rows matching ``condition``, such as pending rows."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, F.count_if(condition).alias("count")), purpose
    )
    return materialized, observation.get["count"]


def build_writer(df: DataFrame) -> DataFrameWriter:
    """Return ``df.write``, configured for small Parquet row groups if ``df`` has a binary (audio) column."""
    has_binary_column = any(dtype == "binary" for _, dtype in df.dtypes)
    return (
        df.write.options(**_AUDIO_ROW_GROUP_OPTIONS) if has_binary_column else df.write
    )


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for work whose cost Spark can't estimate from data size.

    A cluster may still be scaling up, so outside local mode the shuffle partition count is the lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into a fixed number of partitions, which adaptive query execution will not coalesce."""
    return df.repartition(get_task_count(df.sparkSession), *keys)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@cache
def ship_package(context: SparkContext) -> None:
    """Make this package importable on the executors of ``context``, whether or not it is installed there."""
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module_path in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    archive_path = scratch_folder(SparkSession.active(), "twotrack") + ".zip"
    storage.write_bytes(archive_path, archive.getvalue())
    context.addPyFile(archive_path)

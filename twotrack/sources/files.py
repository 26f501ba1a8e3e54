"""Write, list and copy files in directory trees on the executors.

Unlike Spark's file source, these functions include empty and hidden files.
"""

from collections.abc import Iterator
from math import ceil

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twotrack import storage
from twotrack.functions.arrow import map_rows
from twotrack.functions.files import copy_file, file_sha256, resolve_location, save_file
from twotrack.functions.paths import is_safe_relative_path
from twotrack.runtime import repartition_by_keys, get_task_count

# Number of directory levels distributed across tasks. Below this depth, each task lists its folders recursively.
_FANOUT_LEVELS = 2


def write_files(files: DataFrame, folder: str) -> int:
    """Write each non-null ``content`` to its relative ``name`` under ``folder`` and return the file count.

    Nothing is written if any name is duplicated or resolves outside the folder.
    """
    validate_file_names(files)
    with storage.publishing(folder) as writer:
        return (
            files.select(save_file(writer, "name", "content").alias("length"))
            .agg(F.count("length"))
            .first()[0]
        )


def validate_file_names(files: DataFrame) -> None:
    """Raise ``ValueError`` unless every ``name`` is a unique, safe relative path. Reads no other column."""
    is_safe_path = is_safe_relative_path("name")
    invalid_row = (
        files.groupBy("name")
        .count()
        .filter((F.col("count") > 1) | ~is_safe_path)
        .select("name", is_safe_path)
        .first()
    )
    if invalid_row is not None:
        name, is_safe = invalid_row
        raise ValueError(
            f"The name {name!r} {'is repeated' if is_safe else 'leaves the target folder'}."
        )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each file under ``folder`` as relative ``name``, ``length`` and ``modification_time``, evenly partitioned."""
    entries = spark.range(1, numPartitions=1).select(
        F.lit("").alias("name"), F.lit(None).cast("long").alias("length")
    )
    for level in range(_FANOUT_LEVELS + 1):
        entries = repartition_by_keys(
            _expand_folders(entries, folder, to_the_bottom=level == _FANOUT_LEVELS),
            "name",
        )
    return entries.select(
        "name", "length", F.timestamp_millis("modified_ms").alias("modification_time")
    )


def _expand_folders(entries: DataFrame, root: str, to_the_bottom: bool) -> DataFrame:
    """Replace each folder entry (null ``length``) with its children, recursively if ``to_the_bottom`` is set."""

    def list_folder(prefix: str) -> Iterator[dict]:
        for child in storage.list_children(storage.join(root, prefix)):
            name = prefix + child.base_name
            if child.is_file:
                yield {
                    "name": name,
                    "length": child.size,
                    "modified_ms": child.mtime_ns // 1_000_000,
                }
            elif child.type == fs.FileType.Directory:
                yield from (
                    list_folder(name + "/") if to_the_bottom else [{"name": name + "/"}]
                )

    def expand_entries(rows: Iterator[dict]) -> Iterator[dict]:
        for entry in rows:
            yield from (
                list_folder(entry["name"]) if entry["length"] is None else [entry]
            )

    return map_rows(
        entries, expand_entries, "name string, length bigint, modified_ms bigint"
    )


def checksum_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``name``, ``length`` and ``sha256`` of each file under ``folder``, hashing its raw bytes."""
    return list_files(spark, folder).select(
        "name", "length", file_sha256(resolve_location(folder, "name")).alias("sha256")
    )


def copy_tree(spark: SparkSession, source: str, target: str) -> int:
    """Copy the files under ``source`` that are missing or outdated in ``target`` and return the number copied."""
    with storage.publishing(target) as writer:
        copy_results = list_files(spark, source).select(
            copy_file(source, writer, "name").alias("copy")
        )
        return copy_results.agg(F.count_if("copy.is_new")).first()[0]


def repartition_files(files: DataFrame, files_per_task: int) -> DataFrame:
    """Repartition a listing by ``path``, targeting at most ``files_per_task`` per task. Evaluates the input twice."""
    if files_per_task < 1:
        raise ValueError("A task needs at least one file.")
    return files.repartition(
        max(get_task_count(files.sparkSession), ceil(files.count() / files_per_task)),
        "path",
    )

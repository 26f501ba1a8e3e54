"""Filter and aggregate storage listings, and compute the transcription backlog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twotrack.functions.paths import parent_folder, mounted_path
from twotrack.operators.groups import newest
from twotrack.storage import MOUNT_POINT, STORAGE_PREFIX


def wav_files(listing: DataFrame) -> DataFrame:
    """Filter to rows whose path ends in '.wav' (case-sensitive)."""
    return listing.filter(F.col("path").endswith(".wav"))


def select_paths(
    listing: DataFrame,
    suffix: str = ".wav",
    substring: str = "",
    prefix: str = STORAGE_PREFIX,
    mount_point: str = MOUNT_POINT,
) -> DataFrame:
    """Filter rows by ``path`` suffix and substring, and add the mounted path as ``local_path``."""
    filtered = listing.filter(
        F.col("path").endswith(suffix) & F.col("path").contains(substring)
    )
    return filtered.withColumn("local_path", mounted_path("path", prefix, mount_point))


def folder_totals(files: DataFrame) -> DataFrame:
    """Compute the file count, WAV count, total bytes and latest modification time per folder (non-recursive)."""
    return files.groupBy(parent_folder("path").alias("folder")).agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("path").endswith(".wav")).alias("n_wav"),
        F.sum("length").alias("total_bytes"),
        F.max("modification_time").alias("newest"),
    )


def compute_backlog(listing: DataFrame, results: DataFrame) -> DataFrame:
    """Reconcile each WAV file's latest listing with its result, marking it 'new', 'stale', 'done' or 'unlisted'."""
    latest = newest(
        wav_files(listing), ["path"], ["listed_at", "modification_time", "size_bytes"]
    )
    listed = latest.select(
        "path", "size_bytes", F.col("modification_time").alias("listed_time")
    )
    stored = results.select("path", F.col("modification_time").alias("stored_time"))
    status = (
        F.when(F.col("stored_time").isNull(), "new")
        .when(F.col("listed_time").isNull(), "unlisted")
        .when(F.col("listed_time") > F.col("stored_time"), "stale")
        .otherwise("done")
    )
    return listed.join(stored, "path", "full").select(
        "path", status.alias("status"), "size_bytes", "listed_time", "stored_time"
    )

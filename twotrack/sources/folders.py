"""Read folders of audio files as batch or streaming DataFrames."""

import fnmatch

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twotrack import storage
from twotrack.functions.files import resolve_location
from twotrack.functions.paths import file_name, rebase
from twotrack.schemas import AUDIO_FILE
from twotrack.sources.files import list_files

# By default, a file stream ignores files more than a week older than the newest one it has seen. Archives are
# copied in with their original modification times, so the age limit is effectively disabled.
MAX_FILE_AGE = "36500d"


def scan_audio(spark: SparkSession, folder: str, pattern: str = "*.wav") -> DataFrame:
    """Recursively read files whose name matches ``pattern`` as rows of ``path, modification_time, length, content``.

    The pattern is case-sensitive. Empty files and names that start with ``_`` or ``.`` are skipped.
    """
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.withColumnRenamed("modificationTime", "modification_time")


def list_audio(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """List the files that ``scan_audio`` would read, without opening them."""
    return scan_audio(spark, folder, pattern).drop("content")


def list_audio_on_executors(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    """Like ``list_audio``, for trees too large for Spark's file index. The pattern supports ``*``, ``?`` and ``[]``."""
    if not storage.exists(folder):
        raise FileNotFoundError(folder)
    is_visible = (F.col("length") > 0) & ~F.col("name").rlike(r"(\A|/)[_.]")
    files = list_files(spark, folder).filter(
        is_visible & file_name("name").rlike(rf"\A{fnmatch.translate(pattern)}")
    )
    return files.select(
        resolve_location(storage.qualify_path(folder), "name").alias("path"),
        "modification_time",
        "length",
    )


def count_recordings(
    spark: SparkSession, folder: str, pattern: str = "*.wav"
) -> DataFrame:
    """Return a single row with ``n_files``, the number of files a transcription run would process."""
    return list_audio(spark, folder, pattern).agg(F.count("*").alias("n_files"))


def read_audio_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.wav",
    files_per_batch: int = 100_000,
) -> DataFrame:
    """Stream the same rows as ``scan_audio``, emitting each file once on arrival."""
    files = spark.readStream.format("binaryFile").load(
        folder,
        schema=AUDIO_FILE,
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
        maxFileAge=MAX_FILE_AGE,
        maxFilesPerTrigger=files_per_batch,
    )
    return files.withColumnRenamed("modificationTime", "modification_time")


def relative_path(path: Column | str, folder: str) -> Column:
    """Return a scanned ``path`` relative to the scanned ``folder``."""
    return rebase(path, storage.join(storage.qualify_path(folder), ""), "")

"""Reports on the storage listing log."""

from pyspark.sql import DataFrame, SparkSession

from twotrack.operators.listings import compute_backlog, select_paths
from twotrack.sources.tables import load_table


def filter_paths(
    spark: SparkSession, data_dir: str, substring: str = "/48"
) -> DataFrame:
    """Return the listed WAV files whose path contains ``substring``, with their local mount paths."""
    matching_files = select_paths(
        load_table(spark, data_dir, "folder_listing"), ".wav", substring
    )
    return matching_files.select("path", "local_path", "listed_at")


FILTER_PATHS_SQL = """
SELECT path, replace(path, 'dbfs:', '/dbfs') AS local_path, listed_at
FROM folder_listing
WHERE ends_with(path, '.wav') AND contains(path, '/48')
"""


def transcription_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file as new, stale (modified since transcription), done or unlisted."""
    return compute_backlog(
        load_table(spark, data_dir, "folder_listing"),
        load_table(spark, data_dir, "stored_results"),
    )


TRANSCRIPTION_BACKLOG_SQL = """
WITH listed AS (
    SELECT * FROM folder_listing WHERE ends_with(path, '.wav')
    QUALIFY row_number() OVER (
        PARTITION BY path ORDER BY listed_at DESC, modification_time DESC, size_bytes DESC NULLS LAST) = 1
)
SELECT coalesce(listed.path, done.path) AS path,
       CASE WHEN done.path IS NULL THEN 'new' WHEN listed.path IS NULL THEN 'unlisted'
            WHEN listed.modification_time > done.modification_time THEN 'stale' ELSE 'done' END AS status,
       size_bytes, listed.modification_time AS listed_time, done.modification_time AS stored_time
FROM listed FULL JOIN stored_results AS done ON listed.path = done.path
"""

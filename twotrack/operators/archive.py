"""Shared preprocessing for the segment archive, which stores a segment per row in ``trans`` and may have duplicates.

Columns are pruned before deduplication so that only the columns a job needs are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twotrack.functions.times import seconds_to_millis
from twotrack.functions.transcripts import has_valid_times
from twotrack.operators.timeline import Timeline

# Conversations are ordered by utterance end time; timing analysis orders by start time.
ORDER_BY_END = ("end_ms", "start_ms", "who", "segment_id")
ORDER_BY_START = ("start_ms", "end_ms", "who", "segment_id")


def distinct_segments(archive: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``segment_id`` and ``columns``, deduplicated to one row per segment."""
    return archive.select("segment_id", *columns).distinct()


def timed_rows(archive: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``segment_id``, ``start_ms``, ``end_ms`` and ``columns`` from rows with valid times. Keeps duplicates."""
    # Valid times are never null. Marking them non-nullable avoids downstream null checks.
    return archive.filter(has_valid_times(F.col("trans"))).select(
        "segment_id",
        F.zeroifnull(seconds_to_millis(F.col("trans.start"))).alias("start_ms"),
        F.zeroifnull(seconds_to_millis(F.col("trans.end"))).alias("end_ms"),
        *columns,
    )


def timed_segments(archive: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``timed_rows`` deduplicated to one row per segment."""
    return timed_rows(archive, *columns).distinct()


def length_ms() -> Column:
    """Return the duration of a timed segment in milliseconds."""
    return F.col("end_ms") - F.col("start_ms")


def call_timeline(
    archive: DataFrame, order: Sequence[str], *columns: Column | str
) -> Timeline:
    """Build a timeline of deduplicated timed segments per call, combining both sides."""
    return Timeline.of(
        timed_rows(archive, "path", "who", *columns), ["path"], order, "segment_id"
    )


def side_timeline(archive: DataFrame, *columns: Column | str) -> Timeline:
    """Build a timeline of deduplicated timed segments per call side, ordered by start time."""
    return Timeline.of(
        timed_rows(archive, "path", "who", *columns),
        ["path", "who"],
        ORDER_BY_START,
        "segment_id",
    )

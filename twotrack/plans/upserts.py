"""Incremental upserts into the results and segment tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twotrack.models import SpeechModel
from twotrack.operators.lookups import join_wanted
from twotrack.operators.results import (
    RESULT_VERSION_COLUMNS,
    explode_segments,
    select_superseding_results,
    with_json_pairs,
)
from twotrack.operators.transcription import transcribe_recordings
from twotrack.plans.transcribe import get_failed_files
from twotrack.runtime import materialize, materialize_and_count
from twotrack.sources.keyed_table import KeyedTable
from twotrack.sources.tables import overwrite_table


def transcribe_new_or_modified(
    recordings: DataFrame,
    results: KeyedTable,
    model: SpeechModel | str,
    quarantine_path: str,
) -> None:
    """Transcribe new or modified recordings, and upsert them into ``results`` by path.

    Change detection uses only paths and modification times, and unchanged recordings are filtered out as they are
    read. Pending files that are not valid stereo calls are listed at ``quarantine_path`` instead of being upserted.
    """
    if results.exists():
        existing_df = results.read().select(
            F.col("path").alias("known_path"),
            F.col("modification_time").alias("known_time"),
        )
        is_current = (F.col("path") == F.col("known_path")) & (
            F.col("modification_time") <= F.col("known_time")
        )
        pending_paths = materialize(
            recordings.join(existing_df, is_current, "left_anti").select("path"),
            "due-paths",
        )
        recordings = join_wanted(recordings, pending_paths, "path", "left_semi")
    is_ok = F.col("status") == "ok"
    new_results, n_transcribed = materialize_and_count(
        transcribe_recordings(recordings, model), "due-results", is_ok
    )
    overwrite_table(get_failed_files(new_results), quarantine_path)
    if n_transcribed:
        file_columns = recordings.drop("content").columns
        results.upsert(
            with_json_pairs(
                new_results.filter(is_ok).select(*file_columns, "transcription")
            )
        )


def merge_results(reruns: DataFrame, results: KeyedTable) -> None:
    """Upsert the latest rerun of each path. Results for an older file or from an earlier run never replace newer ones.

    The merge is therefore idempotent and independent of batch order. Only the buckets of the rerun paths are read.
    """
    results.upsert(
        select_superseding_results(
            reruns, results.read(near=reruns) if results.exists() else reruns.limit(0)
        )
    )


def load_segments(results: DataFrame, segments: KeyedTable) -> None:
    """Overwrite the ``segments`` table, which is keyed by path, with a full load from ``results``."""
    segments.overwrite(
        explode_segments(results, "path").withColumn(
            "result_id", F.lit(None).cast("long")
        )
    )


def refresh_segments(
    reruns: DataFrame, results: DataFrame, segments: KeyedTable
) -> None:
    """Replace all segments of the calls whose rerun supersedes ``results``, even if the rerun has no segments.

    The same write records each call's rerun version, so the final table is independent of batch order.
    """
    latest_reruns = materialize(
        select_superseding_results(
            select_superseding_results(reruns, results), segments.cleared(near=reruns)
        ),
        "winning-reruns",
    )
    new_segments = explode_segments(latest_reruns, "path", *RESULT_VERSION_COLUMNS)
    segments.upsert(
        new_segments, clear=latest_reruns.select("path", *RESULT_VERSION_COLUMNS)
    )

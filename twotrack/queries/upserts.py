"""Reports that upsert into a copy of the stored results and show what changed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twotrack.models import SpeechModel
from twotrack.operators.results import with_side_columns, with_side_texts
from twotrack.plans.upserts import (
    load_segments,
    merge_results,
    refresh_segments,
    transcribe_new_or_modified,
)
from twotrack.queries.sql_fragments import LATEST_RERUNS_CTE, sides_and_segments_ctes
from twotrack.runtime import scratch_folder
from twotrack.sources.keyed_table import KeyedTable
from twotrack.sources.tables import load_table

_MERGED_RESULTS = f"""{LATEST_RERUNS_CTE}, applied AS (
    SELECT winners.*, CASE WHEN old.path IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM winners LEFT JOIN stored_results AS old ON winners.path = old.path
    WHERE old.path IS NULL OR old.modification_time <= winners.modification_time
), merged AS (
    SELECT * FROM applied
    UNION ALL BY NAME
    SELECT *, 'kept' AS action FROM stored_results WHERE path NOT IN (SELECT path FROM applied)
)"""


def transcribe_incremental(
    spark: SparkSession, data_dir: str, model: SpeechModel | str
) -> DataFrame:
    """Transcribe only new or modified recordings, and upsert them into the results table."""
    existing = load_table(spark, data_dir, "stored_results")
    table = _copy_to_keyed_table(existing)
    transcribe_new_or_modified(
        load_table(spark, data_dir, "recordings"),
        table,
        model,
        scratch_folder(spark, "set-aside"),
    )
    merged = _with_action(
        with_side_texts(table.read()),
        existing,
        F.col("modification_time") > F.col("stored_time"),
    )
    return merged.select(
        "path", "action", "modification_time", "length", "left_text", "right_text"
    )


def merge_rerun_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest rerun of each call into the results table, skipping reruns of older file versions."""
    existing = load_table(spark, data_dir, "stored_results")
    table = _copy_to_keyed_table(existing)
    merge_results(load_table(spark, data_dir, "rerun_results"), table)
    merged = _with_action(
        with_side_columns(table.read()), existing, F.col("result_id").isNotNull()
    )
    return merged.select(
        "path",
        "action",
        "result_id",
        "model_uri",
        "modification_time",
        "length",
        "fl",
        "fr",
    )


MERGE_RERUN_RESULTS_SQL = f"""
WITH {_MERGED_RESULTS}
SELECT path, action, result_id, model_uri, modification_time, length, transcription[1] AS fl, transcription[2] AS fr
FROM merged
"""


def refresh_segment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the segment table, then replace the segments of rerun calls, leaving other calls unchanged."""
    existing = load_table(spark, data_dir, "stored_results")
    table = KeyedTable(spark, scratch_folder(spark, "segments"), ["path"])
    load_segments(existing, table)
    refresh_segments(load_table(spark, data_dir, "rerun_results"), existing, table)
    return table.read().select(
        "path", "who", "pos", "result_id", "start_s", "end_s", "text"
    )


REFRESH_SEGMENT_TABLE_SQL = f"""
WITH {_MERGED_RESULTS}, {sides_and_segments_ctes("merged")}
SELECT path, who, pos, result_id, segment.start AS start_s, segment."end" AS end_s, segment.text FROM segments
"""


def _copy_to_keyed_table(results: DataFrame) -> KeyedTable:
    table = KeyedTable(
        results.sparkSession, scratch_folder(results.sparkSession, "results"), ["path"]
    )
    table.overwrite(results)
    return table


def _with_action(
    merged: DataFrame, existing: DataFrame, is_updated: Column
) -> DataFrame:
    stored_times = existing.select(
        "path", F.col("modification_time").alias("stored_time")
    )
    action = (
        F.when(F.col("stored_time").isNull(), "inserted")
        .when(is_updated, "updated")
        .otherwise("kept")
    )
    return merged.join(stored_times, "path", "left").withColumn("action", action)

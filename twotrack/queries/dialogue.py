"""Reports that format the segment archive as conversations, subtitles and transcripts."""

from pyspark.sql import DataFrame, SparkSession

from twotrack.operators.dialogue import (
    ordered_conversation,
    side_transcripts,
    merge_speaker_turns,
)
from twotrack.plans import exports
from twotrack.queries.sql_fragments import (
    SINGLE_LINE_EXPR,
    TIMED_SEGMENTS_CTE,
    conversation_seq_expr,
)
from twotrack.runtime import scratch_folder
from twotrack.sources.tables import load_table


def order_conversation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived segment as a flat row, numbered in conversation order."""
    return ordered_conversation(load_table(spark, data_dir, "call_segments"))


ORDER_CONVERSATION_SQL = f"""
SELECT path, {conversation_seq_expr("path", "trans")} AS seq, who,
       trans.start AS start_s, trans."end" AS end_s, trans.text AS text
FROM call_segments
"""


def conversation_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each call's consecutive segments from the same speaker into turns."""
    return merge_speaker_turns(load_table(spark, data_dir, "call_segments"))


CONVERSATION_TURNS_SQL = f"""
WITH {TIMED_SEGMENTS_CTE}, flagged AS (
    SELECT *, row_number() OVER spoken AS seq, (who IS DISTINCT FROM lag(who) OVER spoken)::INTEGER AS takes_over
    FROM timed WINDOW spoken AS (PARTITION BY path ORDER BY end_ms, start_ms, who, segment_id)
), numbered AS (
    SELECT *, (sum(takes_over) OVER (PARTITION BY path ORDER BY seq))::BIGINT AS turn_no FROM flagged
)
SELECT path, turn_no, who, min(start_ms) AS start_ms, max(end_ms) AS end_ms, count(*) AS n_segments,
       string_agg(coalesce(text, ''), '' ORDER BY seq) AS text
FROM numbered GROUP BY path, turn_no, who
"""


def export_dialog_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each call as one speaker-labelled dialogue in JSON Lines, for searching and reading."""
    return exports.export_dialogues(
        load_table(spark, data_dir, "call_segments"), scratch_folder(spark, "dialogues")
    )


EXPORT_DIALOG_TEXT_SQL = f"""
WITH {TIMED_SEGMENTS_CTE}, cleaned AS (SELECT *, {SINGLE_LINE_EXPR} AS line FROM timed)
SELECT path, count(*) AS n_lines,
       string_agg(who || ': ' || line, chr(10) ORDER BY end_ms, start_ms, who, segment_id) AS dialog
FROM cleaned WHERE line <> '' GROUP BY path
"""


def export_subtitles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a subtitle file for each call, and return the cues parsed from those files."""
    folder = scratch_folder(spark, "subtitles")
    files = exports.export_subtitles(
        load_table(spark, data_dir, "call_segments"), folder
    )
    return exports.read_subtitles(files, folder)


EXPORT_SUBTITLES_SQL = f"""
WITH {TIMED_SEGMENTS_CTE}, cleaned AS (SELECT *, {SINGLE_LINE_EXPR} AS line FROM timed)
SELECT path, row_number() OVER (PARTITION BY path ORDER BY start_ms, end_ms, who, segment_id) AS cue_no,
       array_to_string(
           [printf('%02d:%02d:%02d,%03d', ms // 3600000, ms // 60000 % 60, ms // 1000 % 60, ms % 1000)
            FOR ms IN [start_ms, end_ms]], ' --> ') AS timing,
       '[' || who || '] ' || line AS text
FROM cleaned WHERE line <> '' AND start_ms < end_ms
"""


def transcript_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one JSON transcript per side of each archived call, for downstream systems."""
    return side_transcripts(load_table(spark, data_dir, "call_segments"))

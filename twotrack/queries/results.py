"""Reports on stored results. None of them reruns transcription."""

from pyspark.sql import DataFrame, SparkSession

from twotrack.operators.results import (
    conversation,
    parse_sides,
    explode_segments,
    with_side_columns,
)
from twotrack.plans.screening import route_results
from twotrack.queries.sql_fragments import (
    conversation_seq_expr,
    sides_and_segments_ctes,
)
from twotrack.runtime import scratch_folder
from twotrack.sources.tables import load_table, overwrite_table


def rebuild_conversation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speaker, timing and text of each stored call's segments, in conversation order."""
    return conversation(load_table(spark, data_dir, "stored_results"), "path")


REBUILD_CONVERSATION_SQL = f"""
WITH {sides_and_segments_ctes("stored_results")}
SELECT path, {conversation_seq_expr("path", "segment")} AS seq, who,
       segment.start AS start_s, segment."end" AS end_s, segment.text AS text
FROM segments
"""


def channel_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's raw left and right transcripts as separate columns."""
    return with_side_columns(load_table(spark, data_dir, "stored_results")).select(
        "path", "length", "fl", "fr"
    )


CHANNEL_COLUMNS_SQL = "SELECT path, length, transcription[1] AS fl, transcription[2] AS fr FROM stored_results"


def parse_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each side's JSON with the transcript schema, preserving the raw text of corrupt records."""
    return parse_sides(load_table(spark, data_dir, "stored_results"))


PARSE_TRANSCRIPT_SQL = f"""
WITH {sides_and_segments_ctes("stored_results")}
SELECT path, who, transcript.text AS text, transcript.language AS lang,
       len(transcript.segments)::INTEGER AS n_segments,
       len(flatten([segment.tokens FOR segment IN transcript.segments])) AS n_tokens,
       CASE WHEN transcript IS NULL THEN document END AS corrupt_text
FROM sides
WHERE document IS NOT NULL
"""


def merge_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both sides' segments to the segment table, with speaker labels and all model output fields."""
    segments = explode_segments(load_table(spark, data_dir, "stored_results"), "path")
    return overwrite_table(segments, scratch_folder(spark, "segments"))


MERGE_CHANNELS_SQL = f"""
WITH {sides_and_segments_ctes("stored_results")}
SELECT path, who, pos, lang, segment.id AS seg_id, segment.seek, segment.start AS start_s, segment."end" AS end_s,
       segment.text, segment.tokens, segment.temperature, segment.avg_logprob, segment.compression_ratio,
       segment.no_speech_prob
FROM segments
"""


def validate_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sides that would be silently dropped or misordered in a conversation, and list their calls for a rerun."""
    results = load_table(spark, data_dir, "stored_results")
    routed = route_results(
        results,
        scratch_folder(spark, "screened-sides"),
        scratch_folder(spark, "rerun-list"),
    )
    return routed.select("path", "who", "status", "n_segments", "n_bad")


VALIDATE_STORED_RESULTS_SQL = f"""
WITH {sides_and_segments_ctes("stored_results")}, counted AS (
    SELECT *, len(transcript.segments)::INTEGER AS n_segments,
           len([1 FOR s IN transcript.segments
                IF NOT coalesce(s.start >= 0 AND s.start <= s."end" AND s."end" < 1000000, false)])::INTEGER AS n_bad
    FROM sides
)
SELECT path, who,
       CASE WHEN document IS NULL THEN 'missing' WHEN transcript IS NULL THEN 'malformed'
            WHEN n_segments IS NULL THEN 'no_segments' WHEN n_segments = 0 THEN 'silent'
            WHEN n_bad > 0 THEN 'bad_times' ELSE 'ok' END AS status,
       n_segments, n_bad
FROM counted
"""

"""Data quality reports on archived segments."""

from pyspark.sql import DataFrame, SparkSession

from twotrack.operators import quality
from twotrack.plans.screening import route_segments
from twotrack.queries.sql_fragments import TIMED_SEGMENTS_CTE, split_words_expr
from twotrack.runtime import scratch_folder
from twotrack.sources.tables import load_table


def flag_unreliable_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each segment by its model scores, and exclude unreliable segments from the clean table."""
    routed = route_segments(
        load_table(spark, data_dir, "call_segments"),
        scratch_folder(spark, "screened-segments"),
    )
    return routed.select("segment_id", "path", "who", "verdict")


FLAG_UNRELIABLE_SEGMENTS_SQL = r"""
SELECT DISTINCT segment_id, path, who,
       CASE WHEN NOT coalesce(regexp_matches(trans.text, '[\p{L}\p{N}]'), false) THEN 'blank'
            WHEN coalesce(isnan(trans.avg_logprob) OR isnan(trans.compression_ratio) OR isnan(trans.no_speech_prob),
                          true) THEN 'unscored'
            WHEN trans.no_speech_prob > 0.6 AND trans.avg_logprob < -1 THEN 'no_speech'
            WHEN trans.compression_ratio > 2.4 THEN 'repetitive'
            WHEN trans.avg_logprob < -1 THEN 'low_confidence'
            ELSE 'ok' END AS verdict
FROM call_segments
"""


def repetition_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repetition loops, where the model emits the same words in three or more consecutive segments."""
    return quality.find_repetition_loops(load_table(spark, data_dir, "call_segments"))


REPETITION_LOOPS_SQL = f"""
WITH {TIMED_SEGMENTS_CTE}, worded AS (
    SELECT *, array_to_string({split_words_expr("text")}, ' ') AS phrase,
           row_number() OVER (PARTITION BY path, who ORDER BY start_ms, end_ms, segment_id) AS seq
    FROM timed
), runs AS (
    SELECT *, seq - row_number() OVER (PARTITION BY path, who, phrase ORDER BY seq) AS run FROM worded
)
SELECT path, who, arg_min(segment_id, seq) AS segment_id, count(*) AS n_segments,
       min(start_ms) AS start_ms, max(end_ms) AS end_ms, phrase
FROM runs WHERE phrase <> '' GROUP BY path, who, phrase, run HAVING count(*) >= 3
"""


def channel_echo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find speech that leaked into the other channel and was transcribed for both speakers."""
    return quality.find_echoes(load_table(spark, data_dir, "call_segments"))


CHANNEL_ECHO_SQL = f"""
WITH {TIMED_SEGMENTS_CTE}, worded AS (SELECT *, {split_words_expr("text")} AS words FROM timed)
SELECT l.path, l.segment_id AS left_id, r.segment_id AS right_id, r.start_ms - l.start_ms AS lag_ms,
       CASE WHEN lag_ms > 0 THEN 'right' WHEN lag_ms < 0 THEN 'left' END AS echo_side,
       len(l.words)::INTEGER AS n_words
FROM worded AS l JOIN worded AS r ON l.path = r.path AND l.words = r.words AND abs(l.start_ms - r.start_ms) <= 500
WHERE l.who = 'left' AND r.who = 'right' AND len(l.words) >= 3
"""


def rerun_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten calls per line with the most low-confidence speech, to reprocess with a larger model."""
    return quality.lowest_confidence_calls(load_table(spark, data_dir, "call_segments"))


RERUN_CANDIDATES_SQL = f"""
WITH {TIMED_SEGMENTS_CTE}, calls AS (
    SELECT line_id, path, sum(if(avg_logprob < -1, end_ms - start_ms, 0))::BIGINT AS doubtful_ms,
           sum(end_ms - start_ms)::BIGINT AS speech_ms
    FROM timed GROUP BY line_id, path
)
SELECT line_id, (row_number() OVER (PARTITION BY line_id ORDER BY doubtful_ms DESC, path))::INTEGER AS place,
       path, doubtful_ms, speech_ms
FROM calls WHERE doubtful_ms > 0 QUALIFY place <= 10
"""

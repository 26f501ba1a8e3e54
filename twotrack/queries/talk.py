"""Reports on the timing of archived calls."""

from pyspark.sql import DataFrame, SparkSession

from twotrack.operators import talk
from twotrack.operators.transfers import stitch_transfers
from twotrack.queries.sql_fragments import TIMED_SEGMENTS_CTE
from twotrack.sources.tables import load_table


def talk_time_by_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-side talk time, overlap and silence for each call."""
    return talk.talk_time(load_table(spark, data_dir, "call_segments"))


TALK_TIME_BY_CALL_SQL = f"""
WITH {TIMED_SEGMENTS_CTE}, changes AS (
    SELECT path, who, unnest([start_ms, end_ms]) AS instant, unnest([1, -1]) AS change FROM timed
), stretches AS (
    SELECT path, instant, coalesce(lead(instant) OVER so_far - instant, 0) AS ms,
           sum(if(who = 'left', change, 0)) OVER so_far > 0 AS on_left,
           sum(if(who = 'right', change, 0)) OVER so_far > 0 AS on_right
    FROM changes WINDOW so_far AS (PARTITION BY path ORDER BY instant)
)
SELECT path, max(instant) AS duration_ms,
       sum(if(on_left, ms, 0))::BIGINT AS left_ms, sum(if(on_right, ms, 0))::BIGINT AS right_ms,
       sum(if(on_left AND on_right, ms, 0))::BIGINT AS overlap_ms,
       min(instant) + sum(if(on_left OR on_right, 0, ms))::BIGINT AS silence_ms,
       left_ms / nullif(left_ms + right_ms, 0) AS left_share
FROM stretches GROUP BY path
"""


def interruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments that start while the other side is still speaking."""
    return talk.find_interruptions(load_table(spark, data_dir, "call_segments"))


INTERRUPTIONS_SQL = f"""
WITH {TIMED_SEGMENTS_CTE}
SELECT own.path, own.segment_id, other.segment_id AS interrupted_id, own.who, own.start_ms,
       least(own.end_ms, other.end_ms) - own.start_ms AS overlap_ms,
       if(own.end_ms > other.end_ms, 'takeover', 'interjection') AS kind
FROM timed AS own JOIN timed AS other
  ON own.path = other.path AND own.who <> other.who AND own.start_ms > other.start_ms AND own.start_ms < other.end_ms
"""


def dead_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mid-call silences of at least five seconds, and the speaker who ends each one."""
    return talk.long_silences(load_table(spark, data_dir, "call_segments"))


DEAD_AIR_SQL = f"""
WITH {TIMED_SEGMENTS_CTE}, reached AS (
    SELECT *, max(end_ms) OVER (
        PARTITION BY path ORDER BY start_ms, end_ms, who, segment_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS from_ms
    FROM timed
)
SELECT path, from_ms, start_ms AS to_ms, start_ms - from_ms AS gap_ms, who AS ended_by
FROM reached WHERE start_ms - from_ms >= 5000
"""


def response_delay_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the delay between speaker turns by phone line and side."""
    return talk.response_delays(load_table(spark, data_dir, "call_segments"))


RESPONSE_DELAY_BY_LINE_SQL = f"""
WITH {TIMED_SEGMENTS_CTE}, responses AS (
    SELECT line_id, who, start_ms - lag(end_ms) OVER spoken AS delay
    FROM timed WINDOW spoken AS (PARTITION BY path ORDER BY start_ms, end_ms, who, segment_id)
    QUALIFY who <> lag(who) OVER spoken
)
SELECT line_id, who, count(*) AS n_responses, avg(delay) AS mean_ms,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_ms,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_ms
FROM responses GROUP BY line_id, who
"""


def stitch_transferred_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each transfer chain to its root recording, so that a call's recordings share one timeline."""
    return stitch_transfers(
        load_table(spark, data_dir, "call_log"),
        load_table(spark, data_dir, "call_segments"),
    )


STITCH_TRANSFERRED_CALLS_SQL = f"""
WITH RECURSIVE {TIMED_SEGMENTS_CTE}, durations AS (
    SELECT path, max(end_ms) AS duration_ms FROM timed GROUP BY path
), chains AS (
    SELECT path, path AS root_path, 0::BIGINT AS depth, 0::BIGINT AS offset_ms
    FROM call_log WHERE previous_path IS NULL OR previous_path NOT IN (SELECT path FROM call_log)
    UNION ALL
    SELECT call_log.path, root_path, depth + 1, offset_ms + coalesce(duration_ms, 0)
    FROM chains JOIN call_log ON previous_path = chains.path LEFT JOIN durations ON durations.path = chains.path
)
SELECT path, root_path, depth, offset_ms, root_path IS NULL AS looped FROM call_log LEFT JOIN chains USING (path)
"""

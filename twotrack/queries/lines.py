"""Reports aggregated by phone line."""

from pyspark.sql import DataFrame, SparkSession

from twotrack.operators import lines
from twotrack.queries.sql_fragments import TIMED_SEGMENTS_CTE
from twotrack.sources.tables import load_table


def call_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up transcribed call counts and speech time by site, line and day, with subtotals."""
    return lines.volume_rollup(
        load_table(spark, data_dir, "call_segments"),
        load_table(spark, data_dir, "phone_lines"),
    )


CALL_VOLUME_ROLLUP_SQL = f"""
WITH {TIMED_SEGMENTS_CTE}, located AS (
    SELECT *, (recorded_at AT TIME ZONE 'UTC')::DATE AS call_day FROM timed LEFT JOIN phone_lines USING (line_id)
)
SELECT CASE grouping(site, line_id, call_day) WHEN 0 THEN 'day' WHEN 1 THEN 'line' WHEN 3 THEN 'site' ELSE 'all' END
           AS grain,
       site, line_id, call_day, count(DISTINCT path) AS n_calls, count(*) AS n_segments,
       sum(end_ms - start_ms)::BIGINT AS speech_ms
FROM located GROUP BY ROLLUP (site, line_id, call_day) HAVING count(*) > 0
"""


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak call concurrency per line, for live transcription capacity planning."""
    return lines.peak_concurrency(load_table(spark, data_dir, "call_segments"))


PEAK_CONCURRENT_CALLS_SQL = f"""
WITH {TIMED_SEGMENTS_CTE}, calls AS (
    SELECT path, line_id, recorded_at, epoch_us(recorded_at) AS begins, begins + 1000 * max(end_ms) AS ends
    FROM timed WHERE line_id IS NOT NULL AND recorded_at IS NOT NULL
    GROUP BY path, line_id, recorded_at HAVING max(end_ms) > 0
), loads AS (
    SELECT own.line_id, own.recorded_at, count(*) AS running
    FROM calls AS own JOIN calls AS other
      ON own.line_id = other.line_id AND other.begins <= own.begins AND own.begins < other.ends
    GROUP BY own.line_id, own.path, own.recorded_at
)
SELECT line_id, count(*) AS n_calls, max(running) AS peak_calls,
       first(recorded_at ORDER BY running DESC, recorded_at) AS peak_at
FROM loads GROUP BY line_id
"""


def language_mix_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of detected languages on each line with the line's expected language."""
    return lines.language_mix(
        load_table(spark, data_dir, "call_segments"),
        load_table(spark, data_dir, "phone_lines"),
    )


LANGUAGE_MIX_BY_LINE_SQL = """
WITH counts AS (SELECT line_id, lang, count(DISTINCT (path, who)) AS n_sides FROM call_segments GROUP BY line_id, lang)
SELECT line_id, counts.lang, n_sides, n_sides / sum(n_sides) OVER (PARTITION BY line_id) AS share,
       counts.lang = phone_lines.lang AS expected
FROM counts LEFT JOIN phone_lines USING (line_id)
"""


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to five calls per line for manual transcription, with sampling weights for unbiased estimates."""
    return lines.stratified_sample_calls(load_table(spark, data_dir, "call_segments"))


REVIEW_SAMPLE_SQL = """
SELECT line_id, (row_number() OVER (PARTITION BY line_id ORDER BY sha256('review:' || path)))::INTEGER AS place, path,
       count(*) OVER (PARTITION BY line_id) AS n_calls, n_calls / least(n_calls, 5) AS weight
FROM (SELECT DISTINCT line_id, path FROM call_segments)
QUALIFY place <= 5
"""

"""Reports that search archived segments for watchlist phrases."""

from pyspark.sql import DataFrame, SparkSession

from twotrack.operators.phrases import rank_calls_by_bm25, find_phrase_occurrences
from twotrack.queries.sql_fragments import TIMED_SEGMENTS_CTE, split_words_expr
from twotrack.sources.tables import load_table


def spot_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speaker and timing of each watchlist phrase match, including matches that span segments."""
    segments, phrases = (
        load_table(spark, data_dir, name) for name in ("call_segments", "watch_phrases")
    )
    return find_phrase_occurrences(segments, phrases)


SPOT_PHRASES_SQL = f"""
WITH {TIMED_SEGMENTS_CTE}, wanted AS (
    SELECT phrase_id, {split_words_expr("phrase")} AS words FROM watch_phrases
), spoken AS (
    SELECT path, who, segment_id, start_ms, end_ms, unnest(words) AS word, generate_subscripts(words, 1) AS nth
    FROM (SELECT *, {split_words_expr("text")} AS words FROM timed)
), chained AS (
    SELECT *, row_number() OVER onwards AS word_pos, list(word) OVER onwards AS coming,
           list(end_ms) OVER onwards AS coming_ends
    FROM spoken
    WINDOW onwards AS (
        PARTITION BY path, who ORDER BY start_ms, end_ms, segment_id, nth
        ROWS BETWEEN CURRENT ROW AND (SELECT coalesce(max(len(words)), 0) FROM wanted) FOLLOWING)
)
SELECT phrase_id, path, who, word_pos, start_ms, coming_ends[len(words)] AS end_ms
FROM chained JOIN wanted ON word = words[1] AND coming[1:len(words)] = words
"""


def search_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten calls for each watchlist phrase, ranked by BM25 score."""
    return rank_calls_by_bm25(
        load_table(spark, data_dir, "call_segments"),
        load_table(spark, data_dir, "watch_phrases"),
    )


SEARCH_CALLS_SQL = f"""
WITH spoken AS (
    SELECT path, unnest({split_words_expr("text")}) AS word
    FROM (SELECT DISTINCT segment_id, path, trans.text AS text FROM call_segments)
), calls AS (
    SELECT path, count(*) AS n_words, count(*) OVER () AS n_calls, avg(count(*)) OVER () AS mean_words
    FROM spoken GROUP BY path
), counts AS (
    SELECT path, word, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df FROM spoken GROUP BY path, word
), terms AS (
    SELECT DISTINCT phrase_id, unnest({split_words_expr("phrase")}) AS word FROM watch_phrases
), scores AS (
    SELECT phrase_id, path, sum(ln(1 + (n_calls - df + 0.5) / (df + 0.5))
                                * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * n_words / mean_words))) AS score
    FROM terms JOIN counts USING (word) JOIN calls USING (path) GROUP BY phrase_id, path
)
SELECT phrase_id, (row_number() OVER (PARTITION BY phrase_id ORDER BY round(score, 6) DESC, path))::INTEGER AS place,
       path, score
FROM scores QUALIFY place <= 10
"""

"""DuckDB SQL fragments shared across reports."""

TIMED_SEGMENTS_CTE = """timed AS (
    SELECT DISTINCT segment_id, path, line_id, recorded_at, who, trans.text AS text, trans.avg_logprob AS avg_logprob,
           round(trans.start * 1000)::BIGINT AS start_ms, round(trans."end" * 1000)::BIGINT AS end_ms
    FROM call_segments
    WHERE trans.start >= 0 AND trans.start <= trans."end" AND trans."end" < 1000000
)"""

LATEST_RERUNS_CTE = """winners AS (
    SELECT * FROM rerun_results
    QUALIFY row_number() OVER (
        PARTITION BY path ORDER BY modification_time DESC, transcribed_at DESC, result_id DESC) = 1
)"""

SINGLE_LINE_EXPR = r"trim(regexp_replace(text, '[ \t\r\n]+', ' ', 'g'), ' ')"

_TRANSCRIPT_SCHEMA = """{
    "text": "VARCHAR", "language": "VARCHAR",
    "segments": [{
        "id": "INTEGER", "seek": "INTEGER", "start": "DOUBLE", "end": "DOUBLE", "text": "VARCHAR",
        "tokens": ["INTEGER"], "temperature": "DOUBLE", "avg_logprob": "DOUBLE",
        "compression_ratio": "DOUBLE", "no_speech_prob": "DOUBLE"
    }]
}"""


def split_words_expr(text_expr: str) -> str:
    """Build a SQL expression that tokenizes ``text_expr`` into a list of lowercase words."""
    return rf"regexp_extract_all(lower(coalesce({text_expr}, '')), '[\p{{L}}\p{{M}}\p{{N}}]+')"


def parse_transcript_expr(json_expr: str) -> str:
    """Build a SQL expression that parses ``json_expr`` as a transcript, or yields null if it is not a JSON object."""
    return f"""CASE WHEN json_valid({json_expr}) THEN
        CASE WHEN json_type({json_expr}) = 'OBJECT' THEN from_json({json_expr}, '{_TRANSCRIPT_SCHEMA}') END
    END"""


def sides_and_segments_ctes(results_table: str) -> str:
    """Build the CTEs ``sides`` (two rows per row of ``results_table``) and ``segments`` (one row per segment)."""
    return f"""sides AS (
        SELECT *, {parse_transcript_expr("document")} AS transcript
        FROM (
            SELECT *, unnest(['left', 'right']) AS who, unnest([transcription[1], transcription[2]]) AS document
            FROM {results_table}
        )
    ), segments AS (
        SELECT * EXCLUDE (transcription, document, transcript), transcript.language AS lang,
               (generate_subscripts(transcript.segments, 1) - 1)::INTEGER AS pos,
               unnest(transcript.segments) AS segment
        FROM sides
    )"""


def conversation_seq_expr(partition_key: str, segment: str) -> str:
    """Build a window expression that numbers ``segment`` structs in conversation order per ``partition_key``."""
    return f"""row_number() OVER (
        PARTITION BY {partition_key}
        ORDER BY {segment}."end" NULLS FIRST, {segment}.start NULLS FIRST, who, {segment}.text NULLS FIRST)"""

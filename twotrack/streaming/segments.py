"""Streaming jobs over archived segments. Each micro-batch writes only the groups it updated."""

from typing import Unpack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twotrack.functions.times import MICROS_PER_HOUR, period_start
from twotrack.functions.transcripts import MIN_LOGPROB, is_finite
from twotrack.operators.archive import length_ms, timed_rows
from twotrack.operators.phrases import match_segment_phrases
from twotrack.sources.keyed_table import KeyedTable
from twotrack.streaming.streams import StreamOptions, upsert_stream

HOUR_KEYS = ("line_id", "hour_start")
ALERT_KEYS = ("path", "phrase_id")


def track_line_quality(
    segments: DataFrame,
    hourly_table: KeyedTable,
    checkpoint: str,
    **options: Unpack[StreamOptions]
) -> StreamingQuery:
    """Upsert volume and confidence metrics per phone line and UTC hour into ``hourly_table``, keyed by ``HOUR_KEYS``."""
    timed_segments = timed_rows(
        segments.filter(F.col("recorded_at").isNotNull()),
        "line_id",
        "recorded_at",
        "trans.avg_logprob",
    )
    spoken_at = F.timestamp_micros(
        F.unix_micros("recorded_at") + 1000 * F.col("start_ms")
    )
    logprob = F.col("avg_logprob")
    hourly_stats = (
        timed_segments.dropDuplicates(["segment_id"])
        .withColumn("hour_start", period_start(spoken_at, MICROS_PER_HOUR))
        .groupBy(*HOUR_KEYS)
        .agg(
            F.count("*").alias("n_segments"),
            F.sum(length_ms()).alias("speech_ms"),
            F.count_if(logprob < MIN_LOGPROB).alias("n_doubtful"),
            F.avg(F.when(is_finite(logprob), logprob)).alias("mean_logprob"),
        )
    )
    return upsert_stream(hourly_stats, hourly_table, checkpoint, **options)


def track_phrase_alerts(
    segments: DataFrame,
    watch_phrases: DataFrame,
    alerts_table: KeyedTable,
    checkpoint: str,
    **options: Unpack[StreamOptions]
) -> StreamingQuery:
    """Upsert the matching segment count and the first match's speaker and time for each call and watched phrase.

    ``alerts_table`` is keyed by ``ALERT_KEYS``. Deduplication runs after matching, so only matches are kept in state.
    """
    matches = match_segment_phrases(
        timed_rows(segments, "path", "who", "trans.text"), watch_phrases
    ).drop("text")
    first_match = F.min(F.struct("start_ms", "segment_id", "who"))
    phrase_stats = (
        matches.dropDuplicates(["segment_id", "phrase_id"])
        .groupBy(*ALERT_KEYS)
        .agg(
            F.count("*").alias("n_segments"),
            first_match["start_ms"].alias("first_ms"),
            first_match["who"].alias("who"),
        )
    )
    return upsert_stream(phrase_stats, alerts_table, checkpoint, **options)

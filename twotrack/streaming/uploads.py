"""Streaming jobs over storage listings, in which the same file appears repeatedly."""

from typing import Unpack

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twotrack.functions.paths import parent_folder
from twotrack.functions.times import MICROS_PER_SECOND, period_start
from twotrack.operators.listings import wav_files
from twotrack.sources.keyed_table import KeyedTable
from twotrack.streaming.streams import StreamOptions, upsert_stream

UPLOAD_KEYS = ("path", "modification_time")
PERIOD_KEYS = ("folder", "period_start")

_SESSION_GAP_MICROS = 30 * 60 * MICROS_PER_SECOND


def track_uploads(
    listing: DataFrame,
    periods_table: KeyedTable,
    checkpoint: str,
    **options: Unpack[StreamOptions]
) -> StreamingQuery:
    """Upsert upload counts per folder and 30-minute period into ``periods_table``, keyed by ``PERIOD_KEYS``.

    The table feeds ``sessionize_uploads``. The period length equals the session gap, so a period never spans two
    sessions. A late upload updates only its own period, even if it merges two sessions, and a high-volume folder
    is distributed across its periods.
    """
    period_stats = (
        wav_files(listing)
        .select(*UPLOAD_KEYS)
        .dropDuplicates()
        .groupBy(
            parent_folder("path").alias("folder"),
            period_start("modification_time", _SESSION_GAP_MICROS).alias(
                "period_start"
            ),
        )
        .agg(
            F.min("modification_time").alias("first_at"),
            F.max("modification_time").alias("last_at"),
            F.count("*").alias("n_uploads"),
        )
    )
    return upsert_stream(period_stats, periods_table, checkpoint, **options)


def sessionize_uploads(periods: DataFrame) -> DataFrame:
    """Group each folder's uploads into sessions, starting a new session after a gap of 30 minutes or more.

    Each window partition has at most one row per 30-minute period, regardless of the folder's file count.
    """
    folder_window = Window.partitionBy("folder").orderBy("period_start")
    gap_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(folder_window)
    )
    flagged = periods.withColumn("after_gap", gap_micros >= _SESSION_GAP_MICROS)
    sessions = flagged.withColumn(
        "session", F.count_if("after_gap").over(folder_window)
    ).groupBy("folder", "session")
    return sessions.agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_uploads").alias("n_uploads"),
    ).drop("session")


def track_transcription_lag(
    listing: DataFrame,
    results: DataFrame,
    status: KeyedTable,
    checkpoint: str,
    **options: Unpack[StreamOptions]
) -> StreamingQuery:
    """Upsert each listed file's first listing and transcription times into ``status``, keyed by ``UPLOAD_KEYS``.

    The two streams are unioned and aggregated to one state row per file. A stream-stream join would have to retain
    every row from both sides, since either can arrive first and there is no watermark.
    """
    listing_events = wav_files(listing).select(*UPLOAD_KEYS, "listed_at")
    events = listing_events.unionByName(
        results.select(*UPLOAD_KEYS, "transcribed_at"), allowMissingColumns=True
    )
    files = events.groupBy(*UPLOAD_KEYS).agg(
        F.min("listed_at").alias("first_listed_at"),
        F.min("transcribed_at").alias("first_result_at"),
    )
    lag_s = (
        F.unix_micros("first_result_at") - F.unix_micros("modification_time")
    ) / MICROS_PER_SECOND
    listed_files = files.filter(F.col("first_listed_at").isNotNull()).withColumn(
        "lag_s", lag_s
    )
    return upsert_stream(listed_files, status, checkpoint, **options)

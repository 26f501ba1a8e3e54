"""Validate, decode, split, trim and profile a table of recordings with ``path`` and ``content`` columns.

None of these operators shuffles audio: each recording is processed by the task that reads it.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twotrack.audio import wav
from twotrack.audio.signal import SPEECH_LEVEL
from twotrack.functions.arrow import map_rows
from twotrack.functions.audio import (
    AUDIO_SUMMARY,
    WAVEFORM_SUMMARY,
    audio_header,
    channel_sample_stats,
    decode_waveform,
    summarise_audio,
    summarise_waveform,
    decode_channel_waveforms,
)
from twotrack.schemas import SIDES, WAVEFORM


def with_validation(recordings: DataFrame) -> DataFrame:
    """Add audio format columns and a ``status``, which is 'ok' only for a stereo recording with at least one frame.

    The other statuses are 'empty', 'not_wav', 'truncated', 'unsupported', 'no_frames' and 'mono'.
    """
    header = F.col("header")
    format_status = (
        F.when(header["frames"] == 0, "no_frames")
        .when(header["channels"] == 1, "mono")
        .otherwise("ok")
    )
    columns = {
        "status": F.coalesce(header["fault"], format_status),
        **{
            name: header[name] for name in ("sample_rate", "channels", "bits", "frames")
        },
        "duration_s": header["frames"] / header["sample_rate"],
    }
    return (
        recordings.withColumn("header", audio_header("content"))
        .withColumns(columns)
        .drop("header")
    )


def mix_waveforms(recordings: DataFrame, sample_rate: int | None = None) -> DataFrame:
    """Return each recording's ``path`` and mono ``waveform``, resampled to ``sample_rate`` if given."""
    return recordings.select(
        "path", decode_waveform("content", "mix", sample_rate).alias("waveform")
    )


def side_waveforms(
    recordings: DataFrame, sample_rate: int | None = None, summarised: bool = False
) -> DataFrame:
    """Return ``path``, ``who`` and ``waveform`` for the left and right channels, decoding each recording once.

    If ``summarised``, each waveform is reduced to its ``waveform_summary`` in the worker.
    """

    def decode_sides(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            for who, waveform in zip(
                SIDES,
                decode_channel_waveforms(
                    row["content"], SIDES, sample_rate, strict=False
                ),
            ):
                yield {
                    "path": row["path"],
                    "who": who,
                    "waveform": (
                        summarise_waveform(waveform) if summarised else waveform
                    ),
                }

    schema = f"path string, who string, waveform {WAVEFORM_SUMMARY if summarised else WAVEFORM}"
    return map_rows(recordings.select("path", "content"), decode_sides, schema)


def split_channels(recordings: DataFrame) -> DataFrame:
    """Split each readable recording into one mono WAV ``content`` per channel; ``who`` is 'left', 'right' or 'mono'."""

    def split(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            if (audio := wav.read_or_none(row["content"])) is not None:
                for who in audio.channel_names:
                    yield {
                        "path": row["path"],
                        "who": who,
                        "content": audio.only(who).to_bytes(),
                    }

    return map_rows(
        recordings.select("path", "content"),
        split,
        "path string, who string, content binary",
    )


def trimmed_copies(
    recordings: DataFrame, offsets_ms: Sequence[int], summarised: bool = False
) -> DataFrame:
    """Return a WAV ``content`` for each readable recording and offset, with ``offset_ms`` trimmed from the start.

    Each recording is decoded once. If ``summarised``, each copy is reduced to its ``audio_summary`` in the worker.
    """
    if any(offset < 0 for offset in offsets_ms):
        raise ValueError(f"Offsets can't be negative: {list(offsets_ms)}.")
    convert, content_type = (
        (summarise_audio, AUDIO_SUMMARY)
        if summarised
        else (wav.Audio.to_bytes, "binary")
    )

    def trim(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            if (audio := wav.read_or_none(row["content"])) is not None:
                for offset in offsets_ms:
                    yield {
                        "path": row["path"],
                        "offset_ms": offset,
                        "content": convert(audio.trimmed(offset)),
                    }

    return map_rows(
        recordings.select("path", "content"),
        trim,
        f"path string, offset_ms int, content {content_type}",
    )


def signal_statistics(recordings: DataFrame) -> DataFrame:
    """Compute RMS, DC offset, peaks and zero crossings for each readable recording, per ``channel`` and 'overall'."""
    with_stats = recordings.select(
        "path", channel_sample_stats("content").alias("sums")
    )
    channels = F.col("sums.channels")
    with_overall = F.array_append(channels, _aggregate_channel_stats(channels))
    channel_stats = with_stats.select(
        "path", "sums.sample_rate", "sums.frames", F.inline(with_overall)
    )
    peak = F.greatest(-F.col("low"), F.col("high")) / wav.FULL_SCALE
    rms = F.sqrt(F.try_divide("squares", "n_samples")) / wav.FULL_SCALE
    return channel_stats.select(
        "path",
        "channel",
        "sample_rate",
        "n_samples",
        (F.col("frames") / F.col("sample_rate")).alias("duration_s"),
        (F.col("low") / wav.FULL_SCALE).alias("min_value"),
        (F.col("high") / wav.FULL_SCALE).alias("max_value"),
        (F.try_divide("total", "n_samples") / wav.FULL_SCALE).alias("dc_offset"),
        peak.alias("peak"),
        rms.alias("rms"),
        (20 * F.log10(peak)).alias("peak_db"),
        (20 * F.log10(rms)).alias("rms_db"),
        F.try_divide(peak, rms).alias("crest_factor"),
        "zero_crossings",
    )


def _aggregate_channel_stats(channels: Column) -> Column:
    def sum_field(field: str) -> Column:
        return F.aggregate(
            channels[field], F.lit(0).cast("long"), lambda acc, value: acc + value
        ).alias(field)

    return F.struct(
        F.lit("overall").alias("channel"),
        sum_field("n_samples"),
        F.array_min(channels["low"]).alias("low"),
        F.array_max(channels["high"]).alias("high"),
        sum_field("total"),
        sum_field("squares"),
        sum_field("zero_crossings"),
    )


def faults_by_line(recordings: DataFrame) -> DataFrame:
    """Count stereo recordings per phone line with clipping, one or both channels silent, or identical channels."""
    stats = F.col("sums")
    channels = F.when(
        (F.size(stats["channels"]) == 2) & (stats["frames"] > 0), stats["channels"]
    )
    threshold = int(SPEECH_LEVEL * wav.FULL_SCALE)
    n_active_sides = F.array_size(
        F.filter(
            channels, lambda side: F.greatest(-side["low"], side["high"]) > threshold
        )
    )
    is_clipped = F.exists(
        channels,
        lambda side: (side["low"] == -wav.FULL_SCALE)
        | (side["high"] == wav.FULL_SCALE - 1),
    )
    with_stats = recordings.select(
        "line_id", channel_sample_stats("content").alias("sums")
    )
    return with_stats.groupBy("line_id").agg(
        F.count("*").alias("n_files"),
        F.count(channels).alias("n_stereo"),
        F.count_if(is_clipped).alias("n_clipped"),
        F.count_if(n_active_sides == 1).alias("n_one_sided"),
        F.count_if(n_active_sides == 0).alias("n_silent"),
        F.count_if(stats["channels_equal"] & (n_active_sides == 2)).alias("n_doubled"),
    )

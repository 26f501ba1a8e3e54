"""Reports on the audio in recordings and live buffers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twotrack.audio.signal import MODEL_RATE
from twotrack.functions.audio import audio_summary, waveform_summary
from twotrack.operators import recordings
from twotrack.operators.buffers import buffer_waveforms
from twotrack.operators.levels import speech_thresholds
from twotrack.plans.audio_files import export_recordings
from twotrack.plans.live_calls import assemble_calls
from twotrack.plans.screening import route_recordings
from twotrack.runtime import scratch_folder
from twotrack.sources.tables import load_recordings, load_table

TRIM_OFFSETS_MS = (125, 1500, 10_000)

_DECODED_COLUMNS = (
    "status",
    "sample_rate",
    "frames",
    "min_value",
    "max_value",
    "digest",
)


def validate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate recordings before the costly transcription step, and quarantine any that are not valid stereo calls."""
    routed_df = route_recordings(
        load_recordings(spark, data_dir), scratch_folder(spark, "screened-recordings")
    )
    return routed_df.select(
        "path", "status", "sample_rate", "channels", "bits", "frames", "duration_s"
    )


def write_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the recordings as individual files, copy the directory tree to shared storage, and list the copies."""
    export_dir = scratch_folder(spark, "export")
    shared_dir = scratch_folder(spark, "shared")
    return export_recordings(load_recordings(spark, data_dir), export_dir, shared_dir)


WRITE_AUDIO_SQL = """
SELECT regexp_replace(path, '^dbfs:/', '') AS relative_path, octet_length(content) AS length, sha256(content) AS sha256
FROM recordings WHERE content IS NOT NULL
"""


def decode_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every recording to a mono waveform at its native sample rate, and summarise the result."""
    return _summarise_waveforms(
        recordings.mix_waveforms(load_recordings(spark, data_dir))
    ).select("path", *_DECODED_COLUMNS)


def decode_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the left and right channels of every recording as separate waveforms, and summarise them."""
    sides = recordings.side_waveforms(load_recordings(spark, data_dir), summarised=True)
    return sides.select(
        "path", "who", *(f"waveform.{name}" for name in _DECODED_COLUMNS)
    )


def resample_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every readable recording to the model's input format, 16 kHz mono, and summarise the result."""
    resampled_df = _summarise_waveforms(
        recordings.mix_waveforms(load_recordings(spark, data_dir), MODEL_RATE)
    )
    readable_df = resampled_df.filter(F.col("status") == "ok")
    return readable_df.select(
        "path", "source_rate", "frames", "active_slots", "rms", "digest"
    )


def decode_raw_pcm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each live buffer's raw PCM to a waveform, and summarise the result."""
    return _summarise_waveforms(
        buffer_waveforms(load_table(spark, data_dir, "pcm_buffers"))
    ).select(
        "buffer_id",
        "status",
        "sample_rate",
        F.col("frames").alias("n_samples"),
        (F.col("frames") / F.col("sample_rate")).alias("duration_s"),
        "first_value",
        "min_value",
        "max_value",
        "rms",
    )


def split_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every readable recording into one mono WAV file per channel, and return each file's metadata."""
    channels = recordings.split_channels(load_recordings(spark, data_dir))
    return channels.withColumn("audio", audio_summary("content")).select(
        "path", "who", "audio.sample_rate", "audio.frames", "audio.digest"
    )


def trim_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate near-duplicates of every readable recording by trimming different lengths from its start."""
    copies = recordings.trimmed_copies(
        load_recordings(spark, data_dir), TRIM_OFFSETS_MS, summarised=True
    )
    return copies.select("path", "offset_ms", "content.*")


def audio_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signal statistics for every readable recording, per channel and overall."""
    return recordings.signal_statistics(load_recordings(spark, data_dir))


def audio_faults_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lines whose recorders produce clipped, dead or duplicated channels, which corrupt speaker labels."""
    return recordings.faults_by_line(load_recordings(spark, data_dir))


def calibrate_speech_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each line's level threshold for separating speech from background noise."""
    return speech_thresholds(load_recordings(spark, data_dir))


def assemble_live_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each live call's buffers as one stereo recording that the transcription jobs accept."""
    return assemble_calls(
        load_table(spark, data_dir, "pcm_buffers"), scratch_folder(spark, "live-calls")
    )


def _summarise_waveforms(waveforms: DataFrame) -> DataFrame:
    summaries = waveforms.withColumn("waveform", waveform_summary("waveform"))
    return summaries.select("*", "waveform.*")

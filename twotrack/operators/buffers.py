"""Decode raw PCM buffers from live calls and align their transcripts to the call timeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twotrack.audio.signal import MODEL_RATE
from twotrack.functions.audio import decode_pcm
from twotrack.functions.speech import transcribe_samples
from twotrack.functions.times import seconds_to_millis
from twotrack.models import SpeechModel


def buffer_rate() -> Column:
    """Return the buffer's sample rate, defaulting to the model's rate when null."""
    return F.coalesce("sample_rate", F.lit(MODEL_RATE))


def valid_buffers(buffers: DataFrame) -> DataFrame:
    """Filter to buffers with complete 16-bit samples and a positive sample rate."""
    return buffers.filter(
        (buffer_rate() > 0) & (F.octet_length("pcm").bitwiseAND(1) == 0)
    )


def buffer_waveforms(buffers: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate and decode buffers, returning ``buffer_id``, ``columns`` and ``waveform``."""
    selected = buffers.select("buffer_id", *columns, "sample_rate", "pcm")
    # In streaming, only the IDs are kept in state; in batch, hashing whole rows avoids sorting the audio.
    deduplicated = (
        selected.dropDuplicates(["buffer_id"])
        if selected.isStreaming
        else selected.distinct()
    )
    return deduplicated.select(
        "buffer_id", *columns, decode_pcm("pcm", buffer_rate()).alias("waveform")
    )


def buffer_transcripts(
    buffers: DataFrame, model: SpeechModel | str, *columns: str
) -> DataFrame:
    """Transcribe each valid buffer independently, returning ``buffer_id``, ``columns`` and ``transcript``."""
    waveforms = buffer_waveforms(valid_buffers(buffers), *columns)
    return waveforms.select(
        "buffer_id", *columns, transcribe_samples("waveform", model).alias("transcript")
    )


def captions(buffers: DataFrame, model: SpeechModel | str) -> DataFrame:
    """Return one row per buffer segment, with times relative to the start of the call. Supports streaming."""
    transcripts = buffer_transcripts(buffers, model, "call_id", "who", "offset_ms")
    return transcripts.select(
        "*", F.posexplode("transcript.segments").alias("seg_id", "segment")
    ).select(
        "buffer_id",
        "seg_id",
        "call_id",
        "who",
        (F.col("offset_ms") + seconds_to_millis(F.col("segment.start"))).alias(
            "start_ms"
        ),
        (F.col("offset_ms") + seconds_to_millis(F.col("segment.end"))).alias("end_ms"),
        "segment.text",
    )

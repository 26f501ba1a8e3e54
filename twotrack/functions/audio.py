"""Audio column functions. An ``audio`` argument is a binary column of file contents or a string column of paths.

Functions that compute metrics are marked nondeterministic. Otherwise Spark would inline them into any filter
on their result and read every recording twice.
"""

import hashlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from twotrack.audio import codecs, signal, wav
from twotrack.functions.arrow import audio_udf, batch_udf
from twotrack.schemas import WAVEFORM

AUDIO_SUMMARY = (
    "struct<channels: int, sample_rate: int, frames: bigint, digest: string>"
)
WAVEFORM_SUMMARY = (
    "struct<status: string, source_rate: int, sample_rate: int, frames: bigint, active_slots: bigint, "
    "first_value: double, min_value: double, max_value: double, rms: double, digest: string>"
)


def audio_header(audio: Column | str) -> Column:
    """Read the WAV header without decoding the samples. ``fault`` is the reason a file is unreadable, or null."""

    def read_header(source: wav.Source) -> dict:
        try:
            container = wav.require_pcm(wav.parse(wav.load(source)))
        except wav.MissingAudio:
            return {"fault": "empty"}
        except wav.BadContainer as error:
            return {"fault": str(error)}
        return {
            "sample_rate": container.sample_rate,
            "channels": container.channels,
            "bits": container.bits,
            "frames": container.frames,
        }

    return_type = "struct<fault: string, sample_rate: int, channels: int, bits: int, frames: bigint>"
    return batch_udf(read_header, return_type).asNondeterministic()(audio)


def decode_waveform(
    audio: Column | str,
    channel: Column | str = "mix",
    sample_rate: int | None = None,
    strict: bool = False,
) -> Column:
    """Decode the 'mix', 'left' or 'right' channel to a waveform, resampling to ``sample_rate`` if given.

    If the channel is unavailable, the status is 'missing', 'unreadable' or 'mono'. With ``strict``, the job fails.
    """
    if sample_rate is not None and sample_rate <= 0:
        raise ValueError("The sample rate must be positive.")

    def decode(source: wav.Source, channel_name: str) -> dict:
        return decode_channel_waveforms(source, [channel_name], sample_rate, strict)[0]

    return audio_udf(decode, WAVEFORM)(audio, F.lit(channel))


def decode_channel_waveforms(
    source: wav.Source, channels: Sequence[str], sample_rate: int | None, strict: bool
) -> list[dict]:
    """Decode a file once and return the ``decode_waveform`` struct for each requested channel."""
    try:
        decoded = wav.read(source)
        channel_samples = [decoded.channel(name) for name in channels]
    except wav.AudioError as error:
        if strict:
            raise
        return [{"status": error.status, "error": str(error)}] * len(channels)
    return [
        _build_waveform(
            samples, decoded.sample_rate, sample_rate or decoded.sample_rate
        )
        for samples in channel_samples
    ]


def decode_pcm(
    pcm: Column | str, sample_rate: Column | int = signal.MODEL_RATE
) -> Column:
    """Decode headerless mono 16-bit little-endian PCM to a waveform with status 'ok', 'missing' or 'invalid'."""

    def decode(raw_bytes: memoryview | None, rate: int | None) -> dict:
        if raw_bytes is None:
            return {"status": "missing", "error": "there is no content"}
        if len(raw_bytes) % 2 or rate is None or rate <= 0:
            return {
                "status": "invalid",
                "error": f"{len(raw_bytes)} bytes at {rate} Hz are no 16-bit audio",
            }
        return _build_waveform(np.frombuffer(raw_bytes, "<i2"), rate, rate)

    return audio_udf(decode, WAVEFORM)(pcm, F.lit(sample_rate))


def _build_waveform(samples: np.ndarray, source_rate: int, sample_rate: int) -> dict:
    waveform = wav.to_waveform(signal.resample(samples, source_rate, sample_rate))
    return {
        "status": "ok",
        "source_rate": source_rate,
        "sample_rate": sample_rate,
        "samples": waveform,
    }


def waveform_summary(waveform: Column | str) -> Column:
    """Compute a waveform's length, min, max, RMS, active slot count and the SHA-256 of its 16-bit samples."""
    return audio_udf(summarise_waveform, WAVEFORM_SUMMARY).asNondeterministic()(
        waveform
    )


def summarise_waveform(decoded: dict | None) -> dict | None:
    """Compute the ``waveform_summary`` struct for one waveform."""
    if decoded is None or decoded.get("samples") is None:
        return decoded
    values = decoded.pop("samples")
    slot_rms = signal.block_rms(values, signal.slot_size(decoded["sample_rate"]))
    summary = decoded | {
        "frames": len(values),
        "active_slots": np.count_nonzero(slot_rms > signal.SPEECH_LEVEL),
        "digest": _hash_samples(wav.to_samples(values)),
    }
    if len(values):
        summary["first_value"] = float(values[0])
        summary["min_value"], summary["max_value"] = float(values.min()), float(
            values.max()
        )
        summary["rms"] = signal.block_rms(values, len(values))[0]
    return summary


def audio_summary(audio: Column | str) -> Column:
    """Return a file's channel count, sample rate, frame count and the SHA-256 of its interleaved 16-bit samples.

    Files that decode to the same samples have the same digest.
    """

    def summarise(source: wav.Source) -> dict | None:
        return (
            None
            if (decoded := wav.read_or_none(source)) is None
            else summarise_audio(decoded)
        )

    return audio_udf(summarise, AUDIO_SUMMARY).asNondeterministic()(audio)


def summarise_audio(audio: wav.Audio) -> dict:
    """Compute the ``audio_summary`` struct for decoded audio."""
    frames, channels = audio.samples.shape
    return {
        "channels": channels,
        "sample_rate": audio.sample_rate,
        "frames": frames,
        "digest": _hash_samples(audio.samples),
    }


def channel_digests(audio: Column | str) -> Column:
    """Compute the SHA-256 of each channel's 16-bit samples. The file must be readable."""

    def hash_channels(source: wav.Source) -> list[str]:
        return list(map(_hash_samples, wav.read(source).samples.T))

    return batch_udf(hash_channels, "array<string>").asNondeterministic()(audio)


def _hash_samples(samples: np.ndarray) -> str:
    return hashlib.sha256(np.ascontiguousarray(samples, "<i2").ravel()).hexdigest()


def trim_start(audio: Column | str, offset_ms: Column | int) -> Column:
    """Trim the first ``offset_ms`` from all channels and return a 16-bit WAV file, or null for unreadable audio."""

    def trim(source: wav.Source, offset: int | None) -> bytes | None:
        if offset is None or (decoded := wav.read_or_none(source)) is None:
            return None
        return decoded.trimmed(offset).to_bytes()

    return audio_udf(trim, "binary")(audio, F.lit(offset_ms))


def transcode(audio: Column | str) -> Column:
    """Transcode any format to the 16-bit PCM WAV ``content`` the other functions read. Sets ``error`` on failure."""

    def to_pcm(source: wav.Source) -> dict:
        try:
            codec, decoded = codecs.decode_any(source)
        except wav.AudioError as error:
            return {"status": error.status, "error": str(error)}
        return {"status": "ok", "codec": codec, "content": decoded.to_bytes()}

    return_type = (
        "struct<status: string, error: string, codec: string, content: binary>"
    )
    return audio_udf(to_pcm, return_type).asNondeterministic()(audio)


def channel_sample_stats(audio: Column | str) -> Column:
    """Compute counts, sums, min and max of each channel's 16-bit samples as mergeable partial aggregates."""

    def compute_channel_stats(source: wav.Source) -> dict | None:
        if (decoded := wav.read_or_none(source)) is None:
            return None
        return {
            "sample_rate": decoded.sample_rate,
            "frames": len(decoded.samples),
            "channels_equal": np.array_equal(
                decoded.samples[:, 0], decoded.samples[:, -1]
            ),
            "channels": [
                {"channel": name, **_compute_sample_stats(decoded.channel(name))}
                for name in decoded.channel_names
            ],
        }

    return_type = (
        "struct<sample_rate: int, frames: bigint, channels_equal: boolean, channels: array<struct<channel: string, "
        "n_samples: bigint, low: int, high: int, total: bigint, squares: bigint, zero_crossings: bigint>>>"
    )
    return batch_udf(compute_channel_stats, return_type).asNondeterministic()(audio)


def _compute_sample_stats(samples: np.ndarray) -> dict:
    if not len(samples):
        return {"n_samples": 0, "total": 0, "squares": 0, "zero_crossings": 0}
    samples = np.ascontiguousarray(samples)
    return {
        "n_samples": len(samples),
        "low": int(samples.min()),
        "high": int(samples.max()),
        "total": samples.sum(dtype=np.int64),
        "squares": np.einsum("i,i", samples, samples, dtype=np.int64),
        "zero_crossings": np.count_nonzero(np.diff(samples < 0)),
    }

"""Speech recognition as column and SQL functions.

Recognition is by far the most expensive step in a plan, so these UDFs are marked nondeterministic to stop Spark
from duplicating them under a filter or a generator. Filter recordings before applying them, and materialize
the results before reusing them.
"""

import json
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

import numpy as np
from pyspark.sql import Column, SparkSession

from twotrack.audio import codecs, signal, wav
from twotrack.functions.arrow import audio_udf, batch_udf
from twotrack.models import SpeechModel, StoredModel, as_model, recogniser
from twotrack.schemas import SIDES, TRANSCRIPT

_CHANNELS = ("mix", *SIDES)
_RESULT_SCHEMA = (
    "struct<status: string, error: string, started_at: timestamp, codec: string, duration_s: double, "
    f"transcription: array<{TRANSCRIPT}>>"
)


def recognise(model: SpeechModel, samples: np.ndarray, sample_rate: int) -> dict:
    """Resample one channel of 16-bit samples to the model's sample rate and transcribe it."""
    loaded_model = recogniser(model)
    return loaded_model.transcribe(
        wav.to_waveform(signal.resample(samples, sample_rate, loaded_model.sample_rate))
    )


def _recognise_file(
    source: wav.Source,
    model: SpeechModel,
    channels: Sequence[str],
    strict: bool,
    any_format: bool,
) -> dict:
    started_at, codec = datetime.now(UTC), None
    try:
        codec, audio = (
            codecs.decode_any(source) if any_format else ("pcm", wav.read(source))
        )
        channel_samples = [audio.channel(name) for name in channels]
    except wav.AudioError as error:
        if strict:
            raise
        return {
            "status": error.status,
            "error": str(error),
            "started_at": started_at,
            "codec": codec,
        }
    return {
        "status": "ok",
        "started_at": started_at,
        "codec": codec,
        "duration_s": len(audio.samples) / audio.sample_rate,
        "transcription": [
            recognise(model, samples, audio.sample_rate) for samples in channel_samples
        ],
    }


def transcribe(
    audio: Column | str,
    model: SpeechModel | str,
    channels: Sequence[str] = SIDES,
    *,
    strict: bool = False,
    any_format: bool = False,
) -> Column:
    """Decode an audio file (bytes or path) once and transcribe each of ``channels`` ('mix', 'left', 'right').

    Returns a struct with ``transcription`` (one transcript per channel, in the requested order), the file's
    ``codec`` and ``duration_s``, and ``started_at``, the processing start time. ``status`` is 'ok' on success, or
    'missing', 'unreadable' or 'mono' with an ``error`` message. With ``strict``, these errors fail the job instead.
    Only PCM WAV is supported unless ``any_format`` is set.
    """
    if unknown := set(channels) - set(_CHANNELS):
        raise ValueError(
            f"Unknown channels {sorted(unknown)}; choose from {', '.join(_CHANNELS)}."
        )
    model, channels = as_model(model), tuple(channels)

    def transcribe_file(source: wav.Source) -> dict:
        return _recognise_file(source, model, channels, strict, any_format)

    return batch_udf(transcribe_file, _RESULT_SCHEMA).asNondeterministic()(audio)


def transcribe_samples(waveform: Column | str, model: SpeechModel | str) -> Column:
    """Transcribe decoded audio, given as any struct with a ``sample_rate`` and ``samples`` in [-1, 1)."""
    model = as_model(model)

    def transcribe_waveform(decoded: dict | None) -> dict | None:
        if decoded is None or decoded["samples"] is None:
            return None
        return recognise(
            model, wav.to_samples(decoded["samples"]), decoded["sample_rate"]
        )

    return audio_udf(transcribe_waveform, TRANSCRIPT).asNondeterministic()(waveform)


def register_sql_functions(
    spark: SparkSession,
    model: SpeechModel | str = "large-v2",
    stored_model: StoredModel | None = None,
    *,
    strict: bool = False,
    any_format: bool = False,
) -> None:
    """Register the transcription SQL UDFs. Each takes a file's bytes or path and returns transcripts as JSON.

    ``transcribe_udf`` transcribes the downmix, and ``transcribe_left`` and ``transcribe_right`` a single channel.
    ``transcribe_lr`` returns a [left, right] array. If ``stored_model`` is given, ``transcribe_from_model`` does
    the same with that model. A missing channel returns null, or fails the query if ``strict`` is set.

    Registered UDFs outlive a single query, so each task resolves a stored model's URI at run time. Pass
    ``stored_model.pinned()`` to pin the version instead.
    """
    udf_specs = {
        "transcribe_udf": (model, ["mix"]),
        "transcribe_left": (model, ["left"]),
        "transcribe_right": (model, ["right"]),
        "transcribe_lr": (model, SIDES),
    }
    if stored_model is not None:
        udf_specs["transcribe_from_model"] = (stored_model, SIDES)
    for name, (udf_model, channels) in udf_specs.items():
        spark.udf.register(name, _json_udf(udf_model, channels, strict, any_format))


def _json_udf(
    model: SpeechModel, channels: Sequence[str], strict: bool, any_format: bool
) -> Callable[..., Column]:
    is_single_channel = len(channels) == 1
    task_model_cache = []
    # Fail fast on an unknown model size or URI instead of waiting for the first query.
    as_model(model)

    def transcribe_to_json(source: wav.Source) -> str | list[str] | None:
        if not task_model_cache:
            task_model_cache.append(as_model(model))
        result = _recognise_file(
            source, task_model_cache[0], channels, strict, any_format
        )
        if result["status"] != "ok":
            return None
        json_transcripts = [
            json.dumps(transcript) for transcript in result["transcription"]
        ]
        return json_transcripts[0] if is_single_channel else json_transcripts

    return batch_udf(
        transcribe_to_json, "string" if is_single_channel else "array<string>"
    ).asNondeterministic()

"""Transcribe a table of recordings with ``path`` and ``content`` columns. Each channel is transcribed at most once."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twotrack.audio import signal, wav
from twotrack.functions.arrow import map_rows
from twotrack.functions.audio import audio_header
from twotrack.functions.speech import recognise, transcribe
from twotrack.functions.times import seconds_to_millis
from twotrack.models import SpeechModel, as_model
from twotrack.operators.lookups import anti_join_sparse
from twotrack.operators.results import conversation
from twotrack.runtime import materialize
from twotrack.schemas import SIDES, segment_type

# Matches the file name suffix of the two mono files from a split call.
CHANNEL_SUFFIX_PATTERN = r"_(left|right)\.wav\z"

_CHUNK_SCHEMA = (
    f"path string, who string, offset_ms long, segments array<{segment_type('start', 'end', 'text')}>, "
    "pcm binary, rate int, skip int, length long"
)


def transcribe_recordings(
    recordings: DataFrame,
    model: SpeechModel | str,
    channels: Sequence[str] = SIDES,
    *,
    strict: bool = False,
    any_format: bool = False,
    keep_audio: bool = False,
) -> DataFrame:
    """Add ``transcription`` and the other ``transcribe`` fields, dropping ``content`` unless ``keep_audio`` is set."""
    keep_cols = [name for name in recordings.columns if keep_audio or name != "content"]
    result = transcribe(
        "content", model, channels, strict=strict, any_format=any_format
    )
    return recordings.withColumn("outcome", result).select(*keep_cols, "outcome.*")


def channel_segments(
    recordings: DataFrame, model: SpeechModel | str, channel: str
) -> DataFrame:
    """Transcribe only the given channel ('mix', 'left' or 'right') and return one row per segment."""
    results = transcribe_recordings(
        recordings.select("path", "content"), model, [channel]
    )
    segments = results.select(
        "path",
        F.posexplode(F.col("transcription")[0]["segments"]).alias("seg_id", "segment"),
    )
    return segments.select(
        "path",
        "seg_id",
        F.lit(channel).alias("who"),
        F.col("segment.start").alias("start_s"),
        F.col("segment.end").alias("end_s"),
        "segment.text",
    )


def transcribe_any_format(recordings: DataFrame, model: SpeechModel | str) -> DataFrame:
    """Transcribe the downmix of audio in any format, returning ``codec``, ``duration_s`` and ``text``, or ``error``."""
    results = transcribe_recordings(
        recordings.select("path", "content"), model, ["mix"], any_format=True
    )
    text = F.col("transcription")[0]["text"].alias("text")
    return results.select("path", "status", "codec", "error", "duration_s", text)


def transcribe_deduplicated(
    recordings: DataFrame, model: SpeechModel | str
) -> DataFrame:
    """Transcribe only the ``first_path`` of each set of byte-identical files, and join its result to all ``n_copies``.

    Duplicates are detected by SHA-256 digest, and the audio passed to the model is not shuffled.
    """
    audio = recordings.select("path", "content").dropna()
    digests = materialize(
        audio.select("path", F.sha2("content", 256).alias("digest")), "digests"
    )
    digest_groups = digests.groupBy("digest").agg(
        F.min("path").alias("first_path"), F.count("*").alias("n_copies")
    )
    files = materialize(
        digests.join(materialize(digest_groups, "copies"), "digest").drop("digest"),
        "files",
    )
    unique_audio = anti_join_sparse(audio, files.filter("path != first_path"), "path")
    results = materialize(
        transcribe_recordings(unique_audio, model).withColumnRenamed(
            "path", "first_path"
        ),
        "results",
    )
    return files.join(results, "first_path")


def transcribe_in_chunks(
    recordings: DataFrame,
    model: SpeechModel | str,
    max_piece_s: float = 30,
    pause_level: float = signal.SPEECH_LEVEL,
) -> DataFrame:
    """Split each channel at pauses, transcribe the chunks in parallel, and map segment times back to the recording.

    A chunk exceeds ``max_piece_s`` only if there is no pause within that duration. A channel's first chunk, usually
    its only one, is transcribed in the task that splits it. Only the audio of later chunks is shuffled across tasks.
    """
    model, max_slots = as_model(model), max(
        1, int(max_piece_s * 1000) // signal.SLOT_MS
    )

    def split_recordings(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            audio = wav.read_or_none(row["content"])
            for channel in audio.channel_names if audio else ():
                for chunk in _chunk_channel(
                    audio.channel(channel),
                    audio.sample_rate,
                    model,
                    max_slots,
                    pause_level,
                ):
                    yield {"path": row["path"], "who": channel, **chunk}

    def transcribe_chunks(chunks: Iterator[dict]) -> Iterator[dict]:
        for chunk in chunks:
            if (pcm := chunk.pop("pcm")) is not None:
                samples = signal.resample(
                    np.frombuffer(pcm, "<i2"), chunk["rate"], signal.MODEL_RATE
                )
                transcript = recognise(
                    model,
                    samples[chunk["skip"] :][: chunk["length"]],
                    signal.MODEL_RATE,
                )
                chunk["segments"] = transcript["segments"]
            yield chunk

    # Rebalance so each task gets roughly the same amount of audio, regardless of the source recording.
    rebalanced = map_rows(
        recordings.select("path", "content"), split_recordings, _CHUNK_SCHEMA
    ).hint("rebalance", "path", "who", "offset_ms")
    segments = map_rows(rebalanced, transcribe_chunks, _CHUNK_SCHEMA).select(
        "*", F.posexplode("segments").alias("pos", "segment")
    )
    return segments.select(
        "path",
        "who",
        (
            F.row_number().over(
                Window.partitionBy("path", "who").orderBy("offset_ms", "pos")
            )
            - 1
        ).alias("seg_id"),
        ((F.col("offset_ms") + seconds_to_millis(F.col("segment.start"))) / 1000).alias(
            "start_s"
        ),
        ((F.col("offset_ms") + seconds_to_millis(F.col("segment.end"))) / 1000).alias(
            "end_s"
        ),
        "segment.text",
    )


def _chunk_channel(
    samples: np.ndarray,
    rate: int,
    model: SpeechModel,
    max_slots: int,
    pause_level: float,
) -> Iterator[dict]:
    """Yield the transcript of a channel's first chunk, followed by the PCM audio of the remaining chunks.

    The audio keeps its original sample rate if that is lower than the model's. Chunks are padded with adjacent
    samples, so resampling them gives exactly the same values as resampling the whole channel.
    """
    resampled = signal.resample(samples, rate, signal.MODEL_RATE)
    slot_size = signal.slot_size(signal.MODEL_RATE)
    if rate > signal.MODEL_RATE:
        samples, rate = resampled, signal.MODEL_RATE
    for start, stop in pairwise(
        signal.find_split_points(
            signal.detect_active_slots(resampled, pause_level), max_slots
        )
    ):
        if start == 0:
            yield {
                "offset_ms": 0,
                **recognise(model, resampled[: stop * slot_size], signal.MODEL_RATE),
            }
        else:
            span, skip = signal.source_span(
                start * slot_size, stop * slot_size, rate, signal.MODEL_RATE
            )
            audio = {
                "pcm": samples[span].tobytes(),
                "rate": rate,
                "skip": skip,
                "length": (stop - start) * slot_size,
            }
            yield {"offset_ms": start * signal.SLOT_MS, **audio}


def conversations_from_channel_files(
    recordings: DataFrame, model: SpeechModel | str
) -> DataFrame:
    """Build conversations from calls stored as mono ``NAME_left.wav`` and ``NAME_right.wav`` files.

    Files are transcribed before grouping, so only transcripts are shuffled. ``paired`` is false if one side is missing.
    """
    channel_files = recordings.filter(
        F.col("path").rlike(CHANNEL_SUFFIX_PATTERN)
    ).withColumn("header", audio_header("content"))
    mono_files = channel_files.filter(F.col("header.channels") == 1).select(
        F.regexp_replace("path", CHANNEL_SUFFIX_PATTERN, ".wav").alias("call_path"),
        F.regexp_extract("path", CHANNEL_SUFFIX_PATTERN, 1).alias("who"),
        "content",
    )
    transcripts = [
        F.first(
            F.when(F.col("who") == side, F.col("transcription")[0]), ignorenulls=True
        )
        for side in SIDES
    ]
    by_call = transcribe_recordings(mono_files, model, ["mix"]).groupBy("call_path")
    calls = by_call.agg(
        F.array(*transcripts).alias("transcription"),
        (F.count("*") == 2).alias("paired"),
    )
    return conversation(calls, "call_path", "paired")

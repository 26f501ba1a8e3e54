"""Model cascade that escalates only low-confidence channels to larger models."""

from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twotrack.audio import signal, wav
from twotrack.functions.arrow import map_rows
from twotrack.functions.speech import recognise
from twotrack.functions.transcripts import MAX_COMPRESSION_RATIO, MIN_LOGPROB
from twotrack.models import SpeechModel, as_model
from twotrack.operators.groups import top_per_group
from twotrack.operators.lookups import join_wanted
from twotrack.runtime import materialize_and_count
from twotrack.schemas import TRANSCRIPT

_ATTEMPT = (
    f"path string, who string, confident boolean, doubt double, transcript {TRANSCRIPT}"
)
_RESULT_COLUMNS = (
    "path",
    "who",
    "model_size",
    "n_attempts",
    "confident",
    "doubt",
    "transcript",
)


def transcribe_with_escalation(
    recordings: DataFrame,
    models: Mapping[str, SpeechModel | str],
    max_doubt: float = 0.01,
) -> DataFrame:
    """Transcribe every channel with the first of ``models``, retrying low-confidence channels with the next.

    ``models`` maps a ``model_size`` to its model, cheapest first. A channel is ``confident`` if its ``doubt`` is at
    most ``max_doubt``. Of each channel's ``n_attempts``, returns the one with the lowest ``doubt``. The first step
    decodes each file once and is the only step to persist audio, which it does for low-confidence channels only.
    """
    if not models:
        schema = f"{_ATTEMPT}, model_size string, n_attempts bigint"
        return recordings.sparkSession.createDataFrame([], schema).select(
            *_RESULT_COLUMNS
        )
    pending_df = recordings.select("path", "content")
    attempts = []
    channel_key = F.struct("path", "who").alias("channel")
    for step, (model_size, model) in enumerate(models.items()):
        attempt_df = _transcribe_channels(
            pending_df, as_model(model), max_doubt, keep_audio=step == 0
        )
        stored_df, n_low_confidence = materialize_and_count(
            attempt_df, "attempts", ~F.col("confident")
        )
        attempts.append(
            stored_df.withColumns(
                {"model_size": F.lit(model_size), "step": F.lit(step)}
            )
        )
        if not n_low_confidence:
            break
        pending_df = (
            attempts[0]
            .filter("NOT confident")
            .select("path", "who", "content", channel_key)
        )
        if step:
            pending_df = join_wanted(
                pending_df,
                stored_df.filter("NOT confident").select(channel_key),
                "channel",
                "left_semi",
            )
    results = reduce(DataFrame.union, attempts).drop("content")
    counted_df = results.withColumn(
        "n_attempts", F.count("*").over(Window.partitionBy("path", "who"))
    )
    return top_per_group(
        counted_df, ["path", "who"], ["doubt", F.desc("step")], 1
    ).select(*_RESULT_COLUMNS)


def _transcribe_channels(
    files: DataFrame, model: SpeechModel, max_doubt: float, keep_audio: bool
) -> DataFrame:
    """Transcribe and score every channel of ``files``, whose rows are calls or single channels labelled by ``who``."""

    def transcribe_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            audio = wav.read_or_none(row["content"])
            for channel_name in audio.channel_names if audio else ():
                samples = signal.resample(
                    audio.channel(channel_name), audio.sample_rate, signal.MODEL_RATE
                )
                transcript = recognise(model, samples, signal.MODEL_RATE)
                doubt_score = doubt(
                    transcript["segments"], signal.detect_active_slots(samples)
                )
                yield {
                    "path": row["path"],
                    "who": row.get("who", channel_name),
                    "confident": doubt_score <= max_doubt,
                    "doubt": doubt_score,
                    "transcript": transcript,
                    "content": (
                        audio.only(channel_name).to_bytes()
                        if keep_audio and doubt_score > max_doubt
                        else None
                    ),
                }

    return map_rows(files, transcribe_partition, f"{_ATTEMPT}, content binary")


def doubt(segments: list[dict], active_slots: np.ndarray) -> float:
    """Return the fraction of slots that are active but outside all trusted segments, or inside an untrusted one.

    The denominator counts slots that are active or in an untrusted segment. A segment is trusted if its scores meet
    the model's thresholds, its text has an alphanumeric character and no U+FFFD, and it overlaps an active slot.
    """
    trusted, untrusted = np.zeros((2, len(active_slots)), bool)
    for segment in segments:
        slots = slice(
            *(
                round(segment[bound] * 1000 / signal.SLOT_MS)
                for bound in ("start", "end")
            )
        )
        meets_thresholds = (
            segment["avg_logprob"] >= MIN_LOGPROB
            and segment["compression_ratio"] <= MAX_COMPRESSION_RATIO
        )
        has_valid_text = (
            any(map(str.isalnum, segment["text"]))
            and "\N{REPLACEMENT CHARACTER}" not in segment["text"]
        )
        (
            trusted
            if meets_thresholds and has_valid_text and active_slots[slots].any()
            else untrusted
        )[slots] = True
    return round(
        float(
            np.sum(active_slots & ~trusted | untrusted)
            / max(1, np.sum(active_slots | untrusted))
        ),
        6,
    )

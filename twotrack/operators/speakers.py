"""Two-speaker diarisation for mono recordings.

The near and far ends of a phone line are recorded at different levels. Segments are therefore classified by
loudness, using the threshold that maximises between-class variance (Otsu, 1979).
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twotrack.audio import signal, wav
from twotrack.functions.arrow import batch_udf
from twotrack.functions.speech import recognise
from twotrack.models import SpeechModel, as_model
from twotrack.operators.transcription import CHANNEL_SUFFIX_PATTERN

_SILENCE_DB = -100.0

# Splitting a single speaker's levels in two already separates the means by 2.6 to 3.5 within-class standard deviations.
_MIN_SEPARATION = 4

# Variance estimates are unreliable with few segments, so regularise them with one pseudo-observation of this deviation.
_ASSUMED_DEVIATION_DB = 0.2


def mono_conversations(
    recordings: DataFrame, model: SpeechModel | str, min_contrast_db: float = 0.1
) -> DataFrame:
    """Transcribe and diarise mono recordings, setting ``who`` to 'speaker_1' (the first to speak) or 'speaker_2'.

    A recording is treated as single-speaker if the two loudness classes differ by less than ``min_contrast_db``, if
    within-class variance explains the difference, or if the file name marks it as one channel of a split call.
    """
    model = as_model(model)

    def transcribe_with_levels(source: wav.Source) -> list[dict]:
        audio = wav.read_or_none(source)
        if audio is None or audio.channel_names != ("mono",):
            return []
        segments = recognise(model, audio.channel("mono"), audio.sample_rate)[
            "segments"
        ]
        return [
            segment | {"level_db": _level_db(audio, segment["start"], segment["end"])}
            for segment in segments
        ]

    return_type = (
        "array<struct<start: double, end: double, text: string, level_db: double>>"
    )
    transcribe_udf = batch_udf(transcribe_with_levels, return_type).asNondeterministic()
    segments = recordings.select("path", F.inline(transcribe_udf("content")))
    classified = _with_loud_group(segments, min_contrast_db)
    first_speaker_is_loud = F.first("is_loud").over(
        Window.partitionBy("path").orderBy("start", "end")
    )
    is_first_speaker = (F.col("is_loud") == first_speaker_is_loud) | F.col(
        "path"
    ).rlike(CHANNEL_SUFFIX_PATTERN)
    return classified.select(
        "path",
        F.row_number()
        .over(Window.partitionBy("path").orderBy("end", "start"))
        .cast("long")
        .alias("seq"),
        F.when(is_first_speaker, "speaker_1").otherwise("speaker_2").alias("who"),
        F.col("start").alias("start_s"),
        F.col("end").alias("end_s"),
        "text",
        "level_db",
    )


def _level_db(audio: wav.Audio, start_s: float, end_s: float) -> float:
    """Return the median RMS level of an interval in dB. The median is robust to coughs and brief overlaps."""
    samples = audio.samples[
        round(start_s * audio.sample_rate) : round(end_s * audio.sample_rate), 0
    ]
    rms_levels = signal.block_rms(
        wav.to_waveform(samples), signal.slot_size(audio.sample_rate)
    )
    median_rms = np.median(rms_levels) if len(rms_levels) else 0
    return float(20 * np.log10(median_rms)) if median_rms else _SILENCE_DB


def _with_loud_group(segments: DataFrame, min_contrast_db: float) -> DataFrame:
    """Add ``is_loud`` using Otsu's threshold. Each window partition is one recording, which already fit in one row."""
    by_path = Window.partitionBy("path")
    by_level = by_path.orderBy("level_db")
    n_all = F.count("*").over(by_path)
    sum_all = F.sum("level_db").over(by_path)
    n_quiet = F.count("*").over(by_level)
    sum_quiet = F.sum("level_db").over(by_level)
    contrast = F.try_divide(sum_all - sum_quiet, n_all - n_quiet) - sum_quiet / n_quiet
    between_var = n_quiet * (n_all - n_quiet) * (contrast / n_all) ** 2
    within_var = F.var_pop("level_db").over(by_path) - between_var
    within_std = F.sqrt((n_all * within_var + _ASSUMED_DEVIATION_DB**2) / (n_all + 1))
    explained_var = F.when(
        contrast >= F.greatest(F.lit(min_contrast_db), _MIN_SEPARATION * within_std),
        between_var,
    )
    threshold = F.max_by("level_db", "explained").over(by_path)
    return segments.withColumn("explained", explained_var).withColumn(
        "is_loud", (F.col("level_db") > threshold).eqNullSafe(True)
    )

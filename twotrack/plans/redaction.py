"""Redact spoken card and account numbers from audio and transcripts so that calls can be shared."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twotrack import storage
from twotrack.audio import wav
from twotrack.functions.arrow import map_rows
from twotrack.functions.audio import channel_digests
from twotrack.functions.files import resolve_location
from twotrack.functions.paths import unique_stem
from twotrack.functions.speech import recognise
from twotrack.models import SpeechModel, as_model
from twotrack.runtime import materialize, repartition_by_keys
from twotrack.schemas import TRANSCRIPT
from twotrack.sources.tables import overwrite_table

LONG_NUMBER_PATTERN = "[0-9]{4}"
MUTED_PLACEHOLDER = "[muted]"

_CHANNEL_SCHEMA = f"struct<who: string, n_muted: int, transcript: {TRANSCRIPT}>"


def mute_numbers(
    recordings: DataFrame,
    model: SpeechModel | str,
    output: str,
    quarantine_path: str,
    sensitive_pattern: str = LONG_NUMBER_PATTERN,
) -> DataFrame:
    """Write redacted copies of readable recordings to ``audio``, and a ``transcripts`` table, under ``output``.

    Segments whose text matches ``sensitive_pattern`` are muted in their own channel, and their text and tokens are
    redacted. This runs in the same task as recognition, so that text never reaches a table, even a temporary one.
    Unreadable recordings are skipped and listed at ``quarantine_path``. Returns each channel's ``n_muted`` and
    ``text``, with the ``name`` of the copy and the ``digest`` of the channel as read back from it.
    """
    model, pattern, audio_dir = (
        as_model(model),
        re.compile(sensitive_pattern),
        storage.join(output, "audio"),
    )
    files = recordings.select(
        "path", "content", F.concat(unique_stem("path"), F.lit(".wav")).alias("name")
    )
    with storage.publishing(audio_dir) as writer:

        def write_redacted_copies(rows: Iterator[dict]) -> Iterator[dict]:
            for row in rows:
                try:
                    audio = wav.read(row["content"])
                except wav.AudioError as error:
                    yield {"path": row["path"], "error": str(error)}
                    continue
                redacted_audio = audio._replace(samples=audio.samples.copy())
                channels = [
                    _mute_channel(redacted_audio, channel_name, model, pattern)
                    for channel_name in redacted_audio.channel_names
                ]
                writer.write(row["name"], redacted_audio.to_bytes())
                yield {"path": row["path"], "name": row["name"], "channels": channels}

        schema = (
            f"path string, name string, channels array<{_CHANNEL_SCHEMA}>, error string"
        )
        results = materialize(map_rows(files, write_redacted_copies, schema), "muted")
    overwrite_table(
        results.filter("error IS NOT NULL").select("path", "error"), quarantine_path
    )
    transcripts = overwrite_table(
        results.filter("error IS NULL").drop("error"),
        storage.join(output, "transcripts"),
    )
    digests_df = repartition_by_keys(transcripts, "path").withColumn(
        "digest", channel_digests(resolve_location(audio_dir, "name"))
    )
    return digests_df.select(
        "path", "name", F.inline(F.arrays_zip("channels", "digest"))
    ).select(
        "path",
        "channels.who",
        "channels.n_muted",
        "channels.transcript.text",
        "digest",
        "name",
    )


def _mute_channel(
    audio: wav.Audio, channel_name: str, model: SpeechModel, pattern: re.Pattern
) -> dict:
    """Mute one channel's sensitive segments in place, and return their count and the redacted transcript."""
    samples = audio.channel(channel_name)
    rate = audio.sample_rate
    transcript = recognise(model, samples, rate)
    sensitive_segments = [
        segment for segment in transcript["segments"] if pattern.search(segment["text"])
    ]
    for segment in sensitive_segments:
        start_ms = round(1000 * segment["start"])
        end_ms = round(1000 * segment["end"])
        samples[max(0, start_ms * rate // 1000) : -(-end_ms * rate // 1000)] = 0
        segment.update(text=MUTED_PLACEHOLDER, tokens=[])
    transcript["text"] = " ".join(segment["text"] for segment in transcript["segments"])
    return {
        "who": channel_name,
        "n_muted": len(sensitive_segments),
        "transcript": transcript,
    }

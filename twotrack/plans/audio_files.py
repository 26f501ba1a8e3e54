"""Jobs that publish audio files to shared storage. Each file is written atomically by an executor."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twotrack import storage
from twotrack.audio import wav
from twotrack.functions.arrow import map_rows
from twotrack.functions.audio import audio_summary
from twotrack.functions.files import copy_file, file_sha256, resolve_location, save_file
from twotrack.functions.paths import file_name, rebase, unique_stem, without_suffix
from twotrack.functions.speech import recognise
from twotrack.models import SpeechModel, as_model
from twotrack.operators.groups import top_per_group
from twotrack.operators.lookups import join_wanted
from twotrack.operators.phrases import match_segment_phrases
from twotrack.runtime import materialize, repartition_by_keys
from twotrack.schemas import SIDES
from twotrack.sources.downloads import Opener, fetch_files, open_url
from twotrack.sources.files import (
    checksum_files,
    copy_tree,
    validate_file_names,
    write_files,
)
from twotrack.sources.folders import relative_path, scan_audio
from twotrack.sources.tables import overwrite_table

_VARIANT_SCHEMA = "path string, kind string, name string, error string"
_CLIP_SCHEMA = (
    "path string, who string, start_ms long, end_ms long, text string, content binary"
)


def download_corpus(
    manifest: DataFrame,
    landing_dir: str,
    shared_dir: str,
    opener: Opener = open_url,
    **options,
) -> DataFrame:
    """Download a manifest's files to ``landing_dir``, copy them to ``shared_dir``, and return each entry's status.

    For stored entries, ``length`` and ``sha256`` describe the files in ``shared_dir``. File names come from the
    manifest, so neither directory is listed and unrelated files add no overhead. See ``fetch_files`` for details.
    """
    entries = fetch_files(manifest, landing_dir, opener, **options)
    is_stored = F.col("status") == "stored"
    with storage.publishing(shared_dir) as writer:
        downloaded = repartition_by_keys(entries.filter(is_stored), "file_name")
        copied = downloaded.withColumn(
            "length", copy_file(landing_dir, writer, "file_name")["length"]
        )
        # The dependency on the length column ensures that each file is hashed only after it is copied.
        published_path = F.when(
            F.col("length").isNotNull(), resolve_location(shared_dir, "file_name")
        )
        stored = materialize(
            copied.withColumn("sha256", file_sha256(published_path)), "published"
        )
    return stored.unionByName(entries.filter(~is_stored), allowMissingColumns=True)


def export_recordings(
    recordings: DataFrame,
    export_dir: str,
    shared_dir: str,
    root: str = f"{storage.STORAGE_PREFIX}/",
) -> DataFrame:
    """Write recordings to ``export_dir``, copy the tree to ``shared_dir``, and return checksums of the files there.

    Each recording keeps its path relative to ``root``.
    """
    spark = recordings.sparkSession
    write_files(
        recordings.select(rebase("path", root, "").alias("name"), "content"), export_dir
    )
    copy_tree(spark, export_dir, shared_dir)
    return checksum_files(spark, shared_dir).withColumnRenamed("name", "relative_path")


def split_and_trim_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    quarantine_path: str,
    trim_ms: int = 10_000,
    pattern: str = "*.wav",
) -> DataFrame:
    """Publish ``STEM_left.wav``, ``STEM_right.wav`` and ``STEM_trimmed.wav`` for each call, preserving subdirectories.

    Mono files produce only a trimmed copy, and unreadable files are recorded in the table at ``quarantine_path``.
    Returns metadata for the published files, read back from ``output_dir``.
    """
    if trim_ms < 0:
        raise ValueError(f"Can't trim by a negative offset: {trim_ms} ms.")
    stem = without_suffix(relative_path("path", input_dir), ".wav").alias("name")
    files = scan_audio(spark, input_dir, pattern).select("path", stem, "content")
    validate_file_names(files)
    with storage.publishing(output_dir) as writer:
        written = map_rows(
            files,
            lambda calls: _write_variants(calls, writer, trim_ms),
            _VARIANT_SCHEMA,
        )
        results = materialize(written, "published")
    overwrite_table(
        results.filter(F.col("error").isNotNull()).select("path", "error"),
        quarantine_path,
    )
    published = repartition_by_keys(results.filter(F.col("error").isNull()), "name")
    summaries = published.withColumn(
        "audio", audio_summary(resolve_location(output_dir, "name"))
    )
    return summaries.select(
        "path", "kind", file_name("name").alias("file_name"), "audio.*"
    )


def _write_variants(
    calls: Iterator[dict], writer: storage.StagedFileWriter, trim_ms: int
) -> Iterator[dict]:
    for call in calls:
        try:
            audio = wav.read(call["content"])
        except wav.AudioError as error:
            yield {"path": call["path"], "error": str(error)}
            continue
        sides = {
            side: audio.only(side) for side in SIDES if side in audio.channel_names
        }
        for kind, variant in (sides | {"trimmed": audio.trimmed(trim_ms)}).items():
            name = f"{call['name']}_{kind}.wav"
            writer.write(name, variant.to_bytes())
            yield {"path": call["path"], "kind": kind, "name": name}


def cut_phrase_clips(
    recordings: DataFrame,
    watch_phrases: DataFrame,
    model: SpeechModel | str,
    output_dir: str,
    padding_ms: int = 100,
) -> DataFrame:
    """Write a mono clip of each segment that contains a watchlist phrase, padded by ``padding_ms`` at both ends.

    Returns each matching segment with its lowest matching ``phrase_id`` and its clip's ``name``, ``frames`` and
    ``digest``. Clips are extracted during transcription, and only those of candidate matches are shuffled.
    """
    model = as_model(model)
    segments = map_rows(
        recordings.select("path", "content"),
        lambda rows: _cut_clips(rows, model, padding_ms),
        _CLIP_SCHEMA,
    )
    segment_keys = ["path", "who", "start_ms", "end_ms"]
    matches = top_per_group(
        match_segment_phrases(segments, watch_phrases, join_wanted),
        segment_keys,
        ["phrase_id"],
        1,
    )
    name = F.concat(
        F.concat_ws("-", unique_stem("path"), *segment_keys[1:]), F.lit(".wav")
    )
    with storage.publishing(output_dir) as writer:
        saved = matches.select(
            *segment_keys,
            "phrase_id",
            name.alias("name"),
            save_file(writer, name, "content").alias("size"),
        )
        clips = repartition_by_keys(materialize(saved, "clips"), "name")
    summaries = clips.withColumn(
        "clip", audio_summary(resolve_location(output_dir, "name"))
    )
    return summaries.select(
        *segment_keys, "phrase_id", "name", "clip.frames", "clip.digest"
    )


def _cut_clips(
    calls: Iterator[dict], model: SpeechModel, padding_ms: int
) -> Iterator[dict]:
    for call in calls:
        audio = wav.read_or_none(call["content"])
        for side in SIDES if audio and audio.channel_names == SIDES else ():
            for segment in recognise(model, audio.channel(side), audio.sample_rate)[
                "segments"
            ]:
                times = {
                    "start_ms": round(1000 * segment["start"]),
                    "end_ms": round(1000 * segment["end"]),
                }
                start_frame = (
                    (times["start_ms"] - padding_ms) * audio.sample_rate // 1000
                )
                stop_frame = (times["end_ms"] + padding_ms) * audio.sample_rate // 1000
                content = audio.only(side).between(start_frame, stop_frame).to_bytes()
                yield {
                    "path": call["path"],
                    "who": side,
                    **times,
                    "text": segment["text"],
                    "content": content,
                }

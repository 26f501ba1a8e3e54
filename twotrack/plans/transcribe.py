"""Main transcription jobs, which build results and conversation tables from a folder or listing of calls."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from twotrack import storage
from twotrack.functions.files import load_file
from twotrack.functions.paths import decode_file_uri, rebase, is_safe_relative_path
from twotrack.models import SpeechModel, StoredModel, as_model, model_digest
from twotrack.operators.listings import select_paths
from twotrack.operators.results import (
    conversation,
    summarise_sides,
    with_segment_counts,
    with_side_texts,
)
from twotrack.operators.transcription import transcribe_recordings
from twotrack.runtime import materialize
from twotrack.schemas import SIDES
from twotrack.sources.files import repartition_files
from twotrack.sources.folders import list_audio_on_executors, scan_audio
from twotrack.sources.tables import is_complete, read_table, overwrite_table

log = logging.getLogger(__name__)

_FILE_COLUMNS = ("path", "modification_time", "length")
_FILES_PER_TASK = 500


class FolderRun(NamedTuple):
    """The number of files a run matched and its stored results table, with one row per file."""

    n_files: int
    results: DataFrame

    def by_file(self) -> DataFrame:
        """Return the status of every file, with the segment count and text of each side."""
        summary_df = with_side_texts(with_segment_counts(self.results))
        return summary_df.select(
            *_FILE_COLUMNS,
            "status",
            "left_segments",
            "right_segments",
            "left_text",
            "right_text",
        )

    def by_side(self) -> DataFrame:
        """Return the model, language, segment count and text for each side of every transcribed call."""
        summary_df = summarise_sides(self.results, "path", "model")
        return summary_df.select(
            "path",
            "who",
            F.col("model").alias("model_uri"),
            "lang",
            "n_segments",
            "text",
        )


@dataclass(frozen=True)
class JobOptions:
    """Keyword options shared by the jobs in this module.

    A mono or unreadable file gets a ``status`` and an ``error`` in place of transcripts; with ``strict`` it fails the
    job. ``any_format`` allows non-PCM formats, and ``keep_audio`` stores the audio with the results.

    By default Spark lists a folder and partitions its files by size. With ``files_per_task``, the executors list the
    folder and the paths are repartitioned by file count, which limits the recognition work lost when a task fails.
    """

    strict: bool = False
    any_format: bool = False
    keep_audio: bool = False
    table_format: str = "parquet"
    files_per_task: int | None = None

    def opened(self, files: DataFrame, location: Column) -> DataFrame:
        """Repartition a file listing. Only paths are shuffled; the executors open each ``location`` themselves."""
        repartitioned_df = repartition_files(
            files,
            _FILES_PER_TASK if self.files_per_task is None else self.files_per_task,
        )
        return repartitioned_df.withColumn(
            "content", load_file(location) if self.keep_audio else location
        )

    def folder(self, spark: SparkSession, folder: str, pattern: str) -> DataFrame:
        """Return the files in ``folder`` that match ``pattern``, ready for transcription."""
        if self.files_per_task is None:
            return scan_audio(spark, folder, pattern)
        return self.opened(
            materialize(list_audio_on_executors(spark, folder, pattern), "listing"),
            F.col("path"),
        )

    def transcribed(
        self,
        files: DataFrame,
        model: SpeechModel | str,
        channels: Sequence[str] = SIDES,
    ) -> DataFrame:
        """Transcribe ``files`` and add the ``model``, ``model_digest`` and ``any_format`` metadata columns."""
        model = as_model(model)
        results = transcribe_recordings(
            files,
            model,
            channels,
            strict=self.strict,
            any_format=self.any_format,
            keep_audio=self.keep_audio,
        )
        model_name = model.uri if isinstance(model, StoredModel) else repr(model)
        metadata = {
            "model": model_name,
            "model_digest": model_digest(model),
            "any_format": self.any_format,
        }
        return results.withColumns(
            {column: F.lit(value) for column, value in metadata.items()}
        )


def transcribe_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    pattern: str = "*.wav",
    model: SpeechModel | str = "large-v2",
    *,
    set_aside: str | None = None,
    **options,
) -> FolderRun:
    """Transcribe both channels of every matching file, and overwrite the results table at ``output``.

    ``model`` is a model instance or a pretrained model size, and ``options`` are passed to ``JobOptions``. Files that
    can't be transcribed are also listed in a quarantine table at ``set_aside``, if given.
    """
    job_options = JobOptions(**options)
    run = _store_results(
        job_options.transcribed(job_options.folder(spark, folder, pattern), model),
        output,
        job_options,
    )
    log.info("%d files in %s matched %s", run.n_files, folder, pattern)
    if set_aside is not None:
        overwrite_table(
            get_failed_files(run.results), set_aside, job_options.table_format
        )
    return run


def _store_results(
    results: DataFrame, output: str, job_options: JobOptions
) -> FolderRun:
    if is_complete(output):
        # A Parquet overwrite deletes the old table first. Materialize to keep it during the long run and on failure.
        results = materialize(results, "results")
    observation = Observation()
    stored_df = overwrite_table(
        results.observe(observation, F.count("*").alias("n_files")),
        output,
        job_options.table_format,
    )
    return FolderRun(observation.get["n_files"], stored_df)


def transcribe_folder_with_model(
    spark: SparkSession,
    folder: str,
    output: str,
    model_uri: str,
    pattern: str = "*.wav",
    store: str | None = None,
    **options,
) -> FolderRun:
    """Run ``transcribe_folder`` with a ``StoredModel``. An unknown URI fails before the existing table is modified."""
    return transcribe_folder(
        spark,
        folder,
        output,
        pattern,
        StoredModel(model_uri, store).pinned(),
        **options,
    )


def get_failed_files(results: DataFrame) -> DataFrame:
    """Return the files that failed transcription with their errors, rebalanced to avoid small output files."""
    file_columns = [name for name in _FILE_COLUMNS if name in results.columns]
    return (
        results.filter(F.col("status") != "ok")
        .select(*file_columns, "status", "error")
        .hint("rebalance")
    )


def rebuild_conversation(
    spark: SparkSession, results_path: str, output: str, table_format: str = "parquet"
) -> DataFrame:
    """Rebuild the conversation table at ``output`` from the table at ``results_path``, without transcribing again."""
    return overwrite_table(
        conversation(read_table(spark, results_path, table_format), "path"),
        output,
        table_format,
    )


def folder_to_conversation(
    spark: SparkSession,
    folder: str,
    output: str,
    pattern: str = "*.wav",
    model: SpeechModel | str = "large-v2",
    **options,
) -> DataFrame:
    """Build the ``results``, ``set_aside`` and ``conversation`` tables under ``output`` from a folder of calls.

    Recognition is skipped if the stored results match this model, these ``JobOptions`` and exactly these files, so a
    run interrupted after that expensive step doesn't repeat it. Returns the conversation table.
    """
    job_options = JobOptions(**options)
    model = as_model(model)
    results_path = storage.join(output, "results")
    files = job_options.folder(spark, folder, pattern)
    results = (
        read_table(spark, results_path, job_options.table_format)
        if is_complete(results_path)
        else None
    )
    if results is None or not _results_are_current(results, files, model, job_options):
        results = _store_results(
            job_options.transcribed(files, model), results_path, job_options
        ).results
    overwrite_table(
        get_failed_files(results),
        storage.join(output, "set_aside"),
        job_options.table_format,
    )
    return overwrite_table(
        conversation(results, "path"),
        storage.join(output, "conversation"),
        job_options.table_format,
    )


def _results_are_current(
    results: DataFrame, files: DataFrame, model: SpeechModel, job_options: JobOptions
) -> bool:
    columns = (*_FILE_COLUMNS, "model_digest", "any_format")
    if not set(columns) <= set(results.columns) or job_options.keep_audio != (
        "content" in results.columns
    ):
        return False
    stored_df = (
        results.filter("status = 'ok'") if job_options.strict else results
    ).select(*columns)
    expected_df = files.select(
        *_FILE_COLUMNS, F.lit(model_digest(model)), F.lit(job_options.any_format)
    )
    return (
        stored_df.union(expected_df)
        .groupBy(*columns)
        .count()
        .filter(F.col("count") != 2)
        .isEmpty()
    )


def files_to_conversation(
    files: DataFrame,
    output: str,
    model: SpeechModel | str = "large-v2",
    *,
    any_format: bool = True,
    **options,
) -> DataFrame:
    """Build the ``results`` and ``conversation`` tables from calls at arbitrary locations, listed in ``path``.

    The conversation table includes every distinct path, with its ``status`` and ``encoding``. A file without
    segments has one row with ``seq`` 0 and status 'missing', 'unreadable', 'mono' or 'silent'. See ``JobOptions``.
    """
    job_options = JobOptions(any_format=any_format, **options)
    recordings = job_options.opened(
        files.select("path").distinct(), decode_file_uri("path")
    )
    results = _store_results(
        job_options.transcribed(recordings, model),
        storage.join(output, "results"),
        job_options,
    ).results
    is_silent = (F.col("status") == "ok") & (
        F.array_size(F.flatten("transcription.segments")) == 0
    )
    enriched_df = results.withColumns(
        {
            "status": F.when(is_silent, "silent").otherwise(F.col("status")),
            "encoding": F.col("codec"),
        }
    )
    placeholder_df = enriched_df.filter("status != 'ok'").select(
        "path", F.lit(0).alias("seq"), "status", "encoding"
    )
    conversation_df = placeholder_df.unionByName(
        conversation(enriched_df, "path", "status", "encoding"),
        allowMissingColumns=True,
    )
    return overwrite_table(
        conversation_df, storage.join(output, "conversation"), job_options.table_format
    )


def transcribe_listed_paths(
    listing: DataFrame,
    suffix: str = ".wav",
    substring: str = "",
    model: SpeechModel | str = "base",
    confine_to: str | None = None,
    **options,
) -> DataFrame:
    """Transcribe the mono mix of each distinct listed file, at any location, and record its ``started_at`` time.

    For an untrusted listing, set ``confine_to`` to the executors' mount point for ``local_path``. Paths outside that
    folder are then not opened, and get the status 'missing'. See ``JobOptions``.
    """
    job_options = JobOptions(**options)
    location = decode_file_uri("path")
    if confine_to is not None:
        is_on_mount = is_safe_relative_path(
            rebase("path", f"{storage.STORAGE_PREFIX}/", "")
        )
        location = F.when(
            is_on_mount, rebase("local_path", storage.MOUNT_POINT, confine_to)
        )
    recordings = job_options.opened(
        select_paths(listing, suffix, substring)
        .select("path", "local_path")
        .distinct(),
        location,
    )
    mix_transcript = F.col("transcription")[0]
    results = job_options.transcribed(recordings, model, ["mix"]).select(
        "path",
        "local_path",
        "status",
        F.array_size(mix_transcript["segments"]).alias("n_segments"),
        mix_transcript["text"].alias("text"),
        "started_at",
        mix_transcript.alias("transcript"),
        "error",
        *["content"] * job_options.keep_audio,
    )
    return materialize(results, "listed-results")

"""Streaming jobs that transcribe audio as it arrives."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from twotrack import storage
from twotrack.models import SpeechModel
from twotrack.operators.buffers import captions
from twotrack.operators.results import conversation
from twotrack.operators.transcription import transcribe_recordings
from twotrack.plans.transcribe import get_failed_files
from twotrack.schemas import CONVERSATION
from twotrack.sources.folders import read_audio_stream
from twotrack.sources.tables import is_complete, read_table, overwrite_table
from twotrack.streaming.streams import StreamOptions, append_stream, start_foreach_batch


def transcribe_audio_stream(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    pattern: str = "*.wav",
    model: SpeechModel | str = "large-v2",
    *,
    strict: bool = False,
    any_format: bool = False,
    **options: Unpack[StreamOptions],
) -> StreamingQuery:
    """Transcribe each call that arrives in ``folder`` once, regardless of file age.

    Each micro-batch adds a partition to the ``results``, ``set_aside`` and ``conversation`` tables under ``output``,
    so ``output`` must be used with only one ``checkpoint``. A replayed batch overwrites only its own partition and
    skips inference if its results were already written. See ``JobOptions`` for ``strict`` and ``any_format``.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def get_partition_path(table_name: str) -> str:
            return storage.join(output, table_name, f"batch={batch_id}")

        if is_complete(get_partition_path("results")):
            results = read_table(batch_df.sparkSession, get_partition_path("results"))
        else:
            results = overwrite_table(batch_df, get_partition_path("results"))
        overwrite_table(get_failed_files(results), get_partition_path("set_aside"))
        overwrite_table(
            conversation(results, "path"), get_partition_path("conversation")
        )

    if storage.list_children(
        storage.join(output, "results")
    ) and not storage.list_children(checkpoint):
        raise ValueError(
            f"{output} was written with another checkpoint than {checkpoint}."
        )
    files = read_audio_stream(spark, folder, pattern)
    transcribed = transcribe_recordings(
        files, model, strict=strict, any_format=any_format
    )
    return start_foreach_batch(transcribed, write_batch, checkpoint, **options)


def read_conversation(spark: SparkSession, output: str) -> DataFrame:
    """Read the conversations that ``transcribe_audio_stream`` has written under ``output`` so far."""
    location = storage.join(output, "conversation")
    if not storage.list_children(location):
        return spark.createDataFrame([], CONVERSATION)
    return spark.read.schema(CONVERSATION).parquet(location).drop("batch")


def caption_buffers(
    buffers: DataFrame,
    output: str,
    checkpoint: str,
    model: SpeechModel | str = "base",
    **options: Unpack[StreamOptions],
) -> StreamingQuery:
    """Append captions for live audio buffers to ``output``. Buffers are deduplicated before inference."""
    return append_stream(captions(buffers, model), output, checkpoint, **options)

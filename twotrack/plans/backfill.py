"""Backfill transcriptions by day, with checkpoints so that an interrupted run can resume."""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, time, timedelta
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twotrack import storage
from twotrack.functions.times import utc_date
from twotrack.models import SpeechModel, as_model
from twotrack.operators.transcription import transcribe_recordings
from twotrack.runtime import materialize
from twotrack.sources.tables import overwrite_table

_CHECKPOINT_DIR = "_finished_days"


def backfill(
    recordings: DataFrame,
    output: str,
    model: SpeechModel | str,
    days_per_step: int = 16,
    stop_after_days: int | None = None,
    redo: Iterable[date] = (),
) -> DataFrame:
    """Transcribe all pending days, oldest first, into a table partitioned by ``file_day``, and return it.

    Progress is checkpointed after each batch of ``days_per_step`` days. A run processes at most ``stop_after_days``
    days, if given, and the next run resumes from there. A day is reprocessed if its files have changed or it is in
    ``redo``; only its own partition is overwritten. Once all days are complete, each path is stored exactly once.
    """
    dated_df = recordings.withColumn("file_day", utc_date("modification_time"))
    fingerprint = F.concat_ws(
        ":", F.count("*"), F.bit_xor(F.xxhash64("path", "modification_time"))
    )
    fingerprints, checkpoints, redo = (
        dict(dated_df.groupBy("file_day").agg(fingerprint).collect()),
        _read_checkpoints(output),
        set(redo),
    )
    pending_days = sorted(
        day
        for day in fingerprints
        if checkpoints.get(day) != fingerprints[day] or day in redo
    )
    template_df = transcribe_recordings(dated_df, model := as_model(model))
    for batch in batched(pending_days[:stop_after_days], days_per_step):
        # Rebalance so that tasks don't each write a small file to every partition, and to split skewed days.
        results = transcribe_recordings(_filter_by_days(dated_df, batch), model).hint(
            "rebalance", "file_day"
        )
        writer = results.write.partitionBy("file_day")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            output
        )
        with storage.publishing(
            storage.join(output, _CHECKPOINT_DIR)
        ) as checkpoint_writer:
            for day in batch:
                checkpoint_writer.write(day.isoformat(), fingerprints[day].encode())
    if not finished_days(output):
        return template_df.limit(0)
    reader = recordings.sparkSession.read.schema(template_df.schema)
    if orphaned_days := checkpoints.keys() - fingerprints.keys():
        _drop_moved_files(
            reader.parquet(output).filter(F.col("file_day").isin(*orphaned_days)),
            recordings,
            output,
        )
    return reader.parquet(output)


def finished_days(output: str) -> set[date]:
    """Return the days checkpointed as complete at ``output``. Their source files may have changed since."""
    return set(_read_checkpoints(output))


def _read_checkpoints(output: str) -> dict[date, str]:
    folder = storage.join(output, _CHECKPOINT_DIR)
    names = [entry.base_name for entry in storage.list_children(folder)]
    return {
        date.fromisoformat(name): storage.read_bytes(
            storage.join(folder, name)
        ).decode()
        for name in names
    }


def _drop_moved_files(stored_df: DataFrame, recordings: DataFrame, output: str) -> None:
    """In partitions with no remaining recordings, delete only the results of files that moved to another day."""
    for (day,) in (
        stored_df.join(recordings, "path", "left_semi")
        .select("file_day")
        .distinct()
        .collect()
    ):
        retained_df = (
            stored_df.filter(F.col("file_day") == day)
            .join(recordings, "path", "left_anti")
            .drop("file_day")
        )
        overwrite_table(
            materialize(retained_df, "kept-results"),
            storage.join(output, f"file_day={day}"),
        )


def _filter_by_days(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Filter to ``days``. The time range is redundant, but can be pushed down to the scan for data skipping."""
    start_time, end_time = (
        datetime.combine(day, time(), UTC)
        for day in (days[0], days[-1] + timedelta(days=1))
    )
    return df.filter(
        F.col("modification_time").between(start_time, end_time)
        & F.col("file_day").isin(*days)
    )


def daily_totals(results: DataFrame) -> DataFrame:
    """Aggregate file, failure and segment counts and seconds of audio for each day of a backfilled table."""
    n_segments = F.array_size(F.flatten("transcription.segments"))
    return results.groupBy("file_day").agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("status") != "ok").alias("n_failed"),
        F.sum(F.zeroifnull(n_segments)).alias("n_segments"),
        F.sum(F.zeroifnull("duration_s")).alias("audio_s"),
    )

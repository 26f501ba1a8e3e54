"""Incrementally updated tables must stay correct across failures, restarts and reruns."""

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import brute_force as plain
from tests.support.compare import assert_rows
from tests.support.probes import SpyModel, read_folder_files
from tests.support.sound import call
from twotrack.models import ToneModel
from twotrack.plans.backfill import backfill, finished_days
from twotrack.plans.screening import route_recordings, route_results, route_segments
from twotrack.plans.upserts import (
    load_segments,
    merge_results,
    refresh_segments,
    transcribe_new_or_modified,
)
from twotrack.queries.tone_speech import transcribe_incremental
from twotrack.schemas import TABLES
from twotrack.sources.keyed_table import KeyedTable
from twotrack.sources.tables import load_table


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key string, value int")


def recordings(spark, *days_and_texts):
    """Build one synthetic call per ``(day in March, text)``, using the text as its path, plus a row with no audio."""
    rows = [
        (text, datetime(2025, 3, day, 23, tzinfo=UTC), 1, 1, call([(0, text)], []))
        for day, text in days_and_texts
    ]
    return spark.createDataFrame(
        [*rows, ("lost", datetime(2025, 3, 1, tzinfo=UTC), 1, 1, None)],
        TABLES["recordings"],
    )


def test_upsert_replaces_all_rows_for_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=3, n_buckets=1)
    table.upsert(
        make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5))
    )
    table.upsert(
        make_key_value_df(spark, ("a", 6), (None, 7), (None, 8)),
        clear=make_key_value_df(spark, ("a", 0), ("b", 0)),
    )
    table.upsert(make_key_value_df(spark, ("a", 9)).withColumn("note", F.lit("new")))
    expected = [("a", 9, "new"), (None, 7, None), (None, 8, None), ("c", 5, None)]
    assert_rows(table.read(), expected)
    table.upsert(make_key_value_df(spark, ("b", 10)))
    assert_rows(table.read(), [*expected, ("b", 10, None)])
    assert len({path.split("/")[-3] for path in table.read().inputFiles()}) == 1


def test_upsert_writes_only_affected_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
    update_df = make_key_value_df(spark, ("7", -1))
    table.overwrite(
        make_key_value_df(spark, *((str(number), number) for number in range(100)))
    )
    files_before = read_folder_files(tmp_path)
    table.upsert(update_df.limit(0))
    assert read_folder_files(tmp_path) == files_before
    for _ in range(2):
        table.upsert(update_df)
    written_buckets = {
        path.split("/")[1]
        for path in read_folder_files(tmp_path).keys() - files_before.keys()
        if path.endswith(".parquet")
    }
    assert len(written_buckets) == 1 and written_buckets == {
        path.split("/")[-2] for path in table.read(near=update_df).inputFiles()
    }
    assert_rows(
        table.read(),
        [(str(number), -1 if number == 7 else number) for number in range(100)],
    )
    assert [folder.rpartition("/")[2] for folder in table.obsolete_folders()] == [
        *written_buckets
    ] * 3


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    assert not table.exists()
    table.overwrite(make_key_value_df(spark, ("a", 1)))
    failing_df = make_key_value_df(spark, ("a", 2), ("b", 0)).withColumn(
        "value", (F.lit(4) / F.col("value")).cast("int")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(failing_df)
    make_key_value_df(spark, ("a", 3)).write.parquet(str(tmp_path / "0000000007"))
    assert_rows(table.read(), [("a", 1)])
    table.upsert(make_key_value_df(spark, ("b", 2)))
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_transcribe_incremental(spark, data_dir):
    stereo_by_path = plain.load_readable_audio(data_dir, channels=2)
    expected = {}
    for row in plain.table(data_dir, "stored_results"):
        texts = (
            (plain.transcript(row, speaker) or {}).get("text")
            for speaker in plain.SIDES
        )
        expected[row["path"]] = (
            "kept",
            row["modification_time"],
            row["length"],
            *texts,
        )
    for row in plain.table(data_dir, "recordings"):
        existing, audio = expected.get(row["path"]), stereo_by_path.get(row["path"])
        if audio and (existing is None or row["modification_time"] > existing[1]):
            texts = (
                plain.transcribe_to_text(channel, audio.rate)
                for channel in audio.channels
            )
            expected[row["path"]] = (
                "updated" if existing else "inserted",
                row["modification_time"],
                row["length"],
                *texts,
            )
    assert_rows(
        transcribe_incremental(spark, data_dir),
        [(path, *row) for path, row in expected.items()],
    )


def test_transcribes_only_new_or_modified_recordings(spark, tmp_path):
    model = SpyModel(tmp_path / "heard")
    table = KeyedTable(spark, str(tmp_path / "results"), ["path"])
    transcribe_new_or_modified(
        recordings(spark, (1, "one"), (2, "two")), table, model, str(tmp_path / "bad")
    )
    files_before = read_folder_files(tmp_path / "results")
    transcribe_new_or_modified(
        recordings(spark, (1, "one"), (1, "two")), table, model, str(tmp_path / "bad")
    )
    assert (model.calls(), read_folder_files(tmp_path / "results")) == (4, files_before)
    transcribe_new_or_modified(
        recordings(spark, (1, "one"), (3, "two")), table, model, str(tmp_path / "bad")
    )
    assert (model.calls(), table.read().count()) == (6, 2)
    assert_rows(
        spark.read.parquet(str(tmp_path / "bad")).select("path", "status"),
        [("lost", "missing")],
    )


def test_merge_results_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    stored_df, reruns_df = (
        load_table(spark, awkward_dir, name)
        for name in ("stored_results", "rerun_results")
    )
    single_batch_table, multi_batch_table = (
        KeyedTable(spark, str(tmp_path / name), ["path"])
        for name in ("once", "batches")
    )
    is_later = F.col("result_id") >= 30
    for table, batches in (
        (single_batch_table, [reruns_df]),
        (
            multi_batch_table,
            [reruns_df.filter(is_later), reruns_df.filter(~is_later), reruns_df],
        ),
    ):
        table.overwrite(stored_df)
        for batch_df in batches:
            merge_results(batch_df, table)
    assert_rows(multi_batch_table.read(), single_batch_table.read().toArrow())


def test_refresh_segments_is_idempotent(spark, awkward_dir, tmp_path):
    stored_df, reruns_df = (
        load_table(spark, awkward_dir, name)
        for name in ("stored_results", "rerun_results")
    )
    table = KeyedTable(spark, str(tmp_path), ["path"])
    load_segments(stored_df, table)
    refresh_segments(reruns_df, stored_df, table)
    first_result = table.read().toArrow()
    refresh_segments(reruns_df, stored_df, table)
    assert_rows(table.read(), first_result)


def test_stale_rerun_is_ignored_even_if_latest_has_no_segments(spark, tmp_path):
    def make_reruns_df(result_id: int, **texts_by_path: list[str]):
        timestamp = datetime(2025, 3, result_id, tzinfo=UTC)
        transcripts = {
            path: json.dumps({"segments": [{"text": text} for text in texts]})
            for path, texts in texts_by_path.items()
        }
        rows = [
            (result_id, path, timestamp, 1, 1, None, timestamp, [transcript])
            for path, transcript in transcripts.items()
        ]
        return spark.createDataFrame(rows, TABLES["rerun_results"])

    stored_df = spark.createDataFrame([], TABLES["stored_results"])
    table = KeyedTable(spark, str(tmp_path), ["path"], max_changes=1, n_buckets=1)
    load_segments(stored_df, table)
    for batch_df in (
        make_reruns_df(2, a=["new"], b=[]),
        make_reruns_df(3, c=["other"]),
        make_reruns_df(1, a=["old"], b=["old"], d=["only"]),
    ):
        refresh_segments(batch_df, stored_df, table)
    assert_rows(
        table.read().select("path", "text"),
        [("a", "new"), ("c", "other"), ("d", "only")],
    )


def test_backfill_resumes_after_crash_and_reprocesses_selected_days(spark, tmp_path):
    backlog_df = recordings(spark, (1, "one"), (2, "two"), (3, "three"))
    output_path = str(tmp_path / "days")
    with pytest.raises(Exception, match="the model crashed"):
        backfill(
            backlog_df,
            output_path,
            SpyModel(tmp_path / "first", fatal_text="two"),
            days_per_step=1,
        )
    assert finished_days(output_path) == {date(2025, 3, 1)}

    model = SpyModel(tmp_path / "second")
    resumed_df = backfill(backlog_df, output_path, model).select(
        "path", F.day("file_day")
    )
    assert_rows(resumed_df, [("lost", 1), ("one", 1), ("two", 2), ("three", 3)])
    assert model.calls() == 4

    reprocessed_df = backfill(backlog_df, output_path, model, redo=[date(2025, 3, 2)])
    assert_rows(reprocessed_df.select("path"), zip(["lost", "one", "two", "three"]))
    assert model.calls() == 6


def test_backfill_keeps_paths_unique_when_files_change_between_runs(spark, tmp_path):
    unchanged = [(2, "stays"), (4, "same")]
    model = SpyModel(tmp_path / "heard")
    initial_df = recordings(
        spark, *unchanged, (2, "rewritten"), (3, "moved"), (3, "archived")
    )
    backfill(initial_df, f"{tmp_path}/days", ToneModel())
    updated_df = recordings(
        spark, *unchanged, (1, "late"), (5, "rewritten"), (5, "moved")
    )
    expected = [
        (1, "lost"),
        (1, "late"),
        (3, "archived"),
        (5, "rewritten"),
        (5, "moved"),
        *unchanged,
    ]
    assert_rows(
        backfill(updated_df, f"{tmp_path}/days", model).select(
            F.day("file_day"), "path"
        ),
        expected,
    )
    assert model.calls() == 2 * len(["late", "stays", "rewritten", "moved"])


def test_screening_routes_every_row_to_one_table(spark, awkward_dir, tmp_path):
    def read_partition(name: str, destination: str):
        return spark.read.parquet(str(tmp_path / name / f"destination={destination}"))

    recordings_df = load_table(spark, awkward_dir, "recordings")
    route_recordings(recordings_df, str(tmp_path / "audio"))
    accepted_df = read_partition("audio", "accepted")
    quarantine_df = read_partition("audio", "quarantine")
    assert_rows(
        accepted_df.union(quarantine_df).select(*recordings_df.columns),
        recordings_df.toArrow(),
    )
    assert (
        accepted_df.filter("status != 'ok'")
        .union(quarantine_df.filter("status = 'ok'"))
        .isEmpty()
    )

    route_segments(
        load_table(spark, awkward_dir, "call_segments"), str(tmp_path / "segments")
    )
    assert read_partition("segments", "clean").filter("verdict != 'ok'").isEmpty()
    assert read_partition("segments", "review").filter("verdict = 'ok'").isEmpty()

    route_results(
        load_table(spark, awkward_dir, "stored_results"),
        str(tmp_path / "sides"),
        str(tmp_path / "again"),
    )
    invalid_rows = read_partition("sides", "quarantine").collect()
    assert {row.status for row in invalid_rows} == {
        "missing",
        "malformed",
        "no_segments",
        "bad_times",
    }
    assert all(
        (row.raw_text is None) == (row.status == "missing") for row in invalid_rows
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "again")),
        {(row.path,) for row in invalid_rows},
    )

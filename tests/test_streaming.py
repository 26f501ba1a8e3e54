"""Streaming tests covering late data, duplicates, restarts and replay of an uncommitted micro-batch."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import pytest

from tests.support.awkward_tables import minutes_after_start
from tests.support.compare import assert_rows
from tests.support.probes import SpyModel, put_files
from tests.support.sound import call, synthesize_tone_speech
from twotrack.functions.paths import file_name
from twotrack.schemas import TABLES
from twotrack.sources.keyed_table import KeyedTable
from twotrack.streaming import results, segments, transcription, uploads
from twotrack.streaming.streams import read_table_stream


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest commit log entry to simulate a crash between writing and committing a batch."""
    last_batch_id = max(
        int(path.name)
        for path in (checkpoint / "commits").iterdir()
        if path.name.isdecimal()
    )
    for path in (checkpoint / "commits").iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


@pytest.fixture
def replay(spark, tmp_path) -> Callable:
    """Return a runner that appends each batch to the source tables, then runs ``start_query`` to completion.

    Each batch maps table names to rows. The first batch is processed twice because its commit is deleted.
    """

    def run(start_query: Callable, *batches: dict[str, list[tuple]]) -> None:
        for batch_index, batch in enumerate(batches):
            for table, rows in batch.items():
                batch_df = spark.createDataFrame(rows, TABLES[table])
                batch_df.write.mode("append").parquet(str(tmp_path / table))
            streams = (
                read_table_stream(spark, str(tmp_path / table), table)
                for table in batches[0]
            )
            start_query(
                *streams, checkpoint=str(tmp_path / "checkpoint"), state_partitions=2
            ).awaitTermination()
            if batch_index == 0:
                delete_last_commit(tmp_path / "checkpoint")

    return run


@pytest.fixture
def keyed_table(spark, tmp_path) -> Callable[..., KeyedTable]:
    return lambda *keys: KeyedTable(spark, str(tmp_path / "-".join(keys)), keys)


# All call data below is synthetic.
def result(
    result_id: int,
    path: str,
    modified_minute: float,
    *texts: str | None,
    run_minute: float = 0,
) -> tuple:
    transcripts = [
        text
        and json.dumps(
            {"text": text, "segments": [{"start": 0, "end": len(text), "text": text}]}
        )
        for text in texts
    ]
    return (
        result_id,
        path,
        minutes_after_start(modified_minute),
        1,
        1,
        None,
        minutes_after_start(run_minute),
        transcripts,
    )


def segment(
    segment_id: int,
    line_id: int | None,
    channel: str,
    start: float,
    text: str,
    logprob: float | None = None,
) -> tuple:
    trans = {"start": start, "end": start + 1.0, "text": text, "avg_logprob": logprob}
    return (segment_id, "call", line_id, minutes_after_start(0), channel, "en", trans)


def make_listing_row(
    path: str, modified_minute: float, listed_minute: float = 0
) -> tuple:
    return (
        path,
        1,
        minutes_after_start(modified_minute),
        minutes_after_start(listed_minute),
    )


def test_audio_stream_transcribes_each_file_once_regardless_of_age(spark, tmp_path):
    model = SpyModel(tmp_path / "heard")
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "out")

    def run_stream(checkpoint: str = "checkpoint") -> None:
        transcription.transcribe_audio_stream(
            spark, str(input_dir), output, str(tmp_path / checkpoint), model=model
        ).awaitTermination()

    assert transcription.read_conversation(spark, output).isEmpty()
    put_files(
        input_dir,
        {
            "new.wav": call([(0, "hello")], [(10, "hi")]),
            "broken.wav": b"no audio",
            "other.WAV": call([], []),
        },
    )
    run_stream()
    delete_last_commit(tmp_path / "checkpoint")
    put_files(input_dir, {"deep/old %20.wav": call([], [(0, "ancient")])})
    os.utime(input_dir / "deep/old %20.wav", (1000, 1000))
    run_stream()

    actual_df = transcription.read_conversation(spark, output).select(
        file_name("path"), "seq", "who", "text"
    )
    assert_rows(
        actual_df,
        [
            ("new.wav", 1, "right", "hi"),
            ("new.wav", 2, "left", "hello"),
            ("old %20.wav", 1, "right", "ancient"),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{output}/set_aside").select(file_name("path"), "error"),
        [("broken.wav", "not_wav")],
    )
    assert model.calls() == 4
    with pytest.raises(ValueError, match="another checkpoint"):
        run_stream("fresh")


def test_buffers_are_deduplicated_before_transcription(spark, tmp_path, replay):
    model = SpyModel(tmp_path / "heard")
    output = str(tmp_path / "captions")
    first, second, invalid = (
        (
            buffer_id,
            9,
            "left",
            1000 * buffer_id,
            rate,
            minutes_after_start(0),
            synthesize_tone_speech((20, text)).tobytes(),
        )
        for buffer_id, rate, text in ((1, 8000, "one"), (2, 8000, "two"), (3, 0, "bad"))
    )
    batches = (
        {"pcm_buffers": rows} for rows in ([second, second, invalid], [first, second])
    )
    replay(
        lambda buffers, **options: transcription.caption_buffers(
            buffers, output, model=model, **options
        ),
        *batches,
    )
    assert_rows(
        spark.read.parquet(output),
        [(1, 0, 9, "left", 1020, 1050, "one"), (2, 0, 9, "left", 2020, 2050, "two")],
    )
    assert model.calls() == 2


def test_appends_one_conversation_per_distinct_result(spark, tmp_path, replay):
    first = result(1, "a", 0, "hello", "hi")
    second = result(2, "a", 0, None, "again")
    output = str(tmp_path / "out")
    batches = ({"rerun_results": rows} for rows in ([first, first], [second, first]))
    replay(
        lambda stream, **options: results.append_conversations(
            stream, output, **options
        ),
        *batches,
    )
    actual_df = spark.read.parquet(output).select("result_id", "seq", "who", "text")
    assert_rows(
        actual_df,
        [(1, 1, "right", "hi"), (1, 2, "left", "hello"), (2, 1, "right", "again")],
    )


def test_upsert_ignores_stale_results_and_quarantines_invalid_ones(replay, keyed_table):
    target = keyed_table("path")
    quarantine = keyed_table("result_id")
    invalid = result(9, "a", 99, "only left")
    replay(
        lambda stream, **options: results.upsert_latest_results(
            stream, target, quarantine, **options
        ),
        {
            "rerun_results": [
                result(1, "a", 5, "l", "r"),
                result(2, "b", 5, "l", "r"),
                invalid,
            ]
        },
        {
            "rerun_results": [
                result(3, "a", 4, "l", "r", run_minute=60),
                result(4, "b", 5, "l", "r"),
                invalid,
            ]
        },
    )
    assert_rows(target.read().select("path", "result_id"), [("a", 1), ("b", 4)])
    assert_rows(quarantine.read().select("result_id"), [(9,)])


def test_late_segments_update_hourly_aggregates(replay, keyed_table):
    hourly_stats = keyed_table(*segments.HOUR_KEYS)
    early_segment = segment(1, None, "left", 0.0, "a", -2.0)
    replay(
        lambda stream, **options: segments.track_line_quality(
            stream, hourly_stats, **options
        ),
        {
            "call_segments": [
                early_segment,
                segment(2, 7, "left", 900_000.0, "b", float("nan")),
            ]
        },
        {
            "call_segments": [
                early_segment,
                segment(3, None, "left", 1799.999, "c", float("-inf")),
                segment(4, 7, "left", -1.0, "d"),
            ]
        },
    )
    assert_rows(
        hourly_stats.read(),
        [
            (None, minutes_after_start(-30), 2, 2000, 2, -2.0),
            (7, minutes_after_start(14_970), 1, 1000, 0, None),
        ],
    )


def test_phrase_alert_reports_earliest_match_when_it_arrives_late(
    spark, replay, keyed_table
):
    phrases_df = spark.createDataFrame(
        [(1, "No, no"), (2, "no way"), (3, "?")], TABLES["watch_phrases"]
    )
    alerts = keyed_table(*segments.ALERT_KEYS)
    later_segment = segment(1, 1, "left", 9.0, "no no no")
    replay(
        lambda stream, **options: segments.track_phrase_alerts(
            stream, phrases_df, alerts, **options
        ),
        {
            "call_segments": [
                later_segment,
                segment(2, 1, "left", 0.0, "piano way, no nonsense"),
            ]
        },
        {"call_segments": [later_segment, segment(3, 1, "right", 2.0, "NO! No way.")]},
    )
    assert_rows(
        alerts.read(), [("call", 1, 2, 2000, "right"), ("call", 2, 1, 2000, "right")]
    )


def test_late_upload_merges_adjacent_sessions(replay, keyed_table):
    periods = keyed_table(*uploads.PERIOD_KEYS)
    replay(
        lambda stream, **options: uploads.track_uploads(stream, periods, **options),
        {
            "folder_listing": [
                make_listing_row("a/1.wav", 1),
                make_listing_row("a/2.wav", 59),
                make_listing_row("a/3.wav", 89),
                make_listing_row("4.wav", 1),
            ]
        },
        {
            "folder_listing": [
                make_listing_row("a/1.wav", 30),
                make_listing_row("a/2.wav", 59, 500),
                make_listing_row("a/5.txt", 70),
            ]
        },
    )
    expected = [
        ("a/", minutes_after_start(1), minutes_after_start(59), 3),
        ("a/", minutes_after_start(89), minutes_after_start(89), 1),
        ("", minutes_after_start(1), minutes_after_start(1), 1),
    ]
    assert_rows(uploads.sessionize_uploads(periods.read()), expected)


def test_results_join_listings_regardless_of_arrival_order(replay, keyed_table):
    status = keyed_table(*uploads.UPLOAD_KEYS)
    replay(
        lambda *streams, **options: uploads.track_transcription_lag(
            *streams, status, **options
        ),
        {
            "folder_listing": [
                make_listing_row("a.wav", 0, 9),
                make_listing_row("a.wav", 1, 9),
            ],
            "rerun_results": [
                result(1, "b.wav", 0, run_minute=-0.025),
                result(2, "unlisted.wav", 0),
            ],
        },
        {
            "folder_listing": [
                make_listing_row("a.wav", 0, 2),
                make_listing_row("b.wav", 0, 3),
            ],
            "rerun_results": [
                result(3, "a.wav", 0, run_minute=7),
                result(4, "a.wav", 0, run_minute=5),
            ],
        },
    )
    expected = [
        (
            "a.wav",
            minutes_after_start(0),
            minutes_after_start(2),
            minutes_after_start(5),
            300.0,
        ),
        ("a.wav", minutes_after_start(1), minutes_after_start(9), None, None),
        (
            "b.wav",
            minutes_after_start(0),
            minutes_after_start(3),
            minutes_after_start(-0.025),
            -1.5,
        ),
    ]
    assert_rows(status.read(), expected)


def test_stream_uses_rocksdb_and_preserves_session_config(spark, tmp_path, replay):
    original_conf = spark.conf.getAll
    replay(
        lambda stream, **options: results.append_conversations(
            stream, str(tmp_path / "out"), **options
        ),
        {"rerun_results": [result(1, "a", 0)]},
    )
    assert spark.conf.getAll == original_conf
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    )

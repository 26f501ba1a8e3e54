"""Integration tests that run the main jobs against folders on disk."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import brute_force as plain
from tests.support.awkward_tables import audio_files
from tests.support.compare import assert_rows
from tests.support.probes import SpyModel, read_folder_files, put_files
from tests.support.sound import call, synthesize_tone_speech, telephone_call, wav_file
from twotrack.functions.speech import register_sql_functions
from twotrack.models import ToneModel, save_model
from twotrack.operators.listings import folder_totals
from twotrack.operators.results import conversation, explode_segments, with_json_pairs
from twotrack.plans import transcribe
from twotrack.plans.audio_files import split_and_trim_folder
from twotrack.sources.folders import (
    count_recordings,
    list_audio,
    list_audio_on_executors,
    relative_path,
    scan_audio,
)
from twotrack.sources.tables import overwrite_table
from twotrack.streaming.transcription import read_conversation, transcribe_audio_stream

FILES = audio_files()
VISIBLE = {
    name: content
    for name, content in FILES.items()
    if content and name.rpartition("/")[2][0] not in "_."
}
SCANNED = {
    name: plain.inspect_wav(content)
    for name, content in VISIBLE.items()
    if name.endswith(".wav")
}
READABLE = {
    name: audio
    for name, audio in SCANNED.items()
    if isinstance(audio, plain.DecodedAudio)
}
STEREO = {name: audio for name, audio in READABLE.items() if len(audio.channels) == 2}

# A synthetic call in which the right speaker says 'mm' in the middle of the left speaker's sentence.
INTERJECTION_CALL = call([(0, "a long sentence")], [(50, "mm"), (200, "yes")])


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return put_files(tmp_path_factory.mktemp("calls") / "with space", FILES)


def with_relative_paths(df, folder):
    return df.withColumn("path", relative_path("path", folder))


def test_scan_glob_matches_file_names_only_and_is_case_sensitive(spark, folder):
    matching_files = {
        name: data
        for name, data in VISIBLE.items()
        if name in SCANNED and name.rpartition("/")[2][:2] == "48"
    }
    result_df = with_relative_paths(
        scan_audio(spark, folder, "48*.wav"), folder
    ).select("path", "length", "content")
    assert_rows(
        result_df,
        [(name, len(content), content) for name, content in matching_files.items()],
    )
    assert scan_audio(spark, folder, "*.flac").isEmpty()
    assert_rows(count_recordings(spark, folder), [(len(SCANNED),)])


def test_folder_totals_are_not_recursive(spark, folder):
    totals_df = folder_totals(
        with_relative_paths(list_audio(spark, folder), folder)
    ).drop("newest")
    expected = []
    for parent in {name.rpartition("/")[0] for name in VISIBLE}:
        names = [name for name in VISIBLE if name.rpartition("/")[0] == parent]
        n_wav = sum(name in SCANNED for name in names)
        total_bytes = sum(len(VISIBLE[name]) for name in names)
        expected.append((f"{parent}/", len(names), n_wav, total_bytes))
    assert_rows(totals_df, expected)


def test_transcribe_folder_runs_model_once_per_channel_and_overwrites_table(
    spark, folder, tmp_path
):
    model = SpyModel(tmp_path / "heard")
    output = str(tmp_path / "results")
    spark.range(3).write.parquet(output)
    run = transcribe.transcribe_folder(spark, folder, output, model=model)

    expected = {
        name: ("mono" if name in READABLE else "unreadable", *[None] * 4)
        for name in SCANNED
    }
    for name, audio in STEREO.items():
        segment_counts = (
            len(plain.transcribe_tones(channel, audio.rate))
            for channel in audio.channels
        )
        expected[name] = (
            "ok",
            *segment_counts,
            *(
                plain.transcribe_to_text(channel, audio.rate)
                for channel in audio.channels
            ),
        )
    result_df = with_relative_paths(run.by_file(), folder).drop("modification_time")
    assert_rows(
        result_df, [(name, len(FILES[name]), *row) for name, row in expected.items()]
    )
    assert (run.n_files, model.calls()) == (len(SCANNED), 2 * len(STEREO))
    stored_df = spark.read.parquet(output)
    assert not {"id", "content"} & set(stored_df.columns)
    assert stored_df.filter(F.col("error").isNotNull()).count() == len(SCANNED) - len(
        STEREO
    )


def test_results_include_all_segment_fields_as_structs_or_json(spark, tmp_path):
    content = call([(120, "é")], [])
    source = put_files(tmp_path / "calls", {"one.wav": content})
    run = transcribe.transcribe_folder(
        spark, source, str(tmp_path / "out"), model=ToneModel(), keep_audio=True
    )
    expected = [
        (
            content,
            "left",
            0,
            "und",
            0,
            12,
            0.12,
            0.14,
            "é",
            [195, 169],
            0.0,
            -0.25,
            1.5,
            0.125,
        )
    ]
    for stored_df in (run.results, with_json_pairs(run.results)):
        assert_rows(explode_segments(stored_df, "content"), expected)


def test_refuses_to_overwrite_non_table_path(spark, tmp_path):
    source = put_files(tmp_path, {"one.wav": INTERJECTION_CALL})
    for output in (source, f"{source}/one.wav"):
        with pytest.raises(ValueError, match="no part of a table"):
            transcribe.transcribe_folder(spark, source, output, model=ToneModel())
    assert read_folder_files(tmp_path) == {"one.wav": INTERJECTION_CALL}


@pytest.mark.parametrize(
    "name", ["day=2025-03-01/a.wav", "day=1/line=2/a.mp3", "part-00001.wav"]
)
def test_recordings_are_not_mistaken_for_partitions(spark, tmp_path, name):
    with pytest.raises(ValueError, match="no part of a table"):
        overwrite_table(spark.range(1), put_files(tmp_path, {name: INTERJECTION_CALL}))


def test_executor_listing_matches_spark_listing(spark, folder):
    assert_rows(
        list_audio_on_executors(spark, folder, "*.wav"),
        list_audio(spark, folder, "*.wav").toArrow(),
    )


def test_overwritten_model_is_used_by_next_run(spark, tmp_path):
    source = put_files(tmp_path / "calls", {"one.wav": INTERJECTION_CALL})
    uri = str(tmp_path / "model")
    register_sql_functions(
        spark, ToneModel(), stored_model := save_model(ToneModel(), uri)
    )
    for model, n_segments in ((ToneModel(0.05, "en"), 3), (ToneModel(0.9, "es"), 0)):
        save_model(model, uri)
        run = transcribe.transcribe_folder_with_model(
            spark, source, f"{tmp_path}/results", uri
        )
        sql_df = spark.sql(
            "SELECT get_json_object(transcribe_from_model(?)[0], '$.language')",
            [f"{source}/one.wav"],
        )
        assert_rows(run.by_side().select("lang").union(sql_df), [(model.language,)] * 3)
        assert (
            transcribe.folder_to_conversation(
                spark, source, f"{tmp_path}/out", model=stored_model
            ).count()
            == n_segments
        )


def test_transcribes_g711_calls_from_bytes_paths_and_stream(spark, tmp_path):
    calls = {
        f"{codec}.wav": telephone_call([(0, "hello")], [(100, codec)], codec)
        for codec in ("mulaw", "alaw")
    }
    source = put_files(tmp_path / "calls", calls)
    output = str(tmp_path / "out")
    expected = [(1, "left", "hello")] * 2 + [
        (2, "right", "mulaw"),
        (2, "right", "alaw"),
    ]
    assert transcribe.folder_to_conversation(
        spark, source, output, model=ToneModel()
    ).isEmpty()
    with pytest.raises(Exception, match="unsupported"):
        transcribe.folder_to_conversation(
            spark, source, output, model=ToneModel(), strict=True
        )
    for options in (
        {},
        {"files_per_task": 1, "keep_audio": True},
        {"files_per_task": 1},
    ):
        result_df = transcribe.folder_to_conversation(
            spark, source, output, model=ToneModel(), any_format=True, **options
        )
        assert_rows(result_df.select("seq", "who", "text"), expected)
        assert ("content" in spark.read.parquet(f"{output}/results").columns) == (
            "keep_audio" in options
        )
    stream_paths = (f"{tmp_path}/live", f"{tmp_path}/checkpoint")
    transcribe_audio_stream(
        spark, source, *stream_paths, model=ToneModel(), any_format=True
    ).awaitTermination()
    assert_rows(
        read_conversation(spark, stream_paths[0]).select("seq", "who", "text"), expected
    )


def test_every_listed_path_appears_in_output(spark, tmp_path):
    contents = {
        "a b%20+.ul": telephone_call([(0, "hi")], [], "mulaw"),
        "mono": wav_file(synthesize_tone_speech((0, "hi"))),
        "silent": wav_file([0], [0]),
        "unreadable": b"",
        "missing": None,
    }
    source = put_files(tmp_path / "calls", contents)
    first_path, *other_paths = (f"{source}/{name}" for name in contents)
    uri = Path(first_path).as_uri()
    files_df = spark.createDataFrame(zip([uri, uri, *other_paths]), "path string")
    result_df = transcribe.files_to_conversation(
        files_df, f"{tmp_path}/out", ToneModel(), keep_audio=True, table_format="orc"
    )
    placeholder_rows = zip(
        other_paths, [0] * 4, list(contents)[1:], ["pcm", "pcm", None, None], [None] * 4
    )
    assert_rows(
        result_df.drop("who", "start_s", "end_s"),
        [(uri, 1, "ok", "mulaw", "hi"), *placeholder_rows],
    )
    assert_rows(
        spark.read.orc(f"{tmp_path}/out/results").select("content"),
        zip(contents.values()),
    )


def test_listed_paths_accept_uris_and_local_paths(spark, tmp_path):
    source = put_files(tmp_path, {"one %20.wav": call([(0, "hi")], [])})
    listing_df = (
        list_audio(spark, source)
        .select("path")
        .union(spark.createDataFrame([(f"{source}/one %20.wav",)]))
    )
    result_df = transcribe.transcribe_listed_paths(
        listing_df, model=ToneModel(), strict=True
    )
    assert_rows(result_df.select("status", "text"), [("ok", "hi")] * 2)


def test_strict_mode_fails_on_invalid_file_and_preserves_existing_table(
    spark, tmp_path
):
    source = put_files(
        tmp_path / "calls",
        {
            "good.wav": INTERJECTION_CALL,
            "mono.wav": wav_file(synthesize_tone_speech((0, "hi"))),
        },
    )
    spark.range(1).write.parquet(str(tmp_path / "out"))
    with pytest.raises(Exception, match="a mono recording has no left channel"):
        transcribe.transcribe_folder(
            spark, source, str(tmp_path / "out"), model=ToneModel(), strict=True
        )
    assert_rows(spark.read.parquet(str(tmp_path / "out")), [(0,)])


def test_stored_model_is_loaded_by_uri(spark, folder, tmp_path):
    store, output, quarantine_path = (
        str(tmp_path / name) for name in ("models", "results", "bad")
    )
    save_model(ToneModel(0.12, "de"), "runs:/1/model", store)
    run = transcribe.transcribe_folder_with_model(
        spark, folder, output, "runs:/1/model", store=store, set_aside=quarantine_path
    )
    expected = [
        (
            name,
            side,
            "runs:/1/model",
            "de",
            len(plain.transcribe_tones(channel, audio.rate, 0.12)),
            plain.transcribe_to_text(channel, audio.rate, 0.12),
        )
        for name, audio in STEREO.items()
        for side, channel in audio.named.items()
    ]
    with pytest.raises(LookupError, match="runs:/2/model"):
        transcribe.transcribe_folder_with_model(
            spark, folder, output, "runs:/2/model", store=store
        )
    assert_rows(with_relative_paths(run.by_side(), folder), expected)
    assert_rows(
        with_relative_paths(spark.read.parquet(quarantine_path), folder).select("path"),
        zip(SCANNED.keys() - STEREO.keys()),
    )


def test_folder_to_conversation_orders_segments(spark, folder, tmp_path):
    result_df = transcribe.folder_to_conversation(
        spark, folder, str(tmp_path), model=ToneModel()
    )
    expected = [
        (name, *row)
        for name, audio in STEREO.items()
        for row in plain.transcribe_conversation(audio)
    ]
    assert_rows(with_relative_paths(result_df, folder), expected)
    assert spark.read.parquet(str(tmp_path / "set_aside")).dropna().count() == len(
        SCANNED
    ) - len(STEREO)
    rebuilt_df = transcribe.rebuild_conversation(
        spark, str(tmp_path / "results"), str(tmp_path / "again")
    )
    assert_rows(with_relative_paths(rebuilt_df, folder), expected)
    from_json_df = conversation(
        with_json_pairs(spark.read.parquet(str(tmp_path / "results"))), "path"
    )
    assert_rows(with_relative_paths(from_json_df, folder), expected)


def test_rerun_skips_transcription_until_folder_changes(spark, tmp_path):
    model = SpyModel(tmp_path / "heard")
    source = put_files(tmp_path / "calls", {"one.wav": INTERJECTION_CALL})
    for _ in range(2):
        result_df = transcribe.folder_to_conversation(
            spark, source, str(tmp_path / "out"), model=model
        )
        assert_rows(
            result_df.select("seq", "text"),
            [(1, "mm"), (2, "a long sentence"), (3, "yes")],
        )
        assert model.calls() == 2
    put_files(tmp_path / "calls", {"one.wav": call([(0, "new")], [])})
    assert_rows(
        transcribe.folder_to_conversation(
            spark, source, str(tmp_path / "out"), model=model
        ).select("text"),
        [("new",)],
    )


def test_listed_paths_resolve_within_dbfs_mount(spark, folder):
    invalid_paths = [
        "dbfs:/gone.wav",
        "dbfs:/b/../a/480.wav",
        f"file:{folder}/a/480.wav",
        "dbfs:/x/dbfs:/a/480.wav",
    ]
    invalid_paths += [
        f"dbfs:/{'é' * 300}.wav",
        "dbfs:/a/480.wav/inside.wav",
        "dbfs:/\0.wav",
    ]
    listing_df = spark.createDataFrame(
        zip([f"dbfs:/{name}" for name in FILES] * 2 + invalid_paths), "path string"
    )
    expected = {path: ("missing", None, None) for path in invalid_paths}
    for name, content in FILES.items():
        audio = plain.inspect_wav(content)
        if name.endswith(".wav") and isinstance(audio, str):
            expected[f"dbfs:/{name}"] = (
                "missing" if content is None else "unreadable",
                None,
                None,
            )
        elif name.endswith(".wav"):
            expected[f"dbfs:/{name}"] = (
                "ok",
                len(plain.transcribe_tones(audio.mix, audio.rate)),
                plain.transcribe_to_text(audio.mix, audio.rate),
            )

    start_time = datetime.now(UTC)
    result_df = transcribe.transcribe_listed_paths(
        listing_df, model=ToneModel(), confine_to=folder
    )
    started_during_run = F.col("started_at").between(start_time, datetime.now(UTC))
    assert_rows(
        result_df.select(
            "path", "local_path", "status", "n_segments", "text", started_during_run
        ),
        [
            (path, path.replace("dbfs:", "/dbfs"), *row, True)
            for path, row in expected.items()
        ],
    )


def test_split_and_trim_is_idempotent(spark, folder, tmp_path):
    expected, expected_names = [], set()
    for name, audio in READABLE.items():
        variants = {
            side: [channel] for side, channel in audio.named.items() if side != "mono"
        }
        for variant, channels in (
            variants
            | {"trimmed": [channel[10 * audio.rate :] for channel in audio.channels]}
        ).items():
            expected_names.add(
                output_name := f"{name.removesuffix('.wav')}_{variant}.wav"
            )
            metadata = (len(channels), audio.rate, len(channels[0]))
            expected.append(
                (
                    name,
                    variant,
                    output_name.rpartition("/")[2],
                    *metadata,
                    plain.digest(*channels),
                )
            )
    for _ in range(2):
        result_df = split_and_trim_folder(
            spark, folder + "/", str(tmp_path / "out"), str(tmp_path / "bad")
        )
        assert_rows(with_relative_paths(result_df, folder), expected)
        assert set(read_folder_files(tmp_path / "out")) == expected_names
    expected_errors = [
        (name, error) for name, error in SCANNED.items() if name not in READABLE
    ]
    assert_rows(
        with_relative_paths(spark.read.parquet(str(tmp_path / "bad")), folder),
        expected_errors,
    )

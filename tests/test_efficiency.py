"""Tests that jobs avoid redundant model calls and that their query plans stay scalable."""

import re
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import brute_force as plain
from tests.support.probes import SpyModel
from tests.support.shuffles import measure_shuffle_bytes
from tests.support.sound import synthesize_tone_speech, wav_file
from twotrack.audio import wav
from twotrack.cli import get_reports
from twotrack.models import TONES
from twotrack.operators import recordings as audio_operators
from twotrack.operators import transcription
from twotrack.plans import escalation
from twotrack.plans.audio_files import cut_phrase_clips
from twotrack.plans.upserts import transcribe_new_or_modified
from twotrack.schemas import TABLES
from twotrack.sources.keyed_table import KeyedTable
from twotrack.sources.tables import load_table

REPORTS = get_reports(for_tones=True)


@pytest.fixture
def recordings(spark, awkward_dir) -> DataFrame:
    return load_table(spark, awkward_dir, "recordings")


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_pattern: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_pattern}", plan, re.MULTILINE))


def test_single_channel_runs_model_once_per_recording(
    recordings, awkward_dir, tmp_path
):
    model = SpyModel(tmp_path)
    transcription.channel_segments(recordings, model, "left").filter(
        F.col("text") != ""
    ).collect()
    assert model.calls() == len(plain.load_readable_audio(awkward_dir, channels=2))


def test_duplicate_recordings_are_transcribed_once(recordings, awkward_dir, tmp_path):
    model = SpyModel(tmp_path)
    stereo = plain.load_readable_audio(awkward_dir, channels=2)
    transcription.transcribe_deduplicated(recordings, model).collect()
    unique_contents = {
        row["content"]
        for row in plain.table(awkward_dir, "recordings")
        if row["path"] in stereo
    }
    assert model.calls() == 2 * len(unique_contents) < 2 * len(stereo)


def test_chunks_exceed_max_length_only_for_continuous_speech(recordings, tmp_path):
    model = SpyModel(tmp_path)
    transcription.transcribe_in_chunks(recordings, model).collect()
    assert [length / 16000 for length in model.lengths() if length > 30 * 16000] == [31]


@pytest.mark.parametrize("name", ["copies", "due", "clips", "pieces"])
def test_shuffles_only_duplicate_pending_or_split_audio(spark, tmp_path, name):
    # Low-level noise makes the synthetic calls incompressible. Only the first is duplicated, pending, watchlisted or long.
    noise = np.random.default_rng(0).integers(-500, 500, (41, 8000))
    modified_at = datetime(2025, 3, 1, tzinfo=UTC)
    first_call = wav_file(
        synthesize_tone_speech((0, "cancel"), (1500, "later"), length_ms=2000)
        + noise[:2].ravel(),
        noise[0],
    )
    contents = [
        first_call,
        first_call,
        *(
            wav_file(
                synthesize_tone_speech((0, "hi"), length_ms=1000) + samples,
                samples[::-1],
            )
            for samples in noise[2:]
        ),
    ]
    rows = [
        (f"{i}.wav", modified_at, len(content), 1, content)
        for i, content in enumerate(contents)
    ]
    calls_df = spark.createDataFrame(rows, TABLES["recordings"])
    table = KeyedTable(spark, f"{tmp_path}/known", ["path"])
    table.overwrite(calls_df.filter("path != '0.wav'").drop("content"))
    phrases_df = spark.createDataFrame([(1, "cancel")], TABLES["watch_phrases"])
    jobs = {
        "copies": lambda: transcription.transcribe_deduplicated(
            calls_df, TONES
        ).collect(),
        "due": lambda: transcribe_new_or_modified(
            calls_df, table, TONES, f"{tmp_path}/bad"
        ),
        "clips": lambda: cut_phrase_clips(
            calls_df, phrases_df, TONES, f"{tmp_path}/clips"
        ).collect(),
        "pieces": lambda: transcription.transcribe_in_chunks(
            calls_df, TONES, max_piece_s=1
        ).collect(),
    }
    assert 0 < measure_shuffle_bytes(spark, jobs[name]) < 0.1 * sum(map(len, contents))


@pytest.mark.parametrize(
    "module, build",
    [
        (audio_operators, audio_operators.side_waveforms),
        (audio_operators, lambda df: audio_operators.trimmed_copies(df, [0, 5, 10])),
        (
            escalation,
            lambda df: escalation._transcribe_channels(
                df, TONES, 0.01, keep_audio=True
            ),
        ),
    ],
)
def test_file_is_decoded_once_for_all_output_rows(
    recordings, monkeypatch, module, build
):
    decode_calls, original_decode = [], wav.decode
    row = {
        "path": "one.wav",
        "content": wav_file(
            synthesize_tone_speech((0, "left")), synthesize_tone_speech((0, "right"))
        ),
    }
    monkeypatch.setattr(
        wav,
        "decode",
        lambda container: decode_calls.append(container) or original_decode(container),
    )
    monkeypatch.setattr(
        module, "map_rows", lambda df, function, schema: list(function(iter([row])))
    )
    assert len(build(recordings)) > len(decode_calls) == 1


@pytest.mark.parametrize(
    "name",
    [
        "decode_audio",
        "decode_channel",
        "resample_audio",
        "trim_variants",
        "transcribe_waveform",
        "sql_functions",
    ],
)
def test_audio_is_serialized_to_python_once(spark, awkward_dir, plan_of, name):
    assert (
        count_plan_nodes(
            plan_of(REPORTS[name](spark, awkward_dir)), "(ArrowEvalPython|MapInArrow)"
        )
        == 1
    )


@pytest.mark.parametrize("name", ["rebuild_conversation", "parse_transcript"])
def test_stored_results_are_parsed_once_without_python_or_shuffle(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(REPORTS[name](spark, awkward_dir))
    assert (
        count_plan_nodes(plan, "Scan"),
        count_plan_nodes(plan, "Exchange"),
        plan.count("from_json"),
        "Python" in plan,
    ) == (1, 0, 2, False)


@pytest.mark.parametrize(
    "name",
    [
        "order_conversation",
        "conversation_turns",
        "talk_time_by_call",
        "dead_air",
        "repetition_loops",
        "spot_phrases",
    ],
)
def test_per_call_reports_shuffle_once_and_prune_tokens_field(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(REPORTS[name](spark, awkward_dir))
    assert count_plan_nodes(plan, "Exchange") == 1 and "tokens" not in plan


@pytest.mark.parametrize("name", ["interruptions", "review_sample"])
def test_self_join_reuses_exchange(spark, awkward_dir, plan_of, name):
    df = REPORTS[name](spark, awkward_dir)
    df.collect()
    assert count_plan_nodes(plan_of(df), "ReusedExchange") == 1


@pytest.mark.parametrize(
    "name",
    ["rerun_candidates", "review_sample", "search_calls", "transcription_backlog"],
)
def test_top_n_per_group_is_applied_before_shuffle(spark, awkward_dir, plan_of, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(REPORTS[name](spark, awkward_dir))
    )

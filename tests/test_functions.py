"""Unit tests for the column and SQL functions."""

import json

import pytest
from pyspark.sql import functions as F

from tests.support import brute_force as plain
from tests.support.compare import assert_rows
from tests.support.probes import put_files
from tests.support.sound import call, chunk, format_chunk, riff, wav_file
from twotrack.audio.codecs import MU_LAW
from twotrack.functions.audio import decode_waveform, transcode, trim_start
from twotrack.functions.files import resolve_location
from twotrack.functions.paths import unique_stem
from twotrack.functions.speech import (
    register_sql_functions,
    transcribe,
    transcribe_samples,
)
from twotrack.functions.transcripts import transcript_from_json
from twotrack.models import TONES
from twotrack.operators.recordings import trimmed_copies
from twotrack.operators.results import conversation
from twotrack.operators.transcription import transcribe_recordings
from twotrack.schemas import SEGMENT_FIELDS
from twotrack.sources.files import list_files
from twotrack.storage import is_safe_relative_path

# A synthetic stereo call.
CALL = call([(0, "left")], [(100, "right")])


@pytest.fixture
def one_call(spark, tmp_path):
    path = put_files(tmp_path, {"a.wav": CALL}) + "/a.wav"
    return spark.createDataFrame([(path, CALL)], "path string, content binary")


def test_bytes_and_path_decode_to_same_waveform(one_call):
    from_bytes, from_path = one_call.select(
        decode_waveform("content", "right"), decode_waveform("path", "right")
    ).first()
    assert from_bytes == from_path and from_bytes.sample_rate == 8000
    assert from_bytes.samples == (plain.inspect_wav(CALL).channels[1] / 32768).tolist()


def test_transcribes_externally_decoded_samples(spark):
    waveform = (8000, (plain.inspect_wav(CALL).channels[1] / 32768).tolist())
    df = spark.createDataFrame(
        [(waveform,), (None,)],
        "waveform struct<sample_rate: int, samples: array<double>>",
    )
    assert_rows(
        df.select(transcribe_samples("waveform", TONES)["text"]), [("right",), (None,)]
    )


def test_transcribes_paths_from_executor_listing(spark, tmp_path):
    folder = put_files(tmp_path, {"deep/a.wav": CALL})
    files_df = list_files(spark, folder).withColumn(
        "content", resolve_location(folder, "name")
    )
    result_df = conversation(transcribe_recordings(files_df, TONES), "name").select(
        "name", "seq", "text"
    )
    assert_rows(result_df, [("deep/a.wav", 1, "left"), ("deep/a.wav", 2, "right")])


def test_transcode_returns_pcm_wav_or_error_status(spark):
    mulaw_wav = riff(format_chunk(2, 8000, 8, MU_LAW), chunk(b"data", b"\xfe\x7e"))
    files_df = spark.createDataFrame(zip([mulaw_wav, b"", None]), "content binary")
    result_df = files_df.select(transcode("content").alias("pcm"))
    expected = [
        ("ok", "mulaw", wav_file([8], [-8])),
        ("unreadable", None, None),
        ("missing", None, None),
    ]
    assert_rows(result_df.select("pcm.status", "pcm.codec", "pcm.content"), expected)


def test_sql_functions_return_full_transcripts(spark, one_call):
    register_sql_functions(spark, TONES)
    mix_json, channel_jsons = spark.sql(
        "SELECT transcribe_udf(path), transcribe_lr(content) FROM {calls}",
        calls=one_call,
    ).first()
    assert [
        json.loads(document)["text"] for document in (mix_json, *channel_jsons)
    ] == ["left right", "left", "right"]
    assert list(json.loads(mix_json)["segments"][0]) == list(SEGMENT_FIELDS)


def test_rejects_invalid_arguments(one_call):
    with pytest.raises(ValueError, match="negative"):
        trimmed_copies(one_call, [0, -1])
    with pytest.raises(Exception, match="negative"):
        one_call.select(trim_start("content", -F.length("path"))).collect()
    with pytest.raises(ValueError, match="centre"):
        transcribe("content", TONES, ["left", "centre"])
    with pytest.raises(ValueError, match="positive"):
        decode_waveform("content", sample_rate=0)
    with pytest.raises(Exception, match="not_wav"):
        one_call.select(
            decode_waveform(F.col("path").cast("binary"), strict=True)
        ).collect()


def test_transcript_from_json_requires_single_well_formed_object(spark):
    # Some of these JSON documents are intentionally malformed.
    expected_by_document = {
        ' {"text": "a"}\n': "a",
        '{"segments": [{"id": "wrong type", "start": NaN}], "text": "a"}': "a",
        '{"text": "a"}}': None,
        '{"text": "a"}{"text": "b"}': None,
        '{"text": "a", "segments": [{"id": tru}]}': None,
        '{"text": "a", "segments": [{"id": 1}': None,
        '{"text": "a",}': None,
        '"a"': None,
        "null": None,
        '[{"text": "a"}]': None,
        '{"text": "a", "segments": []}, "language": "en"': None,
        '{"text": "a"}, {"text": "b"}': None,
        '{"text": "a"}, {"seal": 1}]}': None,
        '{"text": "a"}], "parts": [{"text": "b"}': None,
        '{"seal": "an unknown key", "text": "a"}': "a",
    }
    df = spark.createDataFrame(zip(expected_by_document), "document string")
    assert_rows(
        df.select("document", transcript_from_json("document")["text"]),
        expected_by_document.items(),
    )


def test_unique_stem_prevents_collisions_and_path_traversal(spark):
    paths = [
        "a.wav",
        "A.wav",
        "a",
        "x/a.wav",
        "a b.wav",
        "a+b.wav",
        "../..",
        "",
        "é" * 500,
    ]
    stems = [
        stem
        for (stem,) in spark.createDataFrame(zip(paths), "path string")
        .select(unique_stem("path"))
        .collect()
    ]
    assert len({stem.lower() for stem in stems}) == len(paths)
    assert all(
        is_safe_relative_path(stem) and stem.isascii() and len(stem) < 200
        for stem in stems
    )

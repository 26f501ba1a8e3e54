"""Tests for transcription reports against an independent reference resampler and tone decoder."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import brute_force as plain
from tests.support.compare import assert_rows
from tests.support.probes import read_folder_files
from tests.support.sound import synthesize_tone_speech, wav_file
from twotrack.models import ToneModel
from twotrack.operators.results import conversation
from twotrack.operators.speakers import mono_conversations
from twotrack.plans.escalation import doubt
from twotrack.plans.redaction import mute_numbers
from twotrack.queries import tone_speech
from twotrack.queries.transcription import transcribe_one_side
from twotrack.sources.tables import load_table


def numbered(samples, rate) -> list[tuple]:
    segments = plain.transcribe_tones(samples, rate)
    return [
        (seg_id, start / 1000, end / 1000, text)
        for seg_id, (start, end, text) in enumerate(segments)
    ]


def test_transcribe_mix(spark, data_dir):
    expected = [
        (path, *row)
        for path, audio in plain.load_readable_audio(data_dir).items()
        for row in numbered(audio.mix, audio.rate)
    ]
    assert_rows(tone_speech.transcribe_mix(spark, data_dir), expected)


def test_transcribe_one_side(spark, data_dir):
    for channel in plain.SIDES:
        expected = [
            (path, seg_id, channel, *segment)
            for path, audio in plain.load_readable_audio(data_dir, channels=2).items()
            for seg_id, *segment in numbered(audio.named[channel], audio.rate)
        ]
        assert_rows(
            transcribe_one_side(spark, data_dir, ToneModel(), channel), expected
        )


def test_stereo_results_reconstruct_conversation(spark, data_dir):
    results_df = tone_speech.transcribe_stereo(spark, data_dir)
    assert results_df.dtypes == load_table(spark, data_dir, "stored_results").dtypes
    calls = plain.load_readable_audio(data_dir, channels=2)
    expected = [
        (path, *row)
        for path, audio in calls.items()
        for row in plain.transcribe_conversation(audio)
    ]
    assert_rows(conversation(results_df, "path"), expected)


def test_transcribe_waveform(spark, data_dir):
    expected = []
    for row in plain.load_valid_buffers(data_dir):
        segments = plain.transcribe_tones(row["samples"], row["rate"])
        speech_s = sum(end - start for start, end, _ in segments) / 1000
        expected.append(
            (
                row["buffer_id"],
                len(segments),
                speech_s,
                plain.transcribe_to_text(row["samples"], row["rate"]),
            )
        )
    assert_rows(tone_speech.transcribe_waveform(spark, data_dir), expected)


def test_sql_functions(spark, data_dir):
    finished_runs = [
        row
        for row in plain.table(data_dir, "model_versions")
        if row["run_status"] == "FINISHED"
    ]
    threshold = max(
        finished_runs, key=lambda row: (row["model_version"], row["model_uri"])
    )["threshold"]
    texts = {row["path"]: [None] * 7 for row in plain.table(data_dir, "recordings")}
    for path, audio in plain.load_readable_audio(data_dir).items():
        texts[path][0] = plain.transcribe_to_text(audio.mix, audio.rate)
        if len(audio.channels) == 2:
            texts[path][1:5] = [
                plain.transcribe_to_text(samples, audio.rate)
                for samples in audio.channels
            ] * 2
            texts[path][5:] = [
                plain.transcribe_to_text(samples, audio.rate, threshold)
                for samples in audio.channels
            ]
    assert_rows(
        tone_speech.sql_functions(spark, data_dir),
        [(path, *row) for path, row in texts.items()],
    )


def test_transcribe_distinct_audio(spark, data_dir):
    paths_by_content = defaultdict(list)
    stereo = plain.load_readable_audio(data_dir, channels=2)
    for row in plain.table(data_dir, "recordings"):
        if row["path"] in stereo:
            paths_by_content[row["content"]].append(row["path"])
    expected = [
        (
            path,
            min(paths),
            len(paths),
            *(
                plain.transcribe_to_text(samples, stereo[path].rate)
                for samples in stereo[path].channels
            ),
        )
        for paths in paths_by_content.values()
        for path in paths
    ]
    assert_rows(tone_speech.transcribe_distinct_audio(spark, data_dir), expected)


def test_chunked_transcription_matches_full_channel_transcription(spark, data_dir):
    expected = [
        (path, channel, *segment)
        for path, audio in plain.load_readable_audio(data_dir).items()
        for channel, samples in audio.named.items()
        for segment in numbered(samples, audio.rate)
    ]
    assert_rows(tone_speech.transcribe_long_in_pieces(spark, data_dir), expected)


def test_conversation_from_split_files(spark, data_dir):
    calls = defaultdict(dict)
    for path, audio in plain.load_readable_audio(data_dir, channels=1).items():
        for channel in plain.SIDES:
            if path.endswith(f"_{channel}.wav"):
                calls[path.removesuffix(f"_{channel}.wav") + ".wav"][channel] = (
                    plain.transcribe_tones(audio.mix, audio.rate)
                )
    expected = [
        (path, *row, len(transcripts) == 2)
        for path, transcripts in calls.items()
        for row in plain.conversation(transcripts)
    ]
    assert_rows(tone_speech.conversation_from_split_files(spark, data_dir), expected)


def test_transcribe_backfill_by_day(spark, data_dir):
    daily_stats = defaultdict(Counter)
    stereo = plain.load_readable_audio(data_dir, channels=2)
    for row in plain.table(data_dir, "recordings"):
        day_stats = daily_stats[row["modification_time"].date()]
        day_stats.update(files=1, failed=int(row["path"] not in stereo))
        if audio := stereo.get(row["path"]):
            n_segments = sum(
                len(plain.transcribe_tones(samples, audio.rate))
                for samples in audio.channels
            )
            day_stats.update(segments=n_segments, seconds=audio.frames / audio.rate)
    expected = [
        (
            day,
            stats["files"],
            stats["failed"],
            stats["segments"],
            float(stats["seconds"]),
        )
        for day, stats in daily_stats.items()
    ]
    assert_rows(tone_speech.transcribe_backfill_by_day(spark, data_dir), expected)


def test_cut_phrase_clips(spark, data_dir):
    phrases = {
        row["phrase_id"]: plain.words(row["phrase"])
        for row in plain.table(data_dir, "watch_phrases")
    }
    expected = []
    for path, audio in plain.load_readable_audio(data_dir, channels=2).items():
        for channel, samples in audio.named.items():
            for start, end, text in plain.transcribe_tones(samples, audio.rate):
                words = plain.words(text)
                ngrams = [
                    words[first:stop]
                    for stop in range(len(words) + 1)
                    for first in range(stop)
                ]
                if matched_ids := [
                    phrase_id
                    for phrase_id, phrase_words in phrases.items()
                    if phrase_words in ngrams
                ]:
                    clip = samples[
                        max(0, (start - 100) * audio.rate // 1000) : (end + 100)
                        * audio.rate
                        // 1000
                    ]
                    expected.append(
                        (
                            path,
                            channel,
                            start,
                            end,
                            min(matched_ids),
                            len(clip),
                            plain.digest(clip),
                        )
                    )
    assert expected
    assert_rows(tone_speech.cut_phrase_clips(spark, data_dir), expected)


def test_model_fallback_recovers_speech_missed_by_smallest_model(spark, data_dir):
    audio_by_path = plain.load_readable_audio(data_dir)
    rows = tone_speech.escalate_model_size(spark, data_dir).collect()
    channels = [
        (path, channel)
        for path in audio_by_path
        for channel in audio_by_path[path].named
    ]
    assert sorted((row.path, row.who) for row in rows) == sorted(channels)
    for row in rows:
        samples = audio_by_path[row.path].named[row.who]
        rate = audio_by_path[row.path].rate
        if row.doubt == 0:
            assert row.text == plain.transcribe_to_text(samples, rate)
    confident_counts = Counter(row.model_size for row in rows if row.confident)
    assert confident_counts["tiny"] > 0 and confident_counts["base"] > 0
    assert all(
        row.n_attempts == 1
        for row in rows
        if row.confident and row.model_size == "tiny"
    )
    assert confident_counts.total() > 0.85 * len(rows)


def test_diarizes_mono_recordings(spark, awkward_dir):
    actual_df = tone_speech.separate_mono_speakers(spark, awkward_dir)
    assert_rows(
        actual_df.filter(F.col("path").endswith("b/mono.wav")).select(
            "seq", "who", "text"
        ),
        [(1, "speaker_1", "hello"), (2, "speaker_2", "hi"), (3, "speaker_1", "bye")],
    )
    assert_rows(
        actual_df.filter(F.col("path").contains("_left")).select("who").distinct(),
        [("speaker_1",)],
    )


def test_diarization_of_downmixed_calls_matches_source_channels(spark, sample_dir):
    calls = plain.load_readable_audio(sample_dir("sf0.01"), channels=2)
    downmixes = [
        (path, wav_file(audio.mix, rate=audio.rate)) for path, audio in calls.items()
    ]
    agreement = defaultdict(Counter)
    for row in mono_conversations(
        spark.createDataFrame(downmixes, "path string, content binary"), ToneModel()
    ).collect():
        audio = calls[row.path]
        span = slice(int(row.start_s * audio.rate), int(row.end_s * audio.rate))
        left, right = (np.abs(samples[span]).sum() for samples in audio.channels)
        if left != right:
            agreement[row.path][(left > right) == (row.who == "speaker_1")] += 1
    assert sum(max(votes.values()) for votes in agreement.values()) > 0.9 * sum(
        map(Counter.total, agreement.values())
    )


@pytest.mark.parametrize(
    "amplitudes",
    [(0.30, 0.31, 0.30), (0.30, 0.36, 0.24, 0.33, 0.27, 0.21, 0.39, 0.31, 0.29)],
)
def test_detects_single_speaker_despite_amplitude_variation(spark, amplitudes):
    samples = sum(
        synthesize_tone_speech((200 * i, "hi"), length_ms=2000, amplitude=32768 * gain)
        for i, gain in enumerate(amplitudes)
    )
    recordings_df = spark.createDataFrame(
        [("memo.wav", wav_file(samples))], "path string, content binary"
    )
    assert_rows(
        mono_conversations(recordings_df, ToneModel()).select("who"),
        [("speaker_1",)] * len(amplitudes),
    )


def test_uncertainty_score_depends_on_segment_position_not_duration():
    def make_segment(start: float, end: float, avg_logprob: float = -0.2) -> dict:
        return {
            "start": start,
            "end": end,
            "text": "words",
            "avg_logprob": avg_logprob,
            "compression_ratio": 1.5,
        }

    alternating_activity = np.arange(4000) // 200 % 2 == 0
    assert doubt([make_segment(0, 10), make_segment(10, 20)], alternating_activity) == 0
    assert doubt([make_segment(0, 10)], alternating_activity) == 0.5
    assert doubt(
        [make_segment(0, 10), make_segment(10, 20, avg_logprob=-3)],
        alternating_activity,
    ) == pytest.approx(2 / 3)
    assert doubt([make_segment(0, 10)], np.zeros(4000, bool)) == 1
    assert doubt([], np.zeros(0, bool)) == 0


def test_redacts_spoken_numbers_from_audio_and_transcripts(spark, data_dir, tmp_path):
    audio_by_path = plain.load_readable_audio(data_dir)
    expected = []
    for path, audio in audio_by_path.items():
        for channel, samples in audio.named.items():
            redacted_samples, texts = samples.copy(), []
            for start, end, text in plain.transcribe_tones(samples, audio.rate):
                texts.append("[muted]" if re.search("[0-9]{4}", text) else text)
                if texts[-1] != text:
                    redacted_samples[
                        start * audio.rate // 1000 : (end * audio.rate + 999) // 1000
                    ] = 0
            expected.append(
                (
                    path,
                    channel,
                    texts.count("[muted]"),
                    " ".join(texts),
                    plain.digest(redacted_samples),
                )
            )
    assert any(row[2] for row in expected)
    recordings_df = load_table(spark, data_dir, "recordings")
    assert_rows(
        mute_numbers(
            recordings_df, ToneModel(), f"{tmp_path}/out", f"{tmp_path}/bad"
        ).drop("name"),
        expected,
    )
    assert len(read_folder_files(tmp_path / "out/audio")) == len(audio_by_path)
    assert spark.read.parquet(f"{tmp_path}/bad").count() == recordings_df.count() - len(
        audio_by_path
    )
    transcripts_df = spark.read.parquet(f"{tmp_path}/out/transcripts")
    segments_df = transcripts_df.selectExpr(
        "inline(flatten(channels.transcript.segments))"
    )
    assert segments_df.filter(
        "text RLIKE '[0-9]{4}' OR text = '[muted]' AND size(tokens) > 0"
    ).isEmpty()


def test_transcribes_g711_and_float_recordings(spark, sample_dir):
    data_dir, expected = sample_dir("sf0.01"), []
    for row in plain.table(data_dir, "recordings") + plain.table(
        data_dir, "coded_recordings"
    ):
        if isinstance(
            audio := plain.inspect_wav(row["content"], coded=True), plain.DecodedAudio
        ):
            text = plain.transcribe_to_text(audio.mix, audio.rate)
            expected.append(
                (row["path"], audio.encoding, audio.frames / audio.rate, text)
            )
    assert {"pcm", "mulaw", "alaw", "float32"} <= {row[1] for row in expected}
    decoded_df = tone_speech.decode_compressed_audio(spark, data_dir).filter(
        "status = 'ok'"
    )
    assert_rows(decoded_df.select("path", "codec", "duration_s", "text"), expected)

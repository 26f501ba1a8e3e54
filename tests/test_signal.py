"""Unit and property-based tests for the per-recording audio helpers."""

import io
import math
import os
import sys
import wave
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.sound import (
    chunk,
    format_chunk,
    riff,
    synthesize_tone_speech,
    wav_file,
)
from twotrack.audio import codecs, signal, wav
from twotrack.functions.speech import recognise
from twotrack.models import ToneModel

FRAMES = st.lists(
    st.tuples(st.integers(-32768, 32767), st.integers(-32768, 32767)), max_size=200
).map(lambda frames: np.array(frames, np.int16).reshape(-1, 2))
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def tone(hertz: float, rate: int) -> np.ndarray:
    return np.rint(
        12000 * np.sin(2 * np.pi * hertz * np.arange(rate // 2) / rate)
    ).astype(np.int16)


@deterministic_settings
@given(FRAMES)
def test_wav_output_round_trips_through_stdlib_reader(frames):
    with wave.open(io.BytesIO(wav.Audio(8000, frames).to_bytes())) as reader:
        assert reader.getparams()[:4] == (2, 2, 8000, len(frames))
        assert reader.readframes(len(frames)) == frames.tobytes()


@deterministic_settings
@given(FRAMES)
def test_interleaving_split_channels_restores_stereo_frames(frames):
    channels = [
        wav.read(wav.Audio(8000, frames).only(channel).to_bytes()).samples
        for channel in ("left", "right")
    ]
    assert np.array_equal(np.hstack(channels), frames)


@deterministic_settings
@given(FRAMES, st.integers(0, 20), st.integers(0, 20))
def test_consecutive_trims_are_additive(frames, first_ms, second_ms):
    audio = wav.Audio(8000, frames)
    trimmed_twice = wav.read(audio.trimmed(first_ms).to_bytes()).trimmed(second_ms)
    assert trimmed_twice.to_bytes() == audio.trimmed(first_ms + second_ms).to_bytes()


@deterministic_settings
@given(st.integers(0, 59), st.binary(max_size=6), st.integers(0, 60))
def test_corrupt_wav_parses_or_raises_bad_container(offset, corrupt_bytes, length):
    valid_wav = wav_file([1, 2, 3, 4], [5, 6, 7, 8])
    try:
        audio = wav.read(
            (
                valid_wav[:offset]
                + corrupt_bytes
                + valid_wav[offset + len(corrupt_bytes) :]
            )[:length]
        )
    except wav.BadContainer as error:
        assert str(error) in ("empty", "not_wav", "truncated", "unsupported")
    else:
        assert audio.sample_rate > 0 and audio.samples.shape[1] in (1, 2)


@pytest.mark.parametrize("rate", [8000, 11025, 15999, 22050, 44100, 48000])
@pytest.mark.parametrize("hertz", [50, 1000, 3499])
def test_resampling_preserves_speech_frequencies_without_delay(rate, hertz):
    resampled = signal.resample(tone(hertz, rate), rate, 16000)
    assert len(resampled) == math.ceil(rate // 2 * 16000 / rate)
    assert (
        np.abs(resampled[100:7900] - tone(hertz, 16000)[100:7900]).max() < 0.005 * 12000
    )


@pytest.mark.parametrize("rate, hertz", [(22050, 9001), (44100, 9001), (48000, 15000)])
def test_resampling_filters_frequencies_above_nyquist(rate, hertz):
    assert (
        np.abs(signal.resample(tone(hertz, rate), rate, 16000)[100:-100]).max()
        < 0.005 * 12000
    )


def test_resampling_clips_instead_of_overflowing():
    square_wave = np.repeat([32767, -32768], 50).astype(np.int16)
    assert signal.resample(square_wave, 8000, 16000)[:98].min() > 0


@deterministic_settings
@given(st.text(min_size=1, max_size=30), st.sampled_from([8000, 16000, 44100]))
def test_tone_speech_round_trips_across_sample_rates(text, rate):
    (segment,) = recognise(
        ToneModel(), synthesize_tone_speech((35, text), rate=rate), rate
    )["segments"]
    assert (segment["start"], segment["end"], segment["text"]) == (
        0.035,
        (35 + 10 * len(text.encode())) / 1000,
        text,
    )


@settings(deterministic_settings, max_examples=500)
@given(
    st.lists(st.tuples(st.booleans(), st.integers(1, 14)), max_size=12),
    st.integers(1, 12),
)
def test_split_points_limit_chunk_length_without_splitting_speech(
    activity_runs, max_length
):
    active = np.array(
        [is_active for is_active, length in activity_runs for _ in range(length)], bool
    )
    splits = signal.find_split_points(active, max_length)
    assert (splits[0], splits[-1]) == (0, len(active))
    assert not any(active[split - 1] and active[split] for split in splits[1:-1])
    assert all(
        start < stop and (stop - start <= max_length or active[start:stop].all())
        for start, stop in pairwise(splits)
    )


@pytest.mark.parametrize(
    "encoding, codec, values",
    [
        (
            codecs.MU_LAW,
            "mulaw",
            {0x00: -32124, 0x80: 32124, 0xFF: 0, 0xFE: 8, 0xEF: 132, 0x7E: -8},
        ),
        (
            codecs.A_LAW,
            "alaw",
            {0x2A: -32256, 0xAA: 32256, 0xD5: 8, 0x55: -8, 0xC5: 264, 0x00: -5504},
        ),
    ],
)
def test_g711_codecs_decode_to_reference_values(encoding, codec, values):
    name, audio = codecs.decode_any(
        riff(format_chunk(2, 8000, 8, encoding), chunk(b"data", bytes(values)))
    )
    assert (name, audio.samples.shape, audio.samples.ravel().tolist()) == (
        codec,
        (3, 2),
        list(values.values()),
    )


def test_decodes_float_samples_in_extensible_container():
    extension = b"\x16\0" + bytes(6) + codecs.FLOAT.to_bytes(16, "little")
    data = np.array([0.5, -2.0, np.nan], "<f4").tobytes()
    name, audio = codecs.decode_any(
        riff(
            format_chunk(1, 8000, 32, codecs.EXTENSIBLE, extension),
            chunk(b"data", data),
        )
    )
    assert (name, audio.samples.ravel().tolist()) == ("float32", [16384, -32768, 0])


def test_other_formats_fall_back_to_ffmpeg_with_seekable_files(tmp_path, monkeypatch):
    monkeypatch.setenv("PATH", str(tmp_path))
    with pytest.raises(wav.AudioError, match="ffmpeg is not installed"):
        codecs.decode_any(b"ftypM4A")

    # Stub ffmpeg with a script that decodes a test-only format: a WAV file with its bytes reversed.
    (tmp_path / "ffmpeg").write_text(
        f"#!{sys.executable}\n"
        "import pathlib, sys\n"
        "content = pathlib.Path(sys.argv[sys.argv.index('-i') + 1]).read_bytes()[::-1]\n"
        "pathlib.Path(sys.argv[-1]).write_bytes(content) if content[:4] == b'RIFF' else sys.exit('Invalid data')\n"
    )
    os.chmod(tmp_path / "ffmpeg", 0o755)
    name, audio = codecs.decode_any(wav_file([1, 2], [3, 4])[::-1])
    assert (name, audio.samples.tolist()) == ("ffmpeg", [[1, 3], [2, 4]])
    with pytest.raises(wav.AudioError, match="Invalid data"):
        codecs.decode_any(b"ftypM4A")


@pytest.mark.parametrize("rate", [8000, 11025, 16000])
@pytest.mark.parametrize(
    "first, stop", [(0, 80), (80, 4000), (3280, 3360), (4800, 9999)]
)
def test_resampled_span_matches_slice_of_full_resample(rate, first, stop):
    samples = np.random.default_rng(0).integers(-9000, 9000, rate // 2).astype(np.int16)
    span, offset = signal.source_span(first, stop, rate, 16000)
    resampled_span = signal.resample(samples[span], rate, 16000)[offset:][
        : stop - first
    ]
    assert np.array_equal(
        resampled_span, signal.resample(samples, rate, 16000)[first:stop]
    )

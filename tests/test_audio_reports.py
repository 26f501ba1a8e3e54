"""Test the audio reports against brute-force reference implementations."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.support import brute_force as plain
from tests.support.compare import assert_rows
from twotrack.operators.levels import split_levels
from twotrack.queries import audio


def rms(samples: np.ndarray) -> float | None:
    return math.sqrt(np.mean((samples / 32768) ** 2)) if len(samples) else None


def sample_range(samples: np.ndarray) -> tuple:
    return (
        (samples.min() / 32768, samples.max() / 32768) if len(samples) else (None, None)
    )


def decoded(content: bytes | None, channel: str) -> tuple:
    wav = plain.inspect_wav(content)
    if isinstance(wav, str):
        return ("missing" if content is None else "unreadable", *[None] * 5)
    samples = (wav.named | {"mix": wav.mix}).get(channel)
    if samples is None:
        return ("mono", *[None] * 5)
    return ("ok", wav.rate, len(samples), *sample_range(samples), plain.digest(samples))


def cluster_levels(levels: np.ndarray) -> tuple:
    if levels.min() == levels.max():
        return (len(levels), 0, levels[0], None, levels[0])
    speech_mask = levels > levels.mean()
    while True:
        speech_mean = levels[speech_mask].mean()
        noise_mean = levels[~speech_mask].mean()
        previous_mask = speech_mask
        speech_mask = levels > (speech_mean + noise_mean) / 2
        if (previous_mask == speech_mask).all():
            return (
                len(levels),
                int(speech_mask.sum()),
                (speech_mean + noise_mean) / 2,
                speech_mean,
                noise_mean,
            )


def test_validate_recordings(spark, data_dir):
    expected = []
    for row in plain.table(data_dir, "recordings"):
        wav = plain.inspect_wav(row["content"])
        if isinstance(wav, str):
            expected.append((row["path"], wav, *[None] * 5))
        else:
            status = (
                "no_frames"
                if not wav.frames
                else "mono" if len(wav.channels) == 1 else "ok"
            )
            metadata = (
                wav.rate,
                len(wav.channels),
                wav.bits,
                wav.frames,
                wav.frames / wav.rate,
            )
            expected.append((row["path"], status, *metadata))
    assert_rows(audio.validate_recordings(spark, data_dir), expected)


def test_decode_audio(spark, data_dir):
    expected = [
        (row["path"], *decoded(row["content"], "mix"))
        for row in plain.table(data_dir, "recordings")
    ]
    assert_rows(audio.decode_audio(spark, data_dir), expected)


def test_decode_channel(spark, data_dir):
    rows = plain.table(data_dir, "recordings")
    expected = [
        (row["path"], who, *decoded(row["content"], who))
        for row in rows
        for who in plain.SIDES
    ]
    assert_rows(audio.decode_channel(spark, data_dir), expected)


def test_resample_audio(spark, data_dir):
    audio_by_path = plain.load_readable_audio(data_dir)
    rows = audio.resample_audio(spark, data_dir).collect()
    assert sorted(row.path for row in rows) == sorted(audio_by_path)
    for row in rows:
        wav = audio_by_path[row.path]
        assert (row.source_rate, row.frames) == (
            wav.rate,
            math.ceil(wav.frames * 16000 / wav.rate),
        )
        assert 5 * row.active_slots == sum(
            end - start for start, end, _ in plain.transcribe_tones(wav.mix, wav.rate)
        )
        assert row.rms == (
            pytest.approx(rms(wav.mix), rel=0.03) if wav.frames else None
        )
        assert wav.rate != 16000 or row.digest == plain.digest(wav.mix)


def test_decode_raw_pcm(spark, data_dir):
    expected = {
        row["buffer_id"]: ("missing" if row["pcm"] is None else "invalid", *[None] * 7)
        for row in plain.table(data_dir, "pcm_buffers")
    }
    for row in plain.load_valid_buffers(data_dir):
        samples, rate = row["samples"], row["rate"]
        first_sample = samples[0] / 32768 if len(samples) else None
        expected[row["buffer_id"]] = (
            "ok",
            rate,
            len(samples),
            len(samples) / rate,
            first_sample,
            *sample_range(samples),
            rms(samples),
        )
    assert_rows(
        audio.decode_raw_pcm(spark, data_dir),
        [(key, *values) for key, values in expected.items()],
    )


def test_split_channels(spark, data_dir):
    expected = [
        (path, who, wav.rate, wav.frames, plain.digest(samples))
        for path, wav in plain.load_readable_audio(data_dir).items()
        for who, samples in wav.named.items()
    ]
    assert_rows(audio.split_channels(spark, data_dir), expected)


def test_trim_variants(spark, data_dir):
    expected = []
    for path, wav in plain.load_readable_audio(data_dir).items():
        for offset_ms in (125, 1500, 10000):
            trimmed = [
                channel[math.floor(offset_ms * wav.rate / 1000 + 0.5) :]
                for channel in wav.channels
            ]
            expected.append(
                (
                    path,
                    offset_ms,
                    len(trimmed),
                    wav.rate,
                    len(trimmed[0]),
                    plain.digest(*trimmed),
                )
            )
    assert_rows(audio.trim_variants(spark, data_dir), expected)


def test_audio_stats(spark, data_dir):
    expected = []
    for path, wav in plain.load_readable_audio(data_dir).items():
        for name, channels in (
            {who: [channel] for who, channel in wav.named.items()}
            | {"overall": wav.channels}
        ).items():
            samples = np.concatenate(channels)
            level = rms(samples)
            dc_offset, peak = (
                (samples.mean() / 32768, np.abs(samples).max() / 32768)
                if len(samples)
                else (None, None)
            )
            ratios = (
                (20 * math.log10(peak), 20 * math.log10(level), peak / level)
                if level
                else [None] * 3
            )
            zero_crossings = sum(
                int(np.sum((channel[1:] < 0) != (channel[:-1] < 0)))
                for channel in channels
            )
            metadata = (wav.rate, len(samples), wav.frames / wav.rate)
            expected.append(
                (
                    path,
                    name,
                    *metadata,
                    *sample_range(samples),
                    dc_offset,
                    peak,
                    level,
                    *ratios,
                    zero_crossings,
                )
            )
    assert_rows(audio.audio_stats(spark, data_dir), expected)


def test_audio_faults_by_line(spark, data_dir):
    counts = defaultdict(lambda: np.zeros(6, int))
    stereo_by_path = plain.load_readable_audio(data_dir, channels=2)
    for row in plain.table(data_dir, "recordings"):
        counts[row["line_id"]][0] += 1
        if (wav := stereo_by_path.get(row["path"])) and wav.frames:
            n_silent = sum(np.abs(channel).max() <= 1638 for channel in wav.channels)
            is_clipped = np.isin(wav.channels, [-32768, 32767]).any()
            channels_equal = np.array_equal(*wav.channels)
            counts[row["line_id"]][1:] += [
                1,
                is_clipped,
                n_silent == 1,
                n_silent == 2,
                channels_equal and not n_silent,
            ]
    assert_rows(
        audio.audio_faults_by_line(spark, data_dir),
        [(line_id, *sums.tolist()) for line_id, sums in counts.items()],
    )


def test_calibrate_speech_threshold(spark, data_dir):
    levels_by_line = defaultdict(list)
    audio_by_path = plain.load_readable_audio(data_dir)
    for row in plain.table(data_dir, "recordings"):
        if wav := audio_by_path.get(row["path"]):
            window_size = math.ceil(wav.rate / 50)
            for channel in wav.channels:
                for stop in range(window_size, len(channel) + 1, window_size):
                    levels_by_line[row["line_id"]].append(
                        rms(channel[stop - window_size : stop])
                    )
    expected = [
        (line_id, *cluster_levels(np.array(levels)))
        for line_id, levels in levels_by_line.items()
    ]
    assert_rows(audio.calibrate_speech_threshold(spark, data_dir), expected)


def test_thresholds_are_exact_on_dense_and_degenerate_levels(spark):
    rng = np.random.default_rng(5)
    levels_by_line = {
        1: rng.random(20_000) ** 3,
        2: 1 - rng.random(20_000) ** 2,
        3: np.concatenate(
            [rng.normal(mean, 0.03, 4000).clip(0, 1) for mean in (0.1, 0.15, 0.45, 0.9)]
        ),
        4: np.full(7, 0.1),
        None: np.array([0.0, 0.25, 0.5]),
    }
    levels_df = spark.createDataFrame(
        [(line_id, levels.tolist()) for line_id, levels in levels_by_line.items()],
        "line_id long, levels array<double>",
    )
    assert_rows(
        split_levels(levels_df),
        [
            (line_id, *cluster_levels(levels))
            for line_id, levels in levels_by_line.items()
        ],
    )


def test_assemble_live_calls(spark, data_dir):
    buffers_by_call, expected = defaultdict(list), []
    for row in sorted(
        plain.load_valid_buffers(data_dir), key=lambda row: row["buffer_id"]
    ):
        if len(row["samples"]):
            buffers_by_call[row["call_id"]].append(row)
    for call_id, buffers in buffers_by_call.items():
        rate = max(row["rate"] for row in buffers)
        aligned_buffers = [
            (row["offset_ms"] * rate // 1000, row)
            for row in buffers
            if row["rate"] == rate
        ]
        channels = np.zeros(
            (2, max(start + len(row["samples"]) for start, row in aligned_buffers)), int
        )
        for start, row in aligned_buffers:
            channels[
                plain.SIDES.index(row["who"]), start : start + len(row["samples"])
            ] = row["samples"]
        expected.append(
            (
                call_id,
                rate,
                len(aligned_buffers),
                channels.shape[1],
                plain.digest(*channels),
            )
        )
    assert_rows(audio.assemble_live_calls(spark, data_dir), expected)

"""Small call tables in which nearly every row is an edge case.

All calls, words, names and URLs are synthetic test data. The corrupt files and malformed JSON are intentional.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.sound import (
    call,
    chunk,
    format_chunk,
    riff,
    synthesize_tone_speech,
    wav_file,
)
from twotrack.schemas import TABLES

START = datetime(2025, 3, 20, 23, 30, tzinfo=UTC)
SIDES = ("left", "right")

TEXTS = [
    " Cancel my order.",
    " CANCEL  my\torder!",
    " cancel",
    " my order, my order",
    " no no no no",
    " No.",
    ' She said "start":"NaN" \\ twice\r\nover',
    " Café café Привет МИР",
    " くいくう 🎵",
    " line break",
    " ...",
    " \n",
    "",
    None,
]
TIMES = [
    0.0,
    0.0,
    0.2,
    0.5,
    0.7004,
    1.0,
    1.5,
    3.9996,
    4.0,
    8.0,
    9.0,
    13.0,
    20.0,
    1799.0,
    3600.0,
    360000.25,
]
INVALID_TIMES = [None, nan, -1.0, inf, -inf, 1_000_000.0]
SCORES = [-0.2, -0.4, -1.0, -1.01, -2.5, 0.6, 0.61, 2.4, 2.41, None, nan, inf, -inf]
MALFORMED_JSON = [
    "",
    "null",
    "[]",
    '[{"text": "x"}]',
    "out of memory",
    '{"text": "cut',
    '{"text": "a"} trailing',
    "{'text': 'a'}",
]
EDGE_CASE_JSON = [
    "{}",
    '{"text": " only text"}',
    '{"segments": null}',
    '{"text": "", "segments": [], "language": "en"}',
]


def minutes_after_start(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def audio_files() -> dict[str, bytes | None]:
    left = [(0, "please cancel my order"), (600, "Привет 🎵")]
    right = [(100, "mm"), (400, "No, no!")]
    base_wav = call(left, right)
    quiet_wav = wav_file(
        synthesize_tone_speech((50, "loud")),
        synthesize_tone_speech((50, "soft"), amplitude=4000),
    )
    tone = synthesize_tone_speech((20, "no no"))
    empty = np.zeros(0, np.int16)
    long_speech = synthesize_tone_speech(
        (100, "a" * 3100),
        *((32_000 + 900 * turn, f"turn {turn}") for turn in range(45)),
    )
    mixed_speech = synthesize_tone_speech(
        (0, "hello"), (400, "bye"), length_ms=900
    ) + synthesize_tone_speech((200, "hi"), length_ms=900, amplitude=8000)
    return {
        "a/480.wav": base_wav,
        "a/481 (1).wav": base_wav,
        "a/deep/er/still/482%20b+copy.wav": base_wav,
        "48/chunks.wav": call(
            left, right, before=chunk(b"LIST", b"odd"), after=chunk(b"id3 ", b"tag")
        ),
        **{
            f"rates/{rate}.wav": call(left, right, rate)
            for rate in (11025, 16000, 44100)
        },
        **{f"widths/{bits}.wav": call(left, right, bits=bits) for bits in (8, 24, 32)},
        "b/soft.wav": quiet_wav,
        # The card number is synthetic test data.
        "b/numbers.wav": call(
            [(5, "card 0000 1111"), (305, "room 123")], [(100, "yes 12 34")], 11025
        ),
        "b/long.wav": wav_file(
            long_speech,
            synthesize_tone_speech((29_990, "across the limit"), amplitude=9000),
        ),
        "b/doubled.wav": wav_file(tone, tone),
        "b/one-sided.wav": wav_file(empty, tone),
        "b/silent.wav": wav_file(np.zeros(800, np.int16), np.full(800, -1638)),
        "b/clipped.wav": wav_file(
            np.r_[np.zeros(100), 32767, -32768, np.zeros(100)], empty, rate=16000
        ),
        "b/no-frames.wav": wav_file(empty, empty),
        "b/half-frame.wav": riff(
            chunk(b"data", b"\1\0\2\0\3"), format_chunk(2, 8000, 16)
        ),
        "b/mono.wav": wav_file(mixed_speech),
        "c/pair_left.wav": wav_file(synthesize_tone_speech(*left)),
        "c/pair_right.wav": wav_file(
            synthesize_tone_speech(*right, rate=16000), rate=16000
        ),
        "c/quiet_left.wav": wav_file(empty),
        "c/quiet_right.wav": wav_file(tone),
        "c/lone_left.wav": wav_file(tone),
        "c/lone_right.wav": base_wav,
        "d/pair_right.wav": wav_file(tone),
        "d/_483.wav": quiet_wav,
        "d/.484.wav": quiet_wav,
        "d/485.WAV": quiet_wav,
        "d/486.wav.tmp": quiet_wav,
        "d/archive.gz": b"not really compressed",
        "bad/487-empty.wav": b"",
        "bad/488-lost.wav": None,
        "bad/489-cut.wav": base_wav[:-7],
        "bad/page.wav": b"<html>sign in first</html>",
        "bad/no-data.wav": riff(format_chunk(2, 8000, 16)),
        "bad/codec.wav": riff(
            format_chunk(2, 8000, 16, encoding=0x55), chunk(b"data", bytes(8))
        ),
        "bad/surround.wav": riff(format_chunk(6, 8000, 16), chunk(b"data", bytes(12))),
        "bad/no-rate.wav": riff(format_chunk(2, 0, 16), chunk(b"data", bytes(8))),
    }


def _make_recordings() -> list[tuple]:
    return [
        (
            f"dbfs:/calls/{name}",
            minutes_after_start(index * 1500.001 % 30_000),
            len(content or b""),
            [1, 2, None, 99][index % 4],
            content,
        )
        for index, (name, content) in enumerate(audio_files().items())
    ]


def _make_pcm_buffers() -> list[tuple]:
    def make_pcm(text: str, rate: int = 16000) -> bytes:
        return (
            synthesize_tone_speech((10, text), (300, "ok"), rate=rate)
            .astype("<i2")
            .tobytes()
        )

    buffers = [
        (1, "left", 0, 16000, make_pcm("first")),
        (1, "left", 100, None, make_pcm("overlaps")),
        (1, "right", 8100, 16000, make_pcm("on a block border")),
        (1, "right", 50, 8000, make_pcm("lower rate", 8000)),
        (1, "left", 40_000, 16000, make_pcm("after silence")),
        (1, "left", 90_000, 48000, b""),
        (2, "right", 33, 11025, make_pcm("alone", 11025)),
        (2, "left", 0, 11025, bytes(2)),
        (3, "left", 0, 0, make_pcm("no rate")),
        (3, "left", 0, -8000, make_pcm("negative rate")),
        (3, "left", 0, 16000, make_pcm("odd")[:-1]),
        (3, "right", 0, 16000, None),
        (
            4,
            "left",
            0,
            8000,
            np.arange(300_000).astype("<i2").clip(-900, 900).tobytes(),
        ),
    ]
    rows = [
        (index, *metadata, minutes_after_start(-index), pcm)
        for index, (*metadata, pcm) in enumerate(buffers)
    ]
    return rows + rows[:3] + rows[-2:]


def _random_segment(rng: random.Random) -> dict | None:
    if rng.random() < 0.04:
        return None
    start = rng.choice(TIMES)
    end = start + rng.choice([0.0, 0.3, 0.5, 1.0, 4.0, 25.0])
    if rng.random() < 0.12:
        start, end = rng.choice(
            [
                (start, rng.choice(INVALID_TIMES)),
                (rng.choice(INVALID_TIMES), end),
                (end + 1, start),
            ]
        )
    scores = {
        name: rng.choice(SCORES)
        for name in (
            "temperature",
            "avg_logprob",
            "compression_ratio",
            "no_speech_prob",
        )
    }
    return {
        "id": rng.choice([0, 1, 2, 3, None]),
        "seek": 0,
        "start": start,
        "end": end,
        "text": rng.choice(TEXTS + TEXTS[:2] * 5),
        "tokens": rng.choice([None, [], [7, 8, 9]]),
        **scores,
    }


def _random_transcript_pair(rng: random.Random) -> list | None:
    def make_transcript_json() -> str | None:
        if rng.random() < 0.3:
            return rng.choice([None, *MALFORMED_JSON, *EDGE_CASE_JSON])
        segments = [_random_segment(rng) for _ in range(rng.randint(1, 6))]
        text = "".join(segment["text"] or "" for segment in segments if segment)
        body = {
            "extra": {"text": 1},
            "language": rng.choice(["en", "ru", None]),
            "segments": segments + segments[:1],
        }
        return json.dumps(
            body | {"text": text},
            indent=rng.choice([None, 1]),
            ensure_ascii=rng.random() < 0.5,
        )

    return (
        None
        if rng.random() < 0.05
        else [make_transcript_json() for _ in range(rng.choice([0, 1, 3, *[2] * 12]))]
    )


def _make_call_segments(rng: random.Random) -> list[tuple]:
    rows = []
    for index in range(24):
        line_id = [1, 1, 2, None, 1, 99][index % 6]
        recorded_at = minutes_after_start(rng.choice([0, 0, 0.5, 29.9, 3000]))
        for _ in range(150 if index == 0 else rng.choice([1, 3, 25])):
            call_fields = (
                rng.choice([line_id] * 20 + [None]),
                rng.choice([recorded_at] * 20 + [None]),
            )
            channel_fields = (
                rng.choice(SIDES),
                rng.choice(["en", "en", "EN", "ru", None]),
            )
            rows.append(
                (
                    len(rows),
                    f"dbfs:/archive/{index // 2}/../call {index % 2}.wav",
                    *call_fields,
                    *channel_fields,
                    _random_segment(rng),
                )
            )
    return rows + rows[:5] * 10 + rng.sample(rows, 40)


def _make_call_log(rng: random.Random, archived_paths: list[str]) -> list[tuple]:
    chain = archived_paths[:12] + [f"dbfs:/unheard/{index}.wav" for index in range(25)]
    previous_by_path = dict(zip(chain, [None, *chain])) | {
        archived_paths[12]: chain[3],
        archived_paths[13]: "dbfs:/nowhere.wav",
        archived_paths[14]: archived_paths[14],
        archived_paths[15]: archived_paths[16],
        archived_paths[16]: archived_paths[15],
        archived_paths[17]: archived_paths[16],
        archived_paths[18]: archived_paths[23],
    }
    return [
        (
            path,
            previous_path,
            minutes_after_start(rng.choice([0, 0, 3000])),
            rng.choice(["billing", "repair", None]),
            rng.choice([*SIDES, None]),
        )
        for path, previous_path in previous_by_path.items()
    ]


def build_rows() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    recordings = _make_recordings()
    segments = _make_call_segments(rng)
    paths = [row[0] for row in recordings[::2]] + [
        f"dbfs:/old/{index}.wav" for index in range(30)
    ]
    times = [
        minutes_after_start(offset)
        for offset in (0, 0.00002, 29.99998, 30, 60, 89, 119, 3000)
    ]
    reruns = [
        (
            index,
            rng.choice(paths[-24:] + ["dbfs:/new.wav"] * 4),
            rng.choice(times[:3]),
            7,
            1,
        )
        + (
            rng.choice(
                ["runs:/a/model", "runs:/b/model", "runs:/d/model", "runs:/gone", None]
            ),
            rng.choice(times[:2]),
        )
        + (_random_transcript_pair(rng),)
        for index in range(60)
    ]
    listed_paths = [
        *paths,
        "48.wav",
        "dbfs:/48/x.wav/",
        "dbfs:/backup/dbfs:/48é.wav",
        "file:/48.wav",
        "dbfs:/calls/b/../a/480.wav",
    ]
    listing = [
        (
            rng.choice(listed_paths),
            rng.choice([None, 1, 2]),
            rng.choice(times),
            rng.choice(times[:3]),
        )
        for _ in range(400)
    ]
    base_url = "https://media.example/calls/"
    manifest = [
        (name.rpartition("/")[2], f"{base_url}{name.rpartition('/')[0]}/")
        for name in audio_files()
    ]
    manifest += [
        (name, f"{base_url}a/")
        for name in (None, "", ".", "..", "../480.wav", "480.wav ", "480.wav", "deep")
    ]
    manifest += [("480.wav", None), (None, None), ("x.wav", "https://retired.invalid/")]
    return {
        "recordings": recordings,
        "pcm_buffers": _make_pcm_buffers(),
        "download_manifest": manifest,
        "folder_listing": listing + listing[:30],
        "stored_results": [
            (
                path,
                rng.choice([*times[:2], times[-1], minutes_after_start(9e4)]),
                5,
                None,
                _random_transcript_pair(rng),
            )
            for path in paths
        ],
        "rerun_results": reruns + reruns[:15],
        "call_segments": segments,
        "human_transcripts": [
            (
                review_id,
                rng.choice([*paths, "dbfs:/unknown.wav"]),
                rng.choice(SIDES),
                rng.choice(times[:2]),
                rng.choice(TEXTS),
            )
            for review_id in range(200)
        ],
        "call_log": _make_call_log(
            rng, list(dict.fromkeys(row[1] for row in segments))
        ),
        "phone_lines": [(1, "North", "en"), (2, None, None), (3, "South", "ru")],
        "model_versions": [
            ("runs:/a/model", 1, "tiny", "FINISHED", 0.12, "de"),
            ("runs:/b/model", 2, "base", "FINISHED", 0.05, "en"),
            ("runs:/c/model", 2, "large", "FINISHED", 0.12, None),
            ("runs:/d/model", 3, "base", "FAILED", 0.5, "es"),
        ],
        "watch_phrases": list(
            enumerate(
                [
                    "Cancel my",
                    "my  ORDER!",
                    "my order",
                    "no no",
                    "привет",
                    "order cancel",
                    "?!",
                    "",
                    None,
                ]
            )
        ),
    }


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all call tables to ``folder`` as Parquet. Tables missing from ``tables`` are written with no rows."""
    folder.mkdir(exist_ok=True)
    for name, schema_ddl in TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)

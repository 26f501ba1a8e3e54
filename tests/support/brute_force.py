"""Simple, unoptimized reference implementations. They share no code and few algorithms with the library."""

import hashlib
import json
import math
from functools import cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq
import regex

SIDES = ("left", "right")
CODECS = {(7, 8): "mulaw", (6, 8): "alaw", (3, 32): "float32", (3, 64): "float64"}


class DecodedAudio(NamedTuple):
    rate: int
    bits: int
    channels: list[np.ndarray]
    encoding: str = "pcm"

    @property
    def frames(self) -> int:
        return len(self.channels[0])

    @property
    def named(self) -> dict[str, np.ndarray]:
        return dict(zip(SIDES if len(self.channels) == 2 else ["mono"], self.channels))

    @property
    def mix(self) -> np.ndarray:
        return np.floor(np.mean(self.channels, axis=0) + 0.5).astype(int)


@cache
def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def deduplicate_by(rows: list[dict], key: str) -> list[dict]:
    return list({row[key]: row for row in rows}.values())


@cache
def inspect_wav(content: bytes | None, coded: bool = False) -> DecodedAudio | str:
    """Decode a WAV file or return an error status. G.711 and floating point are supported only if ``coded`` is set."""
    if not content:
        return "empty"
    if content[:4] != b"RIFF" or content[8:12] != b"WAVE":
        return "not_wav"
    chunks, remaining = {}, content[12:]
    while len(remaining) >= 8:
        size = int.from_bytes(remaining[4:8], "little")
        if len(remaining) >= 8 + size:
            chunks.setdefault(remaining[:4], remaining[8 : 8 + size])
        remaining = remaining[8 + size + size % 2 :]
    if b"fmt " not in chunks or b"data" not in chunks:
        return "truncated"
    field_ranges = [(0, 2), (2, 4), (4, 8), (14, 16)]
    encoding, n_channels, rate, bits = (
        int.from_bytes(chunks[b"fmt "][start:stop], "little")
        for start, stop in field_ranges
    )
    if coded and encoding == 0xFFFE:
        encoding = int.from_bytes(chunks[b"fmt "][24:26], "little")
    if coded and (encoding, bits) in CODECS and n_channels in (1, 2) and rate:
        data = chunks[b"data"][
            : len(chunks[b"data"]) - len(chunks[b"data"]) % (bits // 8 * n_channels)
        ]
        samples = decode_g711(CODECS[encoding, bits], data)
        return DecodedAudio(
            rate,
            bits,
            [samples[index::n_channels] for index in range(n_channels)],
            CODECS[encoding, bits],
        )
    if (
        encoding != 1
        or n_channels not in (1, 2)
        or rate == 0
        or bits not in (8, 16, 24, 32)
    ):
        return "unsupported"
    width = bits // 8
    raw_bytes = np.frombuffer(chunks[b"data"], np.uint8).astype(int)
    raw_bytes = raw_bytes[: len(raw_bytes) - len(raw_bytes) % (width * n_channels)]
    if width == 1:
        samples = (raw_bytes - 128) * 256
    else:
        samples = (
            raw_bytes[width - 2 :: width] + 256 * raw_bytes[width - 1 :: width] + 32768
        ) % 65536 - 32768
    return DecodedAudio(
        rate, bits, [samples[index::n_channels] for index in range(n_channels)]
    )


def decode_g711(codec: str, data: bytes) -> np.ndarray:
    if codec.startswith("float"):
        floats = np.frombuffer(data, codec).tolist()
        return np.array(
            [
                0 if math.isnan(x) else round(max(-32768, min(32767, x * 32768)))
                for x in floats
            ],
            int,
        )
    lookup = []
    for byte in range(256):
        sign, code = divmod(byte ^ (255 if codec == "mulaw" else 213), 128)
        magnitude = (8 * (code % 16) + 132) * 2 ** (code // 16)
        lookup.append(
            (-1) ** sign
            * (
                magnitude - 132
                if codec == "mulaw"
                else 16 * code + 8 if code < 16 else magnitude
            )
        )
    return np.array([lookup[byte] for byte in data], int)


def load_readable_audio(
    data_dir: str, channels: int | None = None
) -> dict[str, DecodedAudio]:
    """Return the readable recordings keyed by path, optionally filtered by channel count."""
    audio_by_path = {
        row["path"]: inspect_wav(row["content"])
        for row in table(data_dir, "recordings")
    }
    return {
        path: audio
        for path, audio in audio_by_path.items()
        if isinstance(audio, DecodedAudio) and channels in (None, len(audio.channels))
    }


def digest(*channels: np.ndarray) -> str:
    return hashlib.sha256(
        np.stack(channels, axis=1).astype("<i2").tobytes()
    ).hexdigest()


def resample_to_model_rate(samples: np.ndarray, rate: int) -> np.ndarray:
    """Resample to 16 kHz by truncating or zero-padding the spectrum. DC offset bypasses the FFT to avoid ringing."""
    if rate == 16000 or not len(samples):
        return samples / 32768
    seconds = len(samples) // rate + 2
    dc_offset = np.median(samples)
    resampled = (
        np.fft.irfft(np.fft.rfft(samples - dc_offset, seconds * rate), seconds * 16000)
        * 16000
        / rate
    )
    return (resampled[: math.ceil(len(samples) * 16000 / rate)] + dc_offset) / 32768


def transcribe_tones(
    samples: np.ndarray, rate: int, threshold: float = 0.05
) -> list[tuple[int, int, str]]:
    """Decode a channel's tone-encoded speech into ``(start_ms, end_ms, text)`` segments."""
    waveform = resample_to_model_rate(samples, rate)
    slots = waveform[: len(waveform) // 80 * 80].reshape(-1, 80)
    active_mask = np.sqrt((slots**2).mean(axis=1)) > threshold
    symbols = np.abs(np.fft.rfft(slots, axis=1))[:, 2:18].argmax(axis=1)
    segments = []
    for is_active, slot_indices in groupby(range(len(slots)), active_mask.__getitem__):
        if is_active:
            run = list(slot_indices)
            hex_digits = "".join(
                f"{symbols[slot]:x}" for slot in run[: len(run) // 2 * 2]
            )
            segments.append(
                (
                    5 * run[0],
                    5 * run[-1] + 5,
                    bytes.fromhex(hex_digits).decode(errors="replace"),
                )
            )
    return segments


def transcribe_to_text(samples: np.ndarray, rate: int, threshold: float = 0.05) -> str:
    return " ".join(text for _, _, text in transcribe_tones(samples, rate, threshold))


def conversation(
    segments_by_channel: dict[str, list[tuple[int, int, str]]],
) -> list[tuple]:
    """Merge per-channel segments into ``(seq, who, start_s, end_s, text)`` rows ordered by end time."""
    ordered = sorted(
        (end, start, who, text)
        for who, segments in segments_by_channel.items()
        for start, end, text in segments
    )
    return [
        (seq, who, start / 1000, end / 1000, text)
        for seq, (end, start, who, text) in enumerate(ordered, 1)
    ]


def transcribe_conversation(audio: DecodedAudio) -> list[tuple]:
    return conversation(
        {
            who: transcribe_tones(samples, audio.rate)
            for who, samples in audio.named.items()
        }
    )


def load_valid_buffers(data_dir: str) -> list[dict]:
    """Return the valid PCM buffers, deduplicated by ID, with ``rate`` and ``samples`` added."""
    valid_buffers = []
    for row in deduplicate_by(table(data_dir, "pcm_buffers"), "buffer_id"):
        rate = 16000 if row["sample_rate"] is None else row["sample_rate"]
        if rate > 0 and row["pcm"] is not None and len(row["pcm"]) % 2 == 0:
            valid_buffers.append(
                row
                | {
                    "rate": rate,
                    "samples": np.frombuffer(row["pcm"], "<i2").astype(int),
                }
            )
    return valid_buffers


def words(text: str | None) -> list[str]:
    return [word.lower() for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", text or "")]


def edits(source: list[str], target: list[str]) -> int:
    """Compute the Levenshtein distance by filling the dynamic programming table row by row."""
    target_words = np.array(target, dtype=str)
    offsets = np.arange(len(target) + 1)
    row = offsets
    for index, word in enumerate(source, 1):
        row = np.concatenate(
            [[index], np.minimum(row[1:] + 1, row[:-1] + (target_words != word))]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def transcript(result: dict, who: str) -> dict | None:
    """Parse one channel's transcript from a result row. Return None if it is missing or malformed."""
    try:
        parsed = json.loads(result["transcription"][SIDES.index(who)])
    except (TypeError, IndexError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def load_human_transcript_words(data_dir: str) -> dict[tuple[str, str], list[str]]:
    sorted_rows = sorted(
        table(data_dir, "human_transcripts"),
        key=lambda row: (row["typed_at"], row["review_id"]),
    )
    return {
        (row["path"], row["who"]): words(row["typed_text"])
        for row in sorted_rows
        if row["typed_text"] is not None
    }

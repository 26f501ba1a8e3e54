"""Generate tone-encoded speech and WAV files independently of the library."""

import struct

import numpy as np


def synthesize_tone_speech(
    *utterances: tuple[int, str],
    rate: int = 8000,
    length_ms: int = 0,
    amplitude: int = 12000
) -> np.ndarray:
    """Encode each ``(start_ms, text)`` utterance as tones, 10 ms per byte, in one channel of 16-bit samples."""
    length_ms = max(
        [
            length_ms,
            *(start + 10 * len(text.encode()) + 50 for start, text in utterances),
        ]
    )
    freqs_hz = np.zeros(length_ms // 5 + 1)
    for start, text in utterances:
        symbols = [nibble for byte in text.encode() for nibble in divmod(byte, 16)]
        freqs_hz[start // 5 : start // 5 + len(symbols)] = 400 + 200 * np.array(symbols)
    frames = np.arange(length_ms * rate // 1000)
    return np.rint(
        amplitude * np.sin(2 * np.pi * freqs_hz[frames * 200 // rate] * frames / rate)
    ).astype(np.int16)


def chunk(chunk_id: bytes, body: bytes) -> bytes:
    return chunk_id + struct.pack("<I", len(body)) + body + b"\0" * (len(body) % 2)


def riff(*chunks: bytes) -> bytes:
    return chunk(b"RIFF", b"WAVE" + b"".join(chunks))


def format_chunk(
    channels: int, rate: int, bits: int, encoding: int = 1, extra: bytes = b""
) -> bytes:
    block_align = channels * bits // 8
    return chunk(
        b"fmt ",
        struct.pack(
            "<HHIIHH", encoding, channels, rate, rate * block_align, block_align, bits
        )
        + extra,
    )


def wav_file(
    *channels, rate: int = 8000, bits: int = 16, before: bytes = b"", after: bytes = b""
) -> bytes:
    """Build a PCM WAV file, padding shorter channels with silence. Samples over 16 bits get arbitrary low bytes."""
    frames = np.zeros((max(map(len, channels)), len(channels)), "<i2")
    for index, channel in enumerate(channels):
        frames[: len(channel), index] = channel
    if bits == 8:
        data = (np.rint(frames / 256).clip(-128, 127) + 128).astype(np.uint8)
    else:
        data = np.pad(
            frames.reshape(-1, 1).view(np.uint8),
            ((0, 0), (bits // 8 - 2, 0)),
            constant_values=0xAB,
        )
    return riff(
        format_chunk(len(channels), rate, bits),
        before,
        chunk(b"data", data.tobytes()),
        after,
    )


def call(
    left: list[tuple[int, str]],
    right: list[tuple[int, str]],
    rate: int = 8000,
    **options
) -> bytes:
    """Build a stereo WAV file from per-channel ``(start_ms, text)`` utterances. The left channel dominates the mix."""
    return wav_file(
        synthesize_tone_speech(*left, rate=rate),
        synthesize_tone_speech(*right, rate=rate, amplitude=9000),
        rate=rate,
        **options
    )


def telephone_call(
    left: list[tuple[int, str]], right: list[tuple[int, str]], codec: str
) -> bytes:
    """Encode a ``call`` as G.711 'mulaw' or 'alaw', using the continuous companding curves that G.711 approximates."""
    samples = np.frombuffer(call(left, right)[44:], "<i2") / 32768
    magnitude = np.abs(samples)
    if codec == "mulaw":
        codes = (
            (np.log1p(255 * magnitude) / np.log(256) * 128).astype(np.uint8)
            | (samples < 0) << 7
        ) ^ 0xFF
    else:
        curve = np.where(
            magnitude < 1 / 87.6,
            87.6 * magnitude,
            1 + np.log(np.maximum(87.6 * magnitude, 1)),
        ) / (1 + np.log(87.6))
        codes = ((curve * 128).astype(np.uint8) | (samples >= 0) << 7) ^ 0x55
    return riff(
        format_chunk(2, 8000, 8, 7 if codec == "mulaw" else 6),
        chunk(b"data", codes.astype(np.uint8).tobytes()),
    )

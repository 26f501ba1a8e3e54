"""Decoders for formats other than PCM WAV. G.711 and floating-point WAV are decoded directly; the rest use FFmpeg."""

import os
import shutil
import subprocess
from contextlib import suppress
from typing import BinaryIO

import numpy as np

from twotrack.audio import wav

# WAV format tags.
FLOAT, A_LAW, MU_LAW, EXTENSIBLE = 3, 6, 7, 0xFFFE

_FFMPEG_TIMEOUT_S = 3600


def g711_decode_table(encoding: int) -> np.ndarray:
    """Build the lookup table mapping the 256 ITU-T G.711 A-law or mu-law codes to 16-bit samples."""
    codes = np.arange(256) ^ (0x55 if encoding == A_LAW else 0xFF)
    exponent = (codes >> 4) & 7
    mantissa = codes & 15
    sign_bit = codes >= 128
    if encoding == A_LAW:
        magnitude = np.where(
            exponent == 0, 16 * mantissa + 8, (8 * mantissa + 132) << exponent
        )
        return np.where(sign_bit, magnitude, -magnitude).astype(np.int16)
    magnitude = ((8 * mantissa + 132) << exponent) - 132
    return np.where(sign_bit, -magnitude, magnitude).astype(np.int16)


def decode_any(source: wav.Source) -> tuple[str, wav.Audio]:
    """Decode audio of any format and return the decoder name and the decoded audio."""
    content = wav.load(source)
    with suppress(wav.BadContainer):
        return _decode_wav(wav.parse(content))
    return "ffmpeg", _decode_with_ffmpeg(content)


def _decode_wav(container: wav.Container) -> tuple[str, wav.Audio]:
    if container.encoding == EXTENSIBLE:
        container = container._replace(
            encoding=int.from_bytes(container.extension[6:8], "little")
        )
    if container.encoding in (A_LAW, MU_LAW) and container.bits == 8:
        codec = "alaw" if container.encoding == A_LAW else "mulaw"
        samples = g711_decode_table(container.encoding)[_values(container, "u1")]
    elif container.encoding == FLOAT and container.bits in (32, 64):
        codec = f"float{container.bits}"
        samples = wav.to_samples(
            np.nan_to_num(_values(container, f"<f{container.bits // 8}")).clip(-1, 1)
        )
    else:
        return "pcm", wav.decode(container)
    return codec, wav.Audio(container.sample_rate, samples)


def _values(container: wav.Container, dtype: str) -> np.ndarray:
    values = np.frombuffer(container.data, dtype, container.frames * container.channels)
    return values.reshape(-1, container.channels)


def _decode_with_ffmpeg(content: memoryview) -> wav.Audio:
    if not content:
        raise wav.BadContainer("empty")
    ffmpeg_path = shutil.which("ffmpeg")
    if ffmpeg_path is None:
        raise wav.AudioError(
            "this is no WAV format that is read directly, and ffmpeg is not installed"
        )
    # Containers such as m4a store their index at the end, so FFmpeg needs seekable files rather than pipes.
    with _memory_file() as encoded, _memory_file() as decoded:
        encoded.write(content)
        encoded.flush()
        input_args = [
            "-nostdin",
            "-v",
            "error",
            "-threads",
            "1",
            "-i",
            f"/dev/fd/{encoded.fileno()}",
        ]
        output_args = [
            "-map",
            "0:a:0",
            "-af",
            "aformat=channel_layouts=mono|stereo",
            "-c:a",
            "pcm_s16le",
            "-f",
            "wav",
        ]
        try:
            subprocess.run(
                [
                    ffmpeg_path,
                    *input_args,
                    *output_args,
                    "-y",
                    f"/dev/fd/{decoded.fileno()}",
                ],
                pass_fds=(encoded.fileno(), decoded.fileno()),
                capture_output=True,
                timeout=_FFMPEG_TIMEOUT_S,
                check=True,
            )
        except (subprocess.CalledProcessError, subprocess.TimeoutExpired) as error:
            stderr = (error.stderr or b"").decode(errors="replace").strip()
            raise wav.AudioError(f"ffmpeg: {stderr or error}") from error
        return wav.read(decoded.read())


def _memory_file() -> BinaryIO:
    return open(os.memfd_create("audio"), "w+b")

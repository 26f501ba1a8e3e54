"""Read and write PCM WAV files, representing all samples as 16-bit integers."""

import struct
from typing import NamedTuple, Self

import numpy as np

from twotrack import storage
from twotrack.schemas import SIDES

FULL_SCALE = 32768
PCM = 1
HEADER_BYTES = 44

# An audio column value: file content, a file path, or null.
Source = bytes | memoryview | str | None


class AudioError(ValueError):
    """The audio cannot be processed as requested. ``status`` is the value reported in the output row."""

    status = "unreadable"


class MissingAudio(AudioError):
    """The content is null or the file does not exist."""

    status = "missing"


class MonoAudio(AudioError):
    """The left or right channel was requested from mono audio."""

    status = "mono"


class BadContainer(AudioError):
    """The content is not a readable WAV file. The message is 'empty', 'not_wav', 'truncated' or 'unsupported'."""


class Audio(NamedTuple):
    """Decoded audio. ``samples`` has one row per frame and one column per channel."""

    sample_rate: int
    samples: np.ndarray

    @property
    def channel_names(self) -> tuple[str, ...]:
        """The channel names: 'left' and 'right' for stereo audio, otherwise 'mono'."""
        return SIDES if self.samples.shape[1] == 2 else ("mono",)

    def channel(self, name: str) -> np.ndarray:
        """Return the samples of a channel in ``channel_names``, or the downmix for 'mix'.

        Mono audio rejects 'left' and 'right' so that the same speech is never attributed to two speakers.
        """
        if name in self.channel_names:
            return self.samples[:, self.channel_names.index(name)]
        if name in SIDES:
            raise MonoAudio(f"a mono recording has no {name} channel")
        if name != "mix":
            raise ValueError(f"Unknown channel {name!r}.")
        return (
            (self.samples[:, 0].astype(np.int32) + self.samples[:, -1] + 1) >> 1
        ).astype(np.int16)

    def only(self, channel: str) -> Self:
        """Extract one channel as mono audio."""
        return self._replace(samples=self.channel(channel).reshape(-1, 1))

    def between(self, first: int, stop: int | None) -> Self:
        """Return the frames in ``[first, stop)``, clamped to the available range."""
        return self._replace(samples=self.samples[max(first, 0) : stop])

    def trimmed(self, offset_ms: int) -> Self:
        """Return the audio starting at the frame nearest to ``offset_ms``."""
        if offset_ms < 0:
            raise ValueError(f"Can't trim by a negative offset: {offset_ms} ms.")
        return self.between((offset_ms * self.sample_rate + 500) // 1000, None)

    def to_bytes(self) -> bytes:
        """Encode the audio as a 16-bit PCM WAV file."""
        frames, channels = self.samples.shape
        return (
            header(self.sample_rate, channels, frames)
            + self.samples.astype("<i2", copy=False).tobytes()
        )


class Container(NamedTuple):
    """The header fields and encoded sample data of a WAV file."""

    encoding: int
    channels: int
    sample_rate: int
    bits: int
    extension: memoryview
    data: memoryview

    @property
    def frames(self) -> int:
        """The number of complete frames in the data."""
        return len(self.data) // (self.channels * self.bits // 8)


def load(source: Source) -> memoryview:
    """Return the bytes of ``source``, reading from storage if it is a path."""
    if source is None:
        raise MissingAudio("there is no content")
    if not isinstance(source, str):
        return memoryview(source)
    try:
        return memoryview(storage.read_bytes(source))
    except PermissionError as error:
        raise AudioError(str(error)) from error
    except (OSError, ValueError) as error:
        # If the file exists, this is a storage error. Fail the task so that Spark retries it.
        if storage.is_file(source):
            raise
        raise MissingAudio(str(error)) from error


def parse(content: memoryview) -> Container:
    """Parse the format and data chunks, regardless of their position among the other RIFF chunks."""
    if not content:
        raise BadContainer("empty")
    if bytes(content[:4]) != b"RIFF" or bytes(content[8:12]) != b"WAVE":
        raise BadContainer("not_wav")
    chunks, offset = {}, 12
    while offset + 8 <= len(content) and len(chunks) < 2:
        chunk_id, size = struct.unpack_from("<4sI", content, offset)
        offset += 8
        if chunk_id in (b"fmt ", b"data") and offset + size <= len(content):
            chunks.setdefault(chunk_id, content[offset : offset + size])
        offset += size + size % 2
    if len(chunks) < 2:
        raise BadContainer("truncated")
    if len(chunks[b"fmt "]) < 16:
        raise BadContainer("unsupported")
    encoding, channels, sample_rate, bits = struct.unpack_from(
        "<HHi6xH", chunks[b"fmt "]
    )
    if channels not in (1, 2) or sample_rate <= 0:
        raise BadContainer("unsupported")
    return Container(
        encoding, channels, sample_rate, bits, chunks[b"fmt "][18:], chunks[b"data"]
    )


def require_pcm(container: Container) -> Container:
    """Return the container if it holds integer PCM at a supported bit depth, otherwise raise ``BadContainer``."""
    if container.encoding != PCM or container.bits not in (8, 16, 24, 32):
        raise BadContainer("unsupported")
    return container


def decode(container: Container) -> Audio:
    """Decode all complete PCM frames. 8-bit samples are scaled up, and wider ones keep their top 16 bits."""
    sample_width = require_pcm(container).bits // 8
    raw_bytes = np.frombuffer(
        container.data, np.uint8, container.frames * container.channels * sample_width
    )
    if sample_width == 1:
        samples = (raw_bytes.astype(np.int16) - 128) * 256
    else:
        samples = np.ascontiguousarray(
            raw_bytes.reshape(-1, sample_width)[:, -2:]
        ).view("<i2")
    return Audio(container.sample_rate, samples.reshape(-1, container.channels))


def read(source: Source) -> Audio:
    """Decode a PCM WAV file, or raise ``AudioError``."""
    return decode(parse(load(source)))


def read_or_none(source: Source) -> Audio | None:
    """Decode a PCM WAV file, or return None if it is missing or unreadable."""
    try:
        return read(source)
    except AudioError:
        return None


def header(sample_rate: int, channels: int, frames: int) -> bytes:
    """Build the header of a 16-bit PCM WAV file."""
    frame_bytes = 2 * channels
    data_size = frames * frame_bytes
    fmt_chunk = struct.pack(
        "<HHIIHH",
        PCM,
        channels,
        sample_rate,
        sample_rate * frame_bytes,
        frame_bytes,
        16,
    )
    return struct.pack(
        "<4sI4s4sI16s4sI",
        b"RIFF",
        36 + data_size,
        b"WAVE",
        b"fmt ",
        16,
        fmt_chunk,
        b"data",
        data_size,
    )


def read_header_sample_rate(header_bytes: bytes) -> int:
    """Read the sample rate from a WAV header built by ``header``."""
    return int.from_bytes(header_bytes[24:28], "little")


def to_waveform(samples: np.ndarray) -> np.ndarray:
    """Scale 16-bit samples to [-1, 1)."""
    return np.multiply(samples, np.float32(1 / FULL_SCALE), dtype=np.float32)


def to_samples(waveform: np.ndarray) -> np.ndarray:
    """Quantise a waveform to the nearest 16-bit samples, clipping out-of-range values."""
    return np.clip(np.rint(waveform * FULL_SCALE), -FULL_SCALE, FULL_SCALE - 1).astype(
        "<i2"
    )

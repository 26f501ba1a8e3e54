"""Single-channel signal processing: resampling, RMS levels and silence detection."""

import math
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from twotrack.audio.wav import FULL_SCALE, to_waveform

# Input sample rate of the speech models, and the slot length and default RMS threshold for voice activity detection.
MODEL_RATE = 16000
SLOT_MS = 5
SPEECH_LEVEL = 0.05

# This Kaiser-windowed sinc filter is flat up to 7/8 of the lower Nyquist frequency and attenuates by 60 dB from 9/8.
_ZERO_CROSSINGS = 16
_KAISER_BETA = 6.0


@lru_cache(maxsize=4096)
def _sinc_kernel(fraction: float, bandwidth: float, reach: int) -> np.ndarray:
    distance = np.arange(1 - reach, reach + 1) - fraction
    weights = np.sinc(distance * bandwidth) * np.i0(
        _KAISER_BETA * np.sqrt(1 - (distance / reach) ** 2)
    )
    return (weights / weights.sum()).astype(np.float32)


def _resampling_params(
    source_rate: int, target_rate: int
) -> tuple[int, int, float, int]:
    rate_gcd = math.gcd(source_rate, target_rate)
    bandwidth = min(1.0, target_rate / source_rate)
    return (
        target_rate // rate_gcd,
        source_rate // rate_gcd,
        bandwidth,
        math.ceil(_ZERO_CROSSINGS / bandwidth),
    )


def source_span(
    start: int, stop: int, source_rate: int, target_rate: int
) -> tuple[slice, int]:
    """Return the input slice ``resample`` needs for outputs ``start:stop``, and the leading output count to skip."""
    up, down, _, half_width = _resampling_params(source_rate, target_rate)
    cycles = max(0, (start * down // up - half_width) // down)
    return slice(cycles * down, stop * down // up + half_width + 1), start - cycles * up


def resample(samples: np.ndarray, source_rate: int, target_rate: int) -> np.ndarray:
    """Resample 16-bit audio to ``ceil(n * target / source)`` samples with a band-limited, zero-delay filter."""
    if source_rate == target_rate or not len(samples):
        return samples
    up, down, bandwidth, half_width = _resampling_params(source_rate, target_rate)
    # Pad with the edge samples so that a DC offset does not cause ringing at the boundaries.
    padded = np.concatenate(
        [samples[:1].repeat(half_width - 1), samples, samples[-1:].repeat(half_width)],
        dtype=np.float32,
    )
    windows = sliding_window_view(padded, 2 * half_width)
    result = np.empty(-(-len(samples) * up // down), np.int16)
    # Polyphase filtering: outputs `up` samples apart have the same fractional input offset, so they share a kernel.
    for phase in range(min(up, len(result))):
        start, remainder = divmod(phase * down, up)
        if remainder == 0 and up > down:
            result[phase::up] = samples[start::down]
        else:
            values = np.einsum(
                "ij,j->i",
                windows[start::down],
                _sinc_kernel(remainder / up, bandwidth, half_width),
            )
            result[phase::up] = np.rint(values, out=values).clip(
                -FULL_SCALE, FULL_SCALE - 1, out=values
            )
    return result


def slot_size(sample_rate: int) -> int:
    """Return the number of samples in a slot."""
    return max(1, sample_rate * SLOT_MS // 1000)


def blocks(values: np.ndarray, size: int) -> np.ndarray:
    """Reshape ``values`` into rows of length ``size``, dropping any trailing partial block."""
    return values[: len(values) // size * size].reshape(-1, size)


def block_rms(waveform: np.ndarray, size: int) -> np.ndarray:
    """Compute the root mean square of each complete block."""
    rows = blocks(waveform, size)
    return np.sqrt(np.einsum("ij,ij->i", rows, rows, dtype=np.float64) / size)


def detect_active_slots(
    samples: np.ndarray, threshold: float = SPEECH_LEVEL
) -> np.ndarray:
    """Return a mask of the slots whose RMS exceeds ``threshold``. Expects 16-bit samples at ``MODEL_RATE``."""
    return block_rms(to_waveform(samples), slot_size(MODEL_RATE)) > threshold


def runs(mask: np.ndarray) -> np.ndarray:
    """Return the ``(start, stop)`` indices of each maximal run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def find_split_points(is_active: np.ndarray, max_slots: int) -> list[int]:
    """Return the slot boundaries, including both ends, that split a channel into chunks without cutting speech.

    A chunk exceeds ``max_slots`` only if it is continuous speech. Splits prefer the longest pause in a chunk's
    second half, since a long pause is more likely to be a sentence boundary than a short one.
    """
    can_split = np.ones(len(is_active) + 1, bool)
    can_split[1:-1] = ~(is_active[:-1] & is_active[1:])
    split_points = [0]
    while len(is_active) - split_points[-1] > max_slots:
        search_start = split_points[-1] + 1
        split_points.append(
            search_start + _find_best_split(can_split[search_start:], max_slots)
        )
    return (
        split_points
        if split_points[-1] == len(is_active)
        else [*split_points, len(is_active)]
    )


def _find_best_split(can_split: np.ndarray, max_slots: int) -> int:
    """Return the midpoint of the longest pause between ``max_slots // 2`` and ``max_slots``.

    Falls back to the last valid split point before that range, then to the first one after it.
    """
    halfway = max_slots // 2
    if candidate_pauses := runs(can_split[halfway:max_slots]).tolist():
        start, stop = max(candidate_pauses, key=lambda pause: pause[1] - pause[0])
        return halfway + (start + stop) // 2
    first_half_splits = np.flatnonzero(can_split[:halfway])
    return int(
        first_half_splits[-1] if len(first_half_splits) else np.argmax(can_split)
    )

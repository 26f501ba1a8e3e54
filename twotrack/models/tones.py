"""A recogniser for tone speech, a synthetic speech substitute that needs neither model weights nor a GPU.

Tone speech encodes UTF-8 text as 5 ms tones: symbol ``k`` of 16 is a tone of ``400 + 200 * k`` Hz, and two
symbols encode a byte. It exercises the full pipeline around a real model, with an exact expected output.
"""

from dataclasses import dataclass

import numpy as np

from twotrack.audio import signal
from twotrack.models.base import Recogniser

_SLOT_SAMPLES = signal.slot_size(signal.MODEL_RATE)
_ANGLES = (
    2
    * np.pi
    * np.outer(np.arange(_SLOT_SAMPLES) / signal.MODEL_RATE, 400 + 200 * np.arange(16))
)
_COSINES = np.cos(_ANGLES).astype(np.float32)
_SINES = np.sin(_ANGLES).astype(np.float32)

# Tone decoding is exact, so every segment gets the same high-confidence scores.
_SCORES = {
    "temperature": 0.0,
    "avg_logprob": -0.25,
    "compression_ratio": 1.5,
    "no_speech_prob": 0.125,
}


@dataclass(frozen=True)
class ToneModel:
    """Transcribes each run of slots with RMS above ``threshold`` as a segment, and always reports ``language``."""

    threshold: float = signal.SPEECH_LEVEL
    language: str = "und"

    def load(self) -> Recogniser:
        """Return a recogniser. There are no weights to load."""
        return Recogniser(signal.MODEL_RATE, self.transcribe)

    def transcribe(self, waveform: np.ndarray) -> dict:
        """Transcribe a 16 kHz waveform by decoding the dominant tone in each active slot."""
        active = signal.block_rms(waveform, _SLOT_SAMPLES) > self.threshold
        active_slots = signal.blocks(waveform, _SLOT_SAMPLES)[active]
        symbols = np.zeros(len(active), np.uint8)
        symbols[active] = np.argmax(
            (active_slots @ _COSINES) ** 2 + (active_slots @ _SINES) ** 2, axis=1
        )
        segments = [
            _build_segment(index, start, symbols[start:stop])
            for index, (start, stop) in enumerate(signal.runs(active).tolist())
        ]
        text = " ".join(segment["text"] for segment in segments)
        return {"text": text, "segments": segments, "language": self.language}


TONES = ToneModel()


def _build_segment(index: int, first_slot: int, symbols: np.ndarray) -> dict:
    text_bytes = (symbols[:-1:2] << 4 | symbols[1::2]).tobytes()
    start_ms = first_slot * signal.SLOT_MS
    return {
        "id": index,
        "seek": start_ms // 10,
        "start": start_ms / 1000,
        "end": (start_ms + len(symbols) * signal.SLOT_MS) / 1000,
        "text": text_bytes.decode(errors="replace"),
        "tokens": list(text_bytes),
        **_SCORES,
    }

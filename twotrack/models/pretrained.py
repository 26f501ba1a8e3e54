"""Speech recognition with a pretrained Whisper model. Requires the ``speech`` extra on executors."""

from contextlib import nullcontext
from dataclasses import dataclass

from twotrack import storage
from twotrack.audio.signal import MODEL_RATE
from twotrack.models.base import Recogniser, assigned_gpu

# Whisper model sizes, from fastest to most accurate.
MODEL_SIZES = ("tiny", "base", "small", "medium", "large", "large-v2")


@dataclass(frozen=True)
class PretrainedModel:
    """A pretrained Whisper model with automatic language detection.

    ``device`` defaults to the task's assigned GPU, falling back to any GPU and then the CPU. ``weights`` is an
    optional path to a checkpoint on shared storage, which is loaded instead of downloading the published weights.
    """

    size: str = "base"
    device: str | None = None
    weights: str | None = None

    def __post_init__(self) -> None:
        if self.size not in MODEL_SIZES:
            raise ValueError(
                f"Unknown model size {self.size!r}; choose one of {', '.join(MODEL_SIZES)}."
            )

    def load(self) -> Recogniser:
        """Load the weights, downloading them on first use on each machine."""
        try:
            import torch
            import whisper
        except ImportError as error:
            raise ImportError(
                f"Human speech needs the module {error.name!r} on every executor: install twotrack[speech]."
            ) from error
        gpu = "cuda" if assigned_gpu() is None else f"cuda:{assigned_gpu()}"
        device = self.device or (gpu if torch.cuda.is_available() else "cpu")
        with (
            storage.local_path(self.weights) if self.weights else nullcontext(self.size)
        ) as checkpoint:
            return Recogniser(
                MODEL_RATE, whisper.load_model(checkpoint, device=device).transcribe
            )

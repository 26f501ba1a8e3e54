"""The speech model interface used by the transcription functions."""

from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple, Protocol

import numpy as np
from pyspark import TaskContext


class Recogniser(NamedTuple):
    """A loaded model: ``transcribe`` takes a mono waveform at ``sample_rate`` and returns a transcript."""

    sample_rate: int
    transcribe: Callable[[np.ndarray], dict]


class SpeechModel(Protocol):
    """A picklable, hashable model spec, such as a frozen dataclass."""

    def load(self) -> Recogniser:
        """Load the model, including any expensive initialization. Runs on the workers."""


def recogniser(model: SpeechModel) -> Recogniser:
    """Load and cache a model per worker process, reloading it if Spark assigns the task a different GPU."""
    return _load_model(model, assigned_gpu())


def assigned_gpu() -> str | None:
    """Return the address of the GPU that Spark assigned to the current task, if any."""
    task_context = TaskContext.get()
    gpu_resource = task_context.resources().get("gpu") if task_context else None
    return gpu_resource.addresses[0] if gpu_resource else None


@lru_cache(maxsize=2)
def _load_model(model: SpeechModel, gpu: str | None) -> Recogniser:
    return model.load()

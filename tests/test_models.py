"""Tests for loading and saving models. Optional dependencies are replaced with stubs."""

import sys
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext

from twotrack import storage
from twotrack.functions.speech import recognise
from twotrack.models import (
    PretrainedModel,
    StoredModel,
    ToneModel,
    as_model,
    base,
    recogniser,
    save_model,
)
from twotrack.models.registry import latest_models_by_size, pretrained_model
from twotrack.sources.tables import load_table


@pytest.fixture
def loads(monkeypatch) -> list[tuple[str, str]]:
    """Stub whisper and a CUDA-enabled torch, and record the (name, device) of each model load."""
    load_calls = []

    def load_model(name: str, device: str):
        load_calls.append((name, device))
        return SimpleNamespace(
            transcribe=lambda waveform: {
                "text": f"{len(waveform)} {waveform.dtype} {waveform.max()}"
            }
        )

    monkeypatch.setitem(sys.modules, "whisper", SimpleNamespace(load_model=load_model))
    monkeypatch.setitem(
        sys.modules,
        "torch",
        SimpleNamespace(cuda=SimpleNamespace(is_available=lambda: True)),
    )
    base._load_model.cache_clear()
    return load_calls


def test_model_is_loaded_once_and_receives_16_khz_float32(loads):
    for _ in range(3):
        assert recognise(as_model("small"), np.full(800, 16384, np.int16), 8000) == {
            "text": "1600 float32 0.5"
        }
    assert loads == [("small", "cuda")]


def test_device_selection_uses_task_resources_and_cuda_availability(loads, monkeypatch):
    task_context = SimpleNamespace(
        resources=lambda: {"gpu": SimpleNamespace(addresses=["3"])}
    )
    monkeypatch.setattr(TaskContext, "get", lambda: task_context)
    PretrainedModel().load()
    PretrainedModel(device="mps").load()
    sys.modules["torch"].cuda.is_available = lambda: False
    PretrainedModel().load()
    assert [device for _, device in loads] == ["cuda:3", "mps", "cpu"]


def test_model_is_cached_per_gpu(loads, monkeypatch):
    gpu = SimpleNamespace()
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(resources=lambda: {"gpu": gpu})
    )
    for gpu.addresses in (["0"], ["0"], ["1"]):
        recogniser(PretrainedModel())
    assert [device for _, device in loads] == ["cuda:0", "cuda:1"]


def test_remote_weights_are_downloaded_and_reloaded_when_changed(loads, tmp_path):
    sys.modules["whisper"].load_model = lambda name, device: SimpleNamespace(
        transcribe=Path(name).read_bytes()
    )
    for weights in (b"first", b"second"):
        storage.write_bytes(f"{tmp_path}/tuned.pt", weights)
        stored_model = save_model(
            PretrainedModel(weights=f"{tmp_path}/tuned.pt"), "mock:///models/speech"
        )
        assert recogniser(as_model(stored_model)).transcribe == weights


def test_registry_returns_model_for_each_registered_size(spark, awkward_dir):
    models = latest_models_by_size(
        load_table(spark, awkward_dir, "model_versions"), pretrained_model
    )
    assert len(models) > 1 and all(
        model == PretrainedModel(size) for size, model in models.items()
    )


def test_missing_dependencies_and_unknown_sizes_raise_errors(monkeypatch):
    monkeypatch.setitem(sys.modules, "torch", None)
    monkeypatch.setitem(sys.modules, "mlflow.artifacts", None)
    with pytest.raises(ImportError, match="'torch'"):
        PretrainedModel("tiny").load()
    with pytest.raises(LookupError, match="MLflow"):
        StoredModel("models:/speech/1").resolve()
    with pytest.raises(ValueError, match="enormous"):
        as_model("enormous")


def test_saved_artifact_includes_weights(loads, tmp_path):
    (tmp_path / "tuned.pt").write_bytes(b"weights")
    save_model(
        PretrainedModel("medium", weights=str(tmp_path / "tuned.pt")),
        str(tmp_path / "artifact"),
    ).load()
    ((weights_path, _),) = loads
    assert (
        Path(weights_path).parent == tmp_path / "artifact"
        and Path(weights_path).read_bytes() == b"weights"
    )


@pytest.mark.parametrize("uri", ["runs:/1/model", "..", "../../outside"])
def test_model_uri_cannot_escape_store_directory(tmp_path, uri):
    stored_model = save_model(ToneModel(0.2, "es"), uri, str(tmp_path))
    assert (
        stored_model.resolve() == ToneModel(0.2, "es")
        and Path(stored_model.folder).resolve().parent == tmp_path
    )


def test_registry_uris_are_downloaded(tmp_path, monkeypatch):
    save_model(ToneModel(0.3), str(tmp_path))
    registry = {"models:/speech/1": str(tmp_path)}
    artifacts = SimpleNamespace(
        download_artifacts=lambda artifact_uri: registry[artifact_uri]
    )
    monkeypatch.setitem(sys.modules, "mlflow.artifacts", artifacts)
    assert StoredModel("models:/speech/1").resolve() == ToneModel(0.3)

"""Persist models as artifacts so that a job can reference one by URI and load the same model on every run."""

import hashlib
import json
from dataclasses import asdict, dataclass, replace
from typing import Self
from urllib.parse import quote

from twotrack import storage
from twotrack.models.base import Recogniser, SpeechModel
from twotrack.models.pretrained import PretrainedModel
from twotrack.models.tones import ToneModel

_MODEL_CLASSES = {cls.__name__: cls for cls in (PretrainedModel, ToneModel)}
_METADATA_FILE = "model.json"
_REGISTRY_SCHEMES = ("runs:", "models:")


@dataclass(frozen=True)
class StoredModel:
    """A reference to the model artifact identified by ``uri``.

    If ``store`` is set, the URI is the name under which the model was saved in that folder. Otherwise it is the path
    of the artifact folder, or its ``runs:`` or ``models:`` URI in an MLflow registry. Jobs use a ``pinned`` copy,
    whose ``description`` is a snapshot of the artifact's metadata taken at job start.
    """

    uri: str
    store: str | None = None
    description: str | None = None

    @property
    def folder(self) -> str:
        """The artifact's location on local or shared storage."""
        if self.store is not None:
            return storage.join(self.store, f"uri={quote(self.uri, safe='')}")
        return (
            _download(self.uri) if self.uri.startswith(_REGISTRY_SCHEMES) else self.uri
        )

    def pinned(self) -> Self:
        """Return this model pinned to its current metadata. An unknown URI raises ``LookupError``, with no fallback."""
        if self.description is not None:
            return self
        if not storage.is_file(
            metadata_path := storage.join(self.folder, _METADATA_FILE)
        ):
            raise LookupError(f"No model is stored under {self.uri!r}.")
        return replace(self, description=storage.read_bytes(metadata_path).decode())

    def resolve(self) -> PretrainedModel | ToneModel:
        """Build the model spec from the artifact's metadata."""
        settings = json.loads(self.pinned().description)
        if settings.get("weights"):
            settings["weights"] = storage.join(self.folder, settings["weights"])
        return _MODEL_CLASSES[settings.pop("kind")](**settings)

    def load(self) -> Recogniser:
        """Resolve and load the stored model."""
        return self.resolve().load()


def save_model(
    model: PretrainedModel | ToneModel, uri: str, store: str | None = None
) -> StoredModel:
    """Save a model and any custom weights. The metadata file is written last and acts as the commit marker."""
    stored = StoredModel(uri, store)
    settings = {"kind": type(model).__name__, **asdict(model)}
    with storage.publishing(stored.folder) as artifact:
        if weights := settings.get("weights"):
            # Weights are content-addressed, so new ones change the metadata without overwriting those of running jobs.
            settings["weights"] = f"weights-{storage.sha256(weights)}.pt"
            artifact.copy(weights, settings["weights"])
        artifact.write(_METADATA_FILE, json.dumps(settings).encode())
    return stored


def as_model(model: SpeechModel | str) -> SpeechModel:
    """Normalize a job's model argument: convert a size string to a ``PretrainedModel`` and pin a ``StoredModel``."""
    if isinstance(model, str):
        return PretrainedModel(model)
    return model.pinned() if isinstance(model, StoredModel) else model


def model_digest(model: SpeechModel | str) -> str:
    """Return a SHA-256 fingerprint of the model's type, settings and stored weights."""
    model = as_model(model)
    return hashlib.sha256(
        (model.description if isinstance(model, StoredModel) else repr(model)).encode()
    ).hexdigest()


def _download(uri: str) -> str:
    try:
        from mlflow.artifacts import download_artifacts
    except ImportError as error:
        raise LookupError(
            f"{uri!r} needs either a store folder or MLflow: install twotrack[registry]."
        ) from error
    return download_artifacts(artifact_uri=uri)

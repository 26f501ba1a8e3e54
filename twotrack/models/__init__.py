"""Speech models. Each model is a lightweight spec that is serialized with tasks and loaded once per worker."""

from twotrack.models.base import Recogniser, SpeechModel, recogniser
from twotrack.models.pretrained import MODEL_SIZES, PretrainedModel
from twotrack.models.stored import StoredModel, as_model, model_digest, save_model
from twotrack.models.tones import TONES, ToneModel

__all__ = [
    "MODEL_SIZES",
    "TONES",
    "PretrainedModel",
    "Recogniser",
    "SpeechModel",
    "StoredModel",
    "ToneModel",
    "as_model",
    "model_digest",
    "recogniser",
    "save_model",
]

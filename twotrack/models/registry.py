"""Select models from a ``model_versions`` table, which also contains failed runs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from twotrack.models.pretrained import MODEL_SIZES, PretrainedModel
from twotrack.models.stored import StoredModel, save_model
from twotrack.models.tones import ToneModel
from twotrack.operators.groups import newest

_VERSION_COLUMNS = ("model_version", "model_uri")

# Builds a model from a ``model_versions`` row.
ModelFactory = Callable[[Row], PretrainedModel | ToneModel]


def pretrained_model(version: Row) -> PretrainedModel:
    """Build a pretrained model of the registered size."""
    return PretrainedModel(version["model_size"])


def tone_model(version: Row) -> ToneModel:
    """Build a tone speech model with the registered threshold and language."""
    return ToneModel(
        version["threshold"], "und" if version["lang"] is None else version["lang"]
    )


def store_latest_model(
    model_versions: DataFrame, store: str, factory: ModelFactory
) -> StoredModel | None:
    """Save the latest finished version to ``store`` under its URI. Return None if no run has finished."""
    latest = (
        _filter_finished_runs(model_versions)
        .orderBy(*map(F.desc, _VERSION_COLUMNS))
        .first()
    )
    return (
        None
        if latest is None
        else save_model(factory(latest), latest["model_uri"], store)
    )


def latest_models_by_size(
    model_versions: DataFrame, factory: ModelFactory
) -> dict[str, PretrainedModel | ToneModel]:
    """Return the latest finished model for each size, ordered from smallest to largest."""
    candidates = _filter_finished_runs(model_versions).filter(
        F.col("model_size").isin(*MODEL_SIZES)
    )
    latest = {
        row["model_size"]: factory(row)
        for row in newest(candidates, ["model_size"], _VERSION_COLUMNS).collect()
    }
    return {size: latest[size] for size in MODEL_SIZES if size in latest}


def _filter_finished_runs(model_versions: DataFrame) -> DataFrame:
    return model_versions.filter(F.col("run_status") == "FINISHED")

"""Model store keyed by a digest of each model's training inputs and settings.

Layout::

    origin=2024-02-27/horizon=0/<digest>-<attempt>/model/         learner-specific model artifacts
    origin=2024-02-27/horizon=0/<digest>-<attempt>/manifest.json  written last; a model without it is ignored
    current/horizon=0/0000000003                                  model pointer; the highest version is current

Nothing is overwritten, so all completed models, including the current ones, remain usable if a run is interrupted.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from shelfcast.errors import MissingModelError
from shelfcast.functions.identity import digest
from shelfcast.models.learner import Learner, Model
from shelfcast.storage.files import Folder, generate_unique_name

MANIFEST = "manifest.json"


@dataclass(frozen=True)
class ModelSpec:
    """A model's training inputs and settings. A saved model is reused only if every field matches."""

    horizon: int
    origin: date | None
    features: tuple[str, ...]
    settings: dict[str, Any]
    n_rows: int
    n_valid: int
    fingerprint: int
    n_reclaimed: int = 0

    @property
    def shelf(self) -> str:
        """The partition path for this origin and horizon, relative to the store."""
        return f"origin={self.origin}/horizon={self.horizon}"

    @property
    def digest(self) -> str:
        """A short hash of all fields."""
        return digest(asdict(self))

    @classmethod
    def from_json(cls, fields: dict[str, Any]) -> ModelSpec:
        """Deserialize a spec from its manifest fields."""
        origin = fields["origin"] and date.fromisoformat(fields["origin"])
        return cls(**fields | {"origin": origin, "features": tuple(fields["features"])})


@dataclass(frozen=True)
class SavedModel:
    """A stored model and its metadata.

    Attributes:
        name: The model's folder, relative to the store.
        label_std: Standard deviation of the training labels, i.e. the error of the best constant prediction.
        valid_rmsle: Validation RMSLE, or ``None`` if there are no validation rows.
        was_loaded: Whether the model was loaded from the store rather than newly trained.
    """

    spec: ModelSpec
    model: Model
    name: str
    label_std: float | None
    valid_rmsle: float | None
    was_loaded: bool


class ModelStore:
    """A file-based model store. The root folder is created if it does not exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.folder.create()

    def save(
        self,
        spec: ModelSpec,
        model: Model,
        label_std: float | None,
        valid_rmsle: float | None,
    ) -> SavedModel:
        """Save a model to a new folder, then commit it by writing its manifest."""
        name = f"{spec.shelf}/{generate_unique_name(spec.digest)}"
        model.save(self.model_path(name))
        metrics = {"label_std": label_std, "valid_rmsle": valid_rmsle}
        self.write_manifest(
            name, {"spec": asdict(spec), **metrics, "fit": model.notes()}
        )
        return SavedModel(spec, model, name, label_std, valid_rmsle, was_loaded=False)

    def write_manifest(self, name: str, manifest: dict[str, Any]) -> None:
        """Write the manifest that marks the model in the folder ``name`` as complete."""
        self.folder.write_text(
            f"{name}/{MANIFEST}", json.dumps(manifest, indent=2, default=str)
        )

    def find(self, spec: ModelSpec, learner: Learner) -> SavedModel | None:
        """Load the completed model that matches ``spec``, if there is one."""
        for attempt in self._names(spec.shelf):
            name = f"{spec.shelf}/{attempt}"
            if attempt.startswith(spec.digest) and self.folder.has(
                f"{name}/{MANIFEST}"
            ):
                return self._load(name, learner)
        return None

    def promote(self, saved_model: SavedModel) -> None:
        """Set the current model for a horizon by writing a single pointer file."""
        horizon = saved_model.spec.horizon
        if self.current_name(horizon) != saved_model.name:
            version = max(map(int, self._promotions(horizon)), default=0) + 1
            self.folder.write_text(
                f"current/horizon={horizon}/{version:010d}", saved_model.name
            )

    def current_name(self, horizon: int) -> str | None:
        """Return the name of a horizon's current model, or ``None`` if none was promoted."""
        promotions = self._promotions(horizon)
        return (
            self.folder.read_text(f"current/horizon={horizon}/{promotions[-1]}")
            if promotions
            else None
        )

    def current(self, horizon: int, learner: Learner) -> SavedModel:
        """Load a horizon's current model."""
        name = self.current_name(horizon)
        if name is None:
            raise MissingModelError(
                f"{self.folder.path} has no current model for horizon {horizon}; train one first"
            )
        return self._load(name, learner)

    def model_path(self, name: str) -> str:
        """Return the path to a model's learner-specific artifacts."""
        return self.folder.child(f"{name}/model")

    def _load(self, name: str, learner: Learner) -> SavedModel:
        manifest = json.loads(self.folder.read_text(f"{name}/{MANIFEST}"))
        spec = ModelSpec.from_json(manifest["spec"])
        if spec.settings["learner"] != learner.settings()["learner"]:
            raise MissingModelError(
                f"{name} can only be loaded by the learner {spec.settings['learner']}"
            )
        model = learner.load(self.spark, self.model_path(name), spec.features)
        return SavedModel(
            spec,
            model,
            name,
            manifest["label_std"],
            manifest["valid_rmsle"],
            was_loaded=True,
        )

    def _promotions(self, horizon: int) -> list[str]:
        return [
            name for name in self._names(f"current/horizon={horizon}") if name.isdigit()
        ]

    def _names(self, subfolder: str) -> list[str]:
        return Folder(self.spark, self.folder.child(subfolder)).names()

"""Persist models on shared storage and verify their integrity on load.

A saved model is a folder of JSON documents with a ``SHA256SUMS`` manifest in ``sha256sum`` format.
JSON round-trips doubles exactly and, unlike pickle, cannot execute code on load. Digests detect corruption
and accidental edits; access controls must guard against anyone who could also rewrite the manifest.
"""

import hashlib
import json
from collections.abc import Mapping
from typing import Any

from py4j.protocol import Py4JJavaError

from riskweave.errors import ModelNotFoundError, ModelIntegrityError
from riskweave.models.credit import BoostedLearner, CreditModel
from riskweave.models.explainer import Explainer
from riskweave.models.isolation import FraudDetector
from riskweave.operators.fraud import ANOMALY_FEATURES
from riskweave.schemas import CREDIT_FEATURES
from riskweave.sources.paths import SharedPath
from riskweave.sources.tables import VersionedFolder

DIGEST_FILE = "SHA256SUMS"
MODEL_FILE = "model.json"
FEATURES_FILE = "features.json"
RECORD_FILE = "record.json"
ARTIFACT_FILES = (MODEL_FILE, FEATURES_FILE, RECORD_FILE)

MODEL_FEATURES = {
    "credit": list(CREDIT_FEATURES),
    "boosted_trees": list(CREDIT_FEATURES),
    "explainer": list(CREDIT_FEATURES),
    "fraud": list(ANOMALY_FEATURES),
}

TrainingRecord = Mapping[str, Any]


class ModelStore:
    """A versioned store of named models, each with its feature list and training record.

    Loading raises ``ModelNotFoundError`` if no version is published, and ``ModelIntegrityError`` if the latest
    version fails verification.
    """

    def __init__(self, folder: SharedPath):
        self.folder = folder

    def versions(self, name: str) -> VersionedFolder:
        """Return the model's versioned folder. Saving a new version leaves earlier ones unchanged."""
        return VersionedFolder(self.folder / name)

    def has(self, name: str) -> bool:
        """Return whether the model has a published version."""
        return self.versions(name).latest() is not None

    def save_credit(
        self, model: CreditModel, record: TrainingRecord | None = None
    ) -> None:
        """Save the credit default model with its audit record."""
        self._save(
            "credit", {"folds": model.fold_rows(), "nodes": model.node_rows()}, record
        )

    def load_credit(self) -> CreditModel:
        """Load the credit default model."""
        payload = self._load("credit", MODEL_FILE)
        return CreditModel.from_rows(payload["folds"], payload["nodes"])

    def save_boosted_trees(self, trees: BoostedLearner) -> None:
        """Save a single, uncalibrated tree learner with its splits, leaf values and gains."""
        self._save(
            "boosted_trees", {"intercept": trees.intercept, "nodes": trees.nodes}
        )

    def load_boosted_trees(self) -> BoostedLearner:
        """Load the single tree learner."""
        return BoostedLearner(**self._load("boosted_trees", MODEL_FILE))

    def save_explainer(self, explainer: Explainer) -> None:
        """Save the explainer's trees and background rows."""
        trees = {"intercept": explainer.trees.intercept, "nodes": explainer.trees.nodes}
        self._save("explainer", {**trees, "background": explainer.background})

    def load_explainer(self) -> Explainer:
        """Load the explainer."""
        payload = self._load("explainer", MODEL_FILE)
        return Explainer(
            BoostedLearner(payload["intercept"], payload["nodes"]),
            payload["background"],
        )

    def save_fraud(
        self, detector: FraudDetector, record: TrainingRecord | None = None
    ) -> None:
        """Save the fraud detector with its training record."""
        self._save("fraud", {"nodes": detector.nodes}, record)

    def load_fraud(self) -> FraudDetector:
        """Load the fraud detector."""
        return FraudDetector(self._load("fraud", MODEL_FILE)["nodes"])

    def record(self, name: str) -> TrainingRecord:
        """Load the model's training record."""
        return self._load(name, RECORD_FILE)

    def _save(
        self, name: str, payload: TrainingRecord, record: TrainingRecord | None = None
    ) -> None:
        documents = {
            MODEL_FILE: payload,
            FEATURES_FILE: MODEL_FEATURES[name],
            RECORD_FILE: record or {},
        }
        files = {
            file: json.dumps(document, separators=(",", ":")).encode()
            for file, document in documents.items()
        }
        with self.versions(name).publish() as version:
            for file, content in {
                **files,
                DIGEST_FILE: _build_digest_manifest(files),
            }.items():
                (version / file).write_bytes(content)

    def _load(self, name: str, file_name: str) -> TrainingRecord:
        """Load an artifact, verifying and parsing the same bytes to avoid a time-of-check to time-of-use race."""
        version = self.versions(name).latest()
        if version is None:
            raise ModelNotFoundError(
                f"No {name} model is saved in {self.folder}; train one first."
            )
        try:
            manifest = (version / DIGEST_FILE).read_bytes()
            files = {file: (version / file).read_bytes() for file in ARTIFACT_FILES}
        except Py4JJavaError as error:
            raise ModelIntegrityError(
                f"The files or digests of {version} cannot be read."
            ) from error
        if manifest != _build_digest_manifest(files):
            raise ModelIntegrityError(
                f"The files of {version} do not match their SHA-256 digests."
            )
        if json.loads(files[FEATURES_FILE]) != MODEL_FEATURES[name]:
            raise ModelIntegrityError(
                f"The model in {version} was trained on other features."
            )
        return json.loads(files[file_name])


def get_model_store(output_folder: SharedPath) -> ModelStore:
    """Return the model store inside a training job's output folder."""
    return ModelStore(output_folder / "models")


def _build_digest_manifest(files: Mapping[str, bytes]) -> bytes:
    return "".join(
        f"{hashlib.sha256(content).hexdigest()}  {file}\n"
        for file, content in files.items()
    ).encode()

"""Resolve the models to serve: those saved by a training run, falling back to those supplied with the input tables."""

from pyspark.sql import SparkSession

from riskweave.errors import ModelNotFoundError
from riskweave.models.credit import CreditModel
from riskweave.models.explainer import Explainer
from riskweave.models.isolation import FraudDetector
from riskweave.sources import fixed_inputs
from riskweave.sources.model_store import ModelStore, TrainingRecord, get_model_store
from riskweave.sources.paths import SharedPath


class ServedModels:
    """Loads each model from the store, verifying its digests, or from the data folder if it is not in the store."""

    def __init__(
        self, spark: SparkSession, data_dir: str, store: ModelStore | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.store = store

    @classmethod
    def at(
        cls, spark: SparkSession, data_dir: str, models_dir: str | None
    ) -> "ServedModels":
        """Create a loader. ``models_dir``, if given, is a training run's output folder and must contain models."""
        store = get_model_store(SharedPath(spark, models_dir)) if models_dir else None
        if store and not store.folder.exists():
            raise ModelNotFoundError(
                f"No model is saved in {models_dir}; train one first."
            )
        return cls(spark, data_dir, store)

    def is_saved(self, name: str) -> bool:
        """Return whether the named model is served from the store."""
        return self.store is not None and self.store.has(name)

    def facts(self, name: str) -> TrainingRecord:
        """Return the model's metadata: its ``origin`` (saved or supplied) and its training record, if any."""
        return (
            {"origin": "saved", **self.store.record(name)}
            if self.is_saved(name)
            else {"origin": "supplied"}
        )

    def credit(self) -> CreditModel:
        """Load the credit default model."""
        if self.is_saved("credit"):
            return self.store.load_credit()
        return fixed_inputs.read_credit_model(self.spark, self.data_dir)

    def explainer(self, model: CreditModel) -> Explainer | None:
        """Load the explainer that matches the credit default model, or return None if there is none."""
        if self.is_saved("explainer") and (
            saved_explainer := self.store.load_explainer()
        ).explains(model):
            return saved_explainer
        return (
            None
            if self.is_saved("credit")
            else fixed_inputs.read_explainer(self.spark, self.data_dir, model)
        )

    def detector(self) -> FraudDetector:
        """Load the fraud detector."""
        if self.is_saved("fraud"):
            return self.store.load_fraud()
        return fixed_inputs.read_fraud_detector(self.spark, self.data_dir)

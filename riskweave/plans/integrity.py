"""Audit check that verifies, on the configured storage, that only intact models can be loaded."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskweave.cluster import run_concurrently
from riskweave.errors import ModelNotFoundError, ModelIntegrityError
from riskweave.functions.formulas import records_to_dataframe, aggregate_by
from riskweave.operators.fraud import SCORE_INPUTS, ScoreRange
from riskweave.operators.portfolio import MEAN_PD
from riskweave.plans.credit import load_featured_book
from riskweave.sources.inputs import read_table
from riskweave.sources.model_store import (
    DIGEST_FILE,
    ARTIFACT_FILES,
    MODEL_FILE,
    ModelStore,
)
from riskweave.sources.paths import resolve_output_folder
from riskweave.sources.served_models import ServedModels
from riskweave.sources.tables import VersionedFolder

STORE_STATES = ("intact", "altered", "digest_missing", "absent")
OUTCOME_COLUMNS = {
    "model_name": "string",
    "store_state": "string",
    "outcome": "string",
    "check_value": "double",
}


def model_store_integrity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the released models and try to load each one from a store in each of the ``STORE_STATES``.

    A model that loads is applied to its full input table, and ``check_value`` summarizes the
    result for comparison with the release. The checks run in a dedicated folder.
    """

    def compute_mean_pd(store: ModelStore) -> float:
        return (
            aggregate_by(
                store.load_credit().score(load_featured_book(spark, data_dir)),
                mean=MEAN_PD,
            )
            .first()
            .mean
        )

    def compute_mean_raw_score(store: ModelStore) -> float:
        transactions = read_table(
            spark, data_dir, "card_transactions", ["transaction_id", *SCORE_INPUTS]
        )
        return (
            aggregate_by(
                store.load_fraud().score_once(transactions, ScoreRange()),
                mean="avg(raw_score)",
            )
            .first()
            .mean
        )

    def get_base_value(store: ModelStore) -> float:
        return store.load_explainer().base_value

    checks = {
        "credit": compute_mean_pd,
        "explainer": get_base_value,
        "fraud": compute_mean_raw_score,
    }
    released_models = ServedModels(spark, data_dir)
    model, detector = run_concurrently(
        spark, released_models.credit, released_models.detector
    )
    with VersionedFolder(
        resolve_output_folder(spark, output_dir) / "integrity_drills"
    ).publish() as audit_folder:
        stores = {state: ModelStore(audit_folder / state) for state in STORE_STATES}
        stores["intact"].save_credit(model)
        if explainer := released_models.explainer(model):
            stores["intact"].save_explainer(explainer)
        stores["intact"].save_fraud(detector)
        outcomes = run_concurrently(
            spark,
            *(
                partial(_run_integrity_checks, stores, name, check)
                for name, check in checks.items()
            ),
        )
    return records_to_dataframe(
        spark, [row for rows in outcomes for row in rows], OUTCOME_COLUMNS
    )


def _run_integrity_checks(
    stores: dict[str, ModelStore], name: str, check: Callable[[ModelStore], float]
) -> list[dict]:
    intact_version = stores["intact"].versions(name).latest()
    intact_files = {
        file: (intact_version / file).read_bytes()
        for file in (*ARTIFACT_FILES, DIGEST_FILE)
    }
    corrupted_model = bytearray(intact_files[MODEL_FILE])
    corrupted_model[len(corrupted_model) // 2] ^= 1
    files_by_state = {
        "altered": {**intact_files, MODEL_FILE: bytes(corrupted_model)},
        "digest_missing": {file: intact_files[file] for file in ARTIFACT_FILES},
    }
    for state, state_files in files_by_state.items():
        with stores[state].versions(name).publish() as version:
            for file, content in state_files.items():
                (version / file).write_bytes(content)
    return [
        {"model_name": name, "store_state": state, **_try_load_model(check, store)}
        for state, store in stores.items()
    ]


def _try_load_model(check: Callable[[ModelStore], float], store: ModelStore) -> dict:
    try:
        return {"outcome": "loaded", "check_value": check(store)}
    except ModelIntegrityError:
        return {"outcome": "refused"}
    except ModelNotFoundError:
        return {"outcome": "needs_training"}

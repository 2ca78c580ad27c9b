"""Export newly trained models as input tables for deployment to another site."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskweave.errors import ModelIntegrityError
from riskweave.functions.formulas import records_to_dataframe
from riskweave.schemas import INPUT_TABLES, arrow_schema
from riskweave.sources.model_store import get_model_store
from riskweave.sources.paths import resolve_output_folder
from riskweave.sources.tables import VersionedFolder


def export_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the saved, retrained models as the three release tables and return their paths.

    ``data_dir`` is not modified. To deploy the release, copy its tables there.
    """
    folder = resolve_output_folder(spark, output_dir)
    store = get_model_store(folder)
    model = store.load_credit()
    explainer = store.load_explainer()
    if not explainer.explains(model):
        raise ModelIntegrityError(
            f"The explainer in {store.folder} belongs to another model; do a run to renew it."
        )
    rows_by_table = {
        "credit_folds": [
            {**fold, "background": explainer.background} for fold in model.fold_rows()
        ],
        "credit_trees": model.node_rows(),
        "fraud_trees": store.load_fraud().nodes,
    }
    with VersionedFolder(folder / "release").publish() as release_folder:
        paths = {
            name: str(release_folder / f"{name}.parquet") for name in rows_by_table
        }
        for name, rows in rows_by_table.items():
            table_df = spark.createDataFrame(
                pa.Table.from_pylist(rows, arrow_schema(INPUT_TABLES[name]))
            )
            table_df.coalesce(1).write.parquet(paths[name])
    manifest = [
        {"path": paths[name], "replaces": f"{data_dir}/{name}.parquet"}
        for name in rows_by_table
    ]
    return records_to_dataframe(
        spark, manifest, {"path": "string", "replaces": "string"}
    )

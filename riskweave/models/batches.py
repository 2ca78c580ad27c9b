"""Batch inference with a fitted model using Arrow UDFs.

In SQL, a model release of 1,500 trees would be an expression with 45,000 branches, far more than
Spark can compile. The model is instead shipped to the executors and applied with NumPy to the
feature columns only. All other columns stay in the JVM, and no shuffle is needed.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def predict_in_batches(
    model: Callable[[np.ndarray], pa.Array], inputs: Mapping[str, str], result_type: str
) -> Column:
    """Return a prediction column, passing the non-null ``inputs`` to ``model`` as an (n_features, n_rows) matrix."""

    def apply_model(*features: pa.Array) -> pa.Array:
        return model(np.stack([feature.to_numpy() for feature in features]))

    return F.arrow_udf(apply_model, result_type)(*map(F.expr, inputs.values()))

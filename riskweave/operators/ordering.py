"""Global row numbering without shuffling the whole table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.cluster import materialize
from riskweave.functions.formulas import with_columns, format_literals

# monotonically_increasing_id() stores the partition ID in its upper bits and the row index in the lower 33.
_ROW_INDEX_BITS = 33


def with_row_number(
    df: DataFrame, name: str, order_by: Sequence[Column | str], start: int = 0
) -> DataFrame:
    """Add a global row number following the given total order.

    Rows are range-partitioned, then sorted and numbered within each partition. Range boundaries are
    sampled, so the data is checkpointed to fix them before one count per partition is collected for the offsets.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        with_columns(partitioned, sort_id="monotonically_increasing_id()")
    )
    partition_id_expr = f"int(shiftright(sort_id, {_ROW_INDEX_BITS}))"
    partition_sizes = dict(indexed.groupBy(F.expr(partition_id_expr)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    row_number_expr = f"array({format_literals(offsets)})[{partition_id_expr}] + (sort_id & {2**_ROW_INDEX_BITS - 1})"
    return with_columns(indexed, **{name: row_number_expr}).drop("sort_id")


def with_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add each row's unique, 1-based global rank as ``place``."""
    return with_columns(
        with_row_number(df, "place", order_by, start=1), place="int(place)"
    )


def top_n(
    df: DataFrame, n: int, order_by: Sequence[Column | str], name: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(name, F.row_number().over(Window.orderBy(*order_by)))

"""Shared streaming helpers: explicit schemas, checkpoints next to the output, and disk-backed state.

Each job processes all available data and then stops. When restarted with the same output directory,
by a scheduler or after a failure, it resumes from its checkpoint.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskweave.schemas import INPUT_TABLES, to_ddl
from riskweave.sources.inputs import require_columns_in_every_file
from riskweave.sources.paths import SharedPath

STATE_PARTITIONS = 64

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# State retains every transaction ID, so it must be stored on disk and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream, with at most ``files_per_batch`` files per micro-batch.

    Fails before the stream starts if any existing file is missing a column.
    """
    table_path = SharedPath(spark, data_dir) / f"{table_name}.parquet"
    if table_path.exists():
        require_columns_in_every_file(table_path, INPUT_TABLES[table_name])
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table_name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams reject a literal path to a single file; a glob matches either a file or a directory.
    return reader.parquet(f"{data_dir.rstrip('/')}/{{{table_name}.parquet}}")


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: SharedPath,
    state_partitions: int | None = None,
) -> None:
    """Run a stream until all available data is processed. Explicit session settings override the defaults.

    The number of ``state_partitions`` cannot change after the first run. It defaults to the session's shuffle
    partition count, or STATE_PARTITIONS if that is unset; it never depends on the number of available cores.
    """
    defaults = {**_STATE_SETTINGS, _SHUFFLE_PARTITIONS_SETTING: str(STATE_PARTITIONS)}
    settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    if state_partitions:
        settings[_SHUFFLE_PARTITIONS_SETTING] = str(state_partitions)
    with _override_session_settings(spark, settings):
        query = (
            writer.option("checkpointLocation", str(checkpoint))
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint: SharedPath,
    state_partitions: int | None = None,
) -> None:
    """Pass new and updated rows to ``process_batch`` using ``run_available_now``. A restart may replay a batch."""
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    run_available_now(stream.sparkSession, writer, checkpoint, state_partitions)


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A stream copies them at startup, so they can be restored afterwards."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

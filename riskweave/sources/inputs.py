"""Input table readers. A table called NAME is stored as the file or folder ``NAME.parquet`` or ``NAME.csv``."""

from collections.abc import Iterable, Iterator
from itertools import chain, islice
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.formulas import require_columns, aggregate_by
from riskweave.schemas import INPUT_TABLES, Columns, to_ddl
from riskweave.sources.paths import SharedPath

# Set this to true if CSV inputs contain line breaks inside quoted fields. Each file is then read by a single task.
MULTI_LINE_SETTING = "spark.riskweave.csv.multiLine"

# Up to this many Parquet footers are checked on the driver without launching a Spark job.
MAX_DRIVER_CHECK_FILES = 8

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether ``data_dir`` contains a Parquet table with the given name."""
    return _path(spark, data_dir, name, "parquet").exists()


def read_table(
    spark: SparkSession, data_dir: str, name: str, subset: Iterable[str] | None = None
) -> DataFrame:
    """Read an input table, or a ``subset`` of its columns, with its declared schema.

    A column that is missing from any file raises an error. Spark would otherwise fill it with nulls,
    and the jobs would silently score on default values.
    """
    schema = INPUT_TABLES[name]
    columns = {column: schema[column] for column in subset or schema}
    parquet_path, csv_path = (
        _path(spark, data_dir, name, extension) for extension in ("parquet", "csv")
    )
    if parquet_path.exists():
        require_columns_in_every_file(parquet_path, columns)
        return spark.read.schema(to_ddl(columns)).parquet(str(parquet_path))
    if csv_path.exists():
        return _read_csv(spark, csv_path, columns)
    raise FileNotFoundError(f"There is no table {name} in {data_dir}.")


def require_columns_in_every_file(table: SharedPath, columns: Columns) -> None:
    """Validate that every file of a Parquet table has each column, either in its footer or as a partition column."""
    files = list(islice(table.data_files(), MAX_DRIVER_CHECK_FILES + 1))
    if len(files) > MAX_DRIVER_CHECK_FILES:
        files = _take_first_paths(table, _find_unverified_files(table, set(columns)))
    if len(files) > MAX_DRIVER_CHECK_FILES:
        files = chain(files, _find_files_with_null_columns(table, columns))
    for file in files:
        require_columns(
            [*file.parquet_columns(), *_parse_partition_columns(str(file), table.name)],
            columns,
            str(file),
        )


def _find_unverified_files(table: SharedPath, columns: set[str]) -> DataFrame:
    """Check footers on the executors and return the files that lack a column or could not be checked with Arrow."""
    table_name = table.name

    def filter_unverified(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        can_open = True

        def has_all_columns(uri: str) -> bool:
            nonlocal can_open
            scheme, _, path = uri.partition(":")
            try:
                names = (
                    pq.read_schema(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{path}").names
                    if can_open
                    else []
                )
            except (OSError, pa.ArrowException):
                can_open, names = False, []
            return columns <= {*names, *_parse_partition_columns(uri, table_name)}

        return (
            batch.filter(
                [not has_all_columns(uri) for uri in batch["path"].to_pylist()]
            )
            for batch in batches
        )

    paths_df = table.spark.read.load(
        str(table), "binaryFile", recursiveFileLookup=True
    ).select("path")
    return paths_df.coalesce(table.spark.sparkContext.defaultParallelism).mapInArrow(
        filter_unverified, "path string"
    )


def _take_first_paths(table: SharedPath, paths_df: DataFrame) -> list[SharedPath]:
    return [
        SharedPath(table.spark, row.path)
        for row in paths_df.orderBy("path").take(MAX_DRIVER_CHECK_FILES + 1)
    ]


def _find_files_with_null_columns(
    table: SharedPath, columns: Columns
) -> Iterator[SharedPath]:
    """Yield files with an all-null column, as only those can be missing it. Spark's reader supports any file system."""
    df = table.spark.read.schema(to_ddl(columns)).parquet(str(table))
    stats_df = aggregate_by(
        df,
        "_metadata.file_path",
        is_filled=" AND ".join(f"count({name}) > 0" for name in columns),
    )
    for row in stats_df.filter("NOT is_filled").toLocalIterator():
        yield SharedPath(table.spark, unquote(row.file_path))


def _parse_partition_columns(path: str, table_name: str) -> list[str]:
    folders = path.partition(f"/{table_name}/")[2].split("/")[:-1]
    return [folder.partition("=")[0] for folder in folders if "=" in folder]


def _path(spark: SparkSession, data_dir: str, name: str, extension: str) -> SharedPath:
    return SharedPath(spark, data_dir) / f"{name}.{extension}"


def _read_csv(spark: SparkSession, path: SharedPath, columns: Columns) -> DataFrame:
    """Read CSV columns by name. Spark applies a schema by position, so the schema is built in header order."""
    header = spark.read.options(**_CSV_OPTIONS).csv(str(path)).columns
    require_columns(header, columns, str(path))
    schema = {f"`{name}`": columns.get(name, "string") for name in header}
    if spark.conf.get(MULTI_LINE_SETTING, "false").lower() == "true":
        return (
            spark.read.options(**_CSV_OPTIONS, multiLine=True)
            .schema(to_ddl(schema))
            .csv(str(path))
            .select(*columns)
        )
    return _parse_lines(
        spark.read.text(str(path)).filter("value != ''"), schema
    ).select(*columns)


def _parse_lines(lines_df: DataFrame, schema: Columns) -> DataFrame:
    """Parse one CSV record per line, which keeps files splittable, and fail on malformed records.

    Spark's CSV reader would validate only the columns that a job uses.
    """
    line = F.col("value")
    header = lines_df.first().value
    options = {"escape": '"', "columnNameOfCorruptRecord": "_broken"}
    records_df = lines_df.filter(line != header).select(
        F.inline(
            F.array(F.from_csv(line, to_ddl({**schema, "_broken": "string"}), options))
        ),
        (F.regexp_count(line, F.lit('"')) % 2 == 0).alias("_balanced"),
        F.col("_metadata.file_path").alias("_file"),
    )
    message = f"A line of %s is no whole record. If its fields hold line breaks, set {MULTI_LINE_SETTING} to true."
    is_valid = F.col("_broken").isNull() & F.col("_balanced")
    return records_df.filter(
        F.assert_true(is_valid, F.format_string(message, "_file")).isNull()
    )

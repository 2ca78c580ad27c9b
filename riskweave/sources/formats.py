"""File formats used by jobs, with read and write options for lossless round trips."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from riskweave.functions.formulas import records_to_dataframe, project
from riskweave.schemas import Columns, to_ddl
from riskweave.sources.paths import SharedPath


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and the options shared by its reader and writer."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    written_as_text: tuple[str, ...] = ()

    def write(
        self,
        df: DataFrame,
        columns: Columns,
        folder: SharedPath,
        partition_expr: str | None = None,
    ) -> None:
        """Write the declared columns to a new folder, optionally partitioned by ``partition_expr`` into ``part=N`` subfolders."""
        output_types = {
            name: "string" if data_type in self.written_as_text else data_type
            for name, data_type in columns.items()
        }
        partition_columns = {"part": partition_expr} if partition_expr else {}
        output_df = project(
            df,
            **{
                name: f"CAST({name} AS {data_type})"
                for name, data_type in output_types.items()
            },
            **partition_columns,
        )
        output_df.write.format(self.name).options(**self.options).save(
            str(folder), partitionBy=list(partition_columns) or None
        )

    def read(
        self, spark: SparkSession, columns: Columns, *folders: SharedPath
    ) -> DataFrame:
        """Read folders with an explicit schema, without inference. Return an empty DataFrame if no folders are given."""
        if not folders:
            return records_to_dataframe(spark, [], columns)
        reader = (
            spark.read.format(self.name).options(**self.options).schema(to_ddl(columns))
        )
        return reader.load([str(folder) for folder in folders])


PARQUET = FileFormat("parquet")

JSON = FileFormat(
    "json", {"encoding": "UTF-8", "ignoreNullFields": "false", "mode": "FAILFAST"}
)

# Spark's defaults would trim whitespace, treat backslashes as escapes, split records at newlines and drop
# microseconds. Casting timestamps to string preserves microseconds and is much faster than a timestamp format pattern.
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    },
    written_as_text=("timestamp_ntz",),
)

# Gzip-compressed CSV, also readable with ``CSV``. Higher compression levels are much slower and save little extra space.
COMPRESSED_CSV = replace(
    CSV,
    options={**CSV.options, "compression": "gzip", "zlib.compress.level": "BEST_SPEED"},
)

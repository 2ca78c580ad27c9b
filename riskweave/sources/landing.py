"""Ingest delivered CSV files as ``landed_lines``, the input of the batch and streaming load jobs.

Files are stored in one subfolder per feed, such as ``prices/GSPC.csv``. A large file is read by many
tasks, none of which knows the line offset of its split, so the lines of each split are counted first.
"""

from pyspark.sql import DataFrame, SparkSession

from riskweave.cluster import materialize
from riskweave.functions.formulas import with_columns, literal, project, aggregate_by
from riskweave.operators.ordering import with_row_number

FEEDS = ("borrowers", "transactions", "prices")

# Number of low bits of a line ID that hold the line number. The high bits hold the file number.
LINE_BITS = 32


def read_delivered_files(
    spark: SparkSession, files_dir: str, landed_df: DataFrame | None = None
) -> DataFrame:
    """Read the lines of all delivered files. Given ``landed_df``, skip files already in it and assign unused IDs.

    A file is identified by its name and modification time, so a corrected file is ingested again.
    """
    lines_df = _read_lines_by_split(spark, files_dir)
    splits_df = aggregate_by(
        lines_df, "file_name", "part_start", first_id="min(scan_id)", size="count(*)"
    )
    files_df = splits_df.selectExpr("file_name").distinct()
    last_file_no = 0
    if landed_df is not None:
        files_df = files_df.join(
            landed_df.selectExpr("file_name").distinct(), "file_name", "left_anti"
        )
        last_file_no = (
            aggregate_by(
                landed_df, last=f"shiftright(coalesce(max(line_id), 0), {LINE_BITS})"
            )
            .first()
            .last
        )
    offsets_df = with_columns(
        splits_df.join(
            with_row_number(files_df, "file_no", ["file_name"], start=last_file_no + 1),
            "file_name",
        ),
        lines_before="sum(size) OVER (PARTITION BY file_name ORDER BY part_start) - size",
    )
    numbered_df = with_columns(
        lines_df.join(offsets_df, ["file_name", "part_start"]),
        line_no="lines_before + scan_id - first_id + 1",
    )
    line_id = f"shiftleft(file_no, {LINE_BITS}) + line_no AS line_id"
    return numbered_df.selectExpr(
        line_id, "feed", "file_name", "landed_at", "line_no", "line_text"
    )


def _read_lines_by_split(spark: SparkSession, files_dir: str) -> DataFrame:
    """Read all lines with consecutive IDs per file split. Materialize them, as a second scan may assign other IDs."""
    raw_df = spark.read.options(
        recursiveFileLookup="true", pathGlobFilter="*.csv"
    ).text(files_dir)
    feed_pattern = literal(f".*/(({'|'.join(FEEDS)})/.*)")
    mtime = "timestampadd(MILLISECOND, unix_millis(_metadata.file_modification_time), TIMESTAMP_NTZ'1970-01-01')"
    path = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    lines_df = project(
        raw_df,
        feed=f"regexp_extract({path}, {feed_pattern}, 2)",
        file_name=f"concat(date_format({mtime}, 'yyyyMMdd-HHmmss.SSS/'), regexp_extract({path}, {feed_pattern}, 1))",
        landed_at=mtime,
        part_start="_metadata.file_block_start",
        scan_id="monotonically_increasing_id()",
        line_text="value",
    )
    return materialize(lines_df.filter("feed != ''"))

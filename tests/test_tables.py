"""Tests for input tables, atomic writes to output tables, and the shared checkpoint directory."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from riskweave import cluster
from riskweave.errors import (
    MissingColumnsError,
    MissingCheckpointDirError,
    TooManyRowsError,
)
from riskweave.sources.formats import CSV
from riskweave.sources.inputs import (
    MAX_DRIVER_CHECK_FILES,
    MULTI_LINE_SETTING,
    read_table,
)
from riskweave.sources.tables import KeyedTable, Table
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_column,
    collect_rows,
    count_rows_written,
    session_settings,
)

COLUMNS = {"name": "string", "revision": "bigint"}


def make_revisions_df(spark, *rows):
    return spark.createDataFrame(rows, "name string, revision bigint")


def collect_table_rows(table):
    return [
        tuple(row.values()) for row in collect_rows(table.read(), "name", "revision")
    ]


def test_failed_write_leaves_previous_version_readable(spark, folder):
    table = Table(folder, COLUMNS)
    assert collect_table_rows(table) == []
    table.replace(make_revisions_df(spark, ("old", 1)))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "'new' AS name", "if(id < 99, id, raise_error('stop')) AS revision"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_table_rows(table) == [("old", 1)]
    table.replace(make_revisions_df(spark, ("newer", 2)))
    assert collect_table_rows(table) == [("newer", 2)]


def test_add_is_idempotent(spark, folder):
    table = KeyedTable(folder, COLUMNS, ["name"])
    table.add(make_revisions_df(spark, ("a", 1), (None, 1)))
    table.add(make_revisions_df(spark, ("a", 1), (None, 1), ("b", 1)))
    assert collect_table_rows(table) == [("a", 1), ("b", 1), (None, 1)]


@pytest.mark.parametrize("copies", [2, 5000])
def test_fill_from_deduplicates_rows_into_non_overlapping_ranges(spark, folder, copies):
    table = KeyedTable(folder, {"id": "bigint", "revision": "bigint"}, ["id"])
    rows = [(key, 0) for key in range(2000)] + [(7, 1), (None, 0)]
    table.fill_from(
        spark.createDataFrame(
            rows + [(7, 0), (None, 0)] * copies, "id bigint, revision bigint"
        )
    )
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(rows, key=str)
    bounds = [
        bound
        for key_range in table.ranges()
        for bound in (key_range.first, key_range.last)
    ]
    assert len(bounds) == 6 and bounds == sorted(bounds)


def test_upserts_replace_by_key(spark, folder):
    table = KeyedTable(folder, COLUMNS, ["name"])
    expected = {}
    for revision, names in enumerate(
        [["a", "b", None], ["b"], ["b", None], ["c"], ["a", "b"]]
    ):
        table.upsert(make_revisions_df(spark, *((name, revision) for name in names)))
        expected |= dict.fromkeys(names, revision)
        assert sorted(collect_table_rows(table), key=str) == sorted(
            expected.items(), key=str
        )
    assert len(table.read_near(make_revisions_df(spark, ("b", 0))).inputFiles()) == 1


def test_single_key_merge_reads_and_rewrites_only_affected_range(spark, folder, out):
    table = KeyedTable(folder, COLUMNS, ["name"], ["revision"])
    table.merge(spark.range(60_000).selectExpr("string(id) AS name", "0L AS revision"))
    (affected_filename,) = (
        Path(file).name
        for file in table.read_near(make_revisions_df(spark, ("7", 1))).inputFiles()
    )
    other_files = {
        file: file.read_bytes()
        for file in Path(out).glob("*/*.parquet")
        if file.name != affected_filename
    }
    assert len(other_files) == 15

    # The other ranges are corrupted on purpose, so that any read of them would fail.
    for file, content in other_files.items():
        file.write_bytes(bytes(len(content)))
    for revision in (1, 2):
        table.merge(make_revisions_df(spark, ("7", revision)))
    assert {file.name for file in other_files} < {
        key_range.file for key_range in table.ranges()
    }
    for file, content in other_files.items():
        file.write_bytes(content)
    assert collect_column(table.read(), "revision") == [0] * 59_999 + [2]


def test_rows_written_scale_with_batch_size_despite_skewed_ids(spark, folder, out):
    def make_batch(start, count, revision):
        skewed_id_expr = (
            "if(id < 1000, id - 9223372036854775807 - 1, id * id * id) AS id"
        )
        return spark.range(start, start + count).selectExpr(
            skewed_id_expr, f"{revision} AS revision"
        )

    table = KeyedTable(
        folder, {"id": "bigint", "revision": "bigint"}, ["id"], ["revision"]
    )
    table.replace(make_batch(0, 200_000, 0))
    assert (
        count_rows_written(out, lambda: table.upsert(make_batch(200_000, 100, 1)))
        == 100
    )
    assert (
        count_rows_written(out, lambda: table.add(make_batch(199_000, 1200, 1))) == 100
    )
    assert count_rows_written(out, lambda: table.merge(make_batch(0, 200_200, 0))) == 0
    assert (
        100
        < count_rows_written(out, lambda: table.merge(make_batch(0, 100, 1)))
        < 0.05 * 200_000
    )
    assert table.read().selectExpr(
        "count(*)", "count(DISTINCT id)", "sum(revision)"
    ).first() == (200_200, 200_200, 300)
    assert (
        sum(key_range.rows for key_range in table.ranges()) == 200_200
        and len(table.versions.folder.children()) == 4
    )


def test_range_count_grows_with_table_size_and_skewed_date_is_split(spark, folder):
    def build_ranges(count):
        table = KeyedTable(
            folder / str(count),
            {"id": "bigint", "day": "date"},
            ["id", "day"],
            ordered_by="day",
        )
        table.replace(
            spark.range(count).selectExpr(
                "id", "date_from_unix_date(int(if(id % 3 = 0, 0, id % 900))) day"
            )
        )
        return table.ranges()

    small_table_ranges = build_ranges(1000)
    large_table_ranges = build_ranges(100_000)
    assert (len(small_table_ranges), len(large_table_ranges)) == (2, 20) and max(
        key_range.rows for key_range in large_table_ranges
    ) < 2 * 100_000 / 20
    with pytest.raises(ValueError, match="not part of the key"):
        KeyedTable(folder, COLUMNS, ["name"], ordered_by="revision")


def test_failed_upsert_leaves_table_unchanged_and_unused_files_can_be_listed(
    spark, folder, out, monkeypatch
):
    def fail_write(path, content):
        raise InterruptedError

    table = KeyedTable(folder, COLUMNS, ["name"])
    assert table.superseded_files() == []
    for changes in ([("a", 1)], [("b", 1)], [("a", 2)]):
        table.upsert(make_revisions_df(spark, *changes))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(type(folder), "write_bytes", fail_write)
        table.upsert(make_revisions_df(spark, ("b", 9)))
    assert collect_table_rows(table) == [("a", 2), ("b", 1)]
    unused_file_dirs = sorted(
        Path(str(file)).parent.name for file in table.superseded_files()
    )
    assert unused_file_dirs == ["00000001-full", "00000004-changes"]
    table.replace(table.read())
    assert [key_range.rows for key_range in table.ranges()] == [2]


def test_active_files_contain_no_superseded_rows(spark, folder):
    table = KeyedTable(folder, COLUMNS, ["name"])
    for changes in ([("a", 1), ("b", 1)], [("a", 2)], []):
        table.upsert(make_revisions_df(spark, *changes))
    raw_df = spark.read.parquet(*table.read().inputFiles()).select(*COLUMNS)
    assert sorted(map(tuple, raw_df.collect())) == [("a", 2), ("b", 1)]


def test_merge_ignores_late_arriving_older_revisions(spark, folder):
    table = KeyedTable(folder, COLUMNS, ["name"], ["revision"])
    table.merge(make_revisions_df(spark, ("a", 5), ("a", 4), ("b", 1)))
    table.merge(make_revisions_df(spark, ("a", 3), ("b", 2), ("c", 1)))
    assert collect_table_rows(table) == [("a", 5), ("b", 2), ("c", 1)]


def test_csv_preserves_microseconds_and_timestamps_in_dst_gap(spark, folder):
    table = Table(folder, {"moment": "timestamp_ntz"}, CSV)
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Madrid"}):
        table.replace(
            spark.sql("SELECT TIMESTAMP_NTZ'2025-03-30 02:30:00.000123' AS moment")
        )
        assert collect_column(table.read(), "moment") == [
            datetime(2025, 3, 30, 2, 30, 0, 123)
        ]


def test_csv_input_is_read_by_column_name(spark, tmp_path):
    borrowers = make_arrow_table("borrowers", [{"region": 'a "b",\nc'}, {"age": None}])
    pyarrow.csv.write_csv(
        borrowers.select(borrowers.column_names[::-1]), tmp_path / "borrowers.csv"
    )
    with session_settings(spark, {MULTI_LINE_SETTING: "true"}):
        assert_same_rows(
            read_table(spark, str(tmp_path), "borrowers").toArrow(), borrowers
        )
    pyarrow.csv.write_csv(
        borrowers.select(["client_id"]), tmp_path / "report_requests.csv"
    )
    with pytest.raises(MissingColumnsError, match="request_id, requested_at"):
        read_table(spark, str(tmp_path), "report_requests")


def test_partitioned_input_includes_partition_column(spark, tmp_path):
    borrowers = make_arrow_table("borrowers", [{"region": "RM"}, {"region": "Maule"}])
    pq.write_to_dataset(
        borrowers, tmp_path / "borrowers.parquet", partition_cols=["region"]
    )
    (tmp_path / "borrowers.parquet" / "_SUCCESS").touch()
    assert collect_column(read_table(spark, str(tmp_path), "borrowers"), "region") == [
        "Maule",
        "RM",
    ]
    with pytest.raises(FileNotFoundError, match="scenarios"):
        read_table(spark, str(tmp_path), "scenarios")


def test_single_csv_file_is_split_across_partitions(spark, tmp_path):
    borrowers = make_arrow_table(
        "borrowers", [{"region": 'a "b", c\\'}, {"age": None}, {"region": " RM "}] * 200
    )
    pyarrow.csv.write_csv(
        borrowers.select(borrowers.column_names[::-1]), tmp_path / "borrowers.csv"
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        df = read_table(spark, str(tmp_path), "borrowers")
        assert df.selectExpr("spark_partition_id()").distinct().count() > 3
        assert_same_rows(df.toArrow(), borrowers)


@pytest.mark.parametrize(
    "record", ['2,0.5,"two\nlines"', "2,0.5", "2,0.5,rate,more", "2,high,rate"]
)
def test_malformed_csv_record_raises_even_in_unselected_columns(
    spark, tmp_path, record
):
    (tmp_path / "baseline_history.csv").write_text(
        f"seq_no,obs_value,macro_variable\n1,0.5,rate\n{record}\n"
    )
    with pytest.raises(
        PySparkException, match="baseline_history.csv is no whole record"
    ):
        read_table(spark, str(tmp_path), "baseline_history").select("seq_no").collect()


@pytest.mark.parametrize(
    ("before", "after"),
    [(0, 1), (1, 0), (MAX_DRIVER_CHECK_FILES, MAX_DRIVER_CHECK_FILES)],
)
def test_column_missing_from_any_file_raises(spark, tables, before, after):
    borrowers = make_arrow_table("borrowers", [{}])
    for file_data in (
        [borrowers] * before + [borrowers.drop_columns("income")] + [borrowers] * after
    ):
        data_dir = tables.add(borrowers=file_data)
    with pytest.raises(MissingColumnsError, match=f"part-{before:04d}.parquet: income"):
        read_table(spark, data_dir, "borrowers")
    assert (
        read_table(spark, data_dir, "borrowers", ["age"]).count() == before + 1 + after
    )


def test_executors_check_for_missing_columns_on_hadoop_only_filesystem(
    spark, tables, folder, monkeypatch
):
    borrowers = make_arrow_table("borrowers", [{}])
    driver_reads = []
    original_parquet_columns = type(folder).parquet_columns
    monkeypatch.setattr(
        type(folder),
        "parquet_columns",
        lambda file: driver_reads.append(file) or original_parquet_columns(file),
    )
    for _ in range(3 * MAX_DRIVER_CHECK_FILES):
        data_dir = tables.add(borrowers=borrowers)
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.inputs.link./data", Path(data_dir).as_uri()
    )
    assert (
        read_table(spark, "viewfs://inputs/data", "borrowers").count()
        == 3 * MAX_DRIVER_CHECK_FILES
    )
    assert len(driver_reads) == MAX_DRIVER_CHECK_FILES + 1
    tables.add(borrowers=borrowers.drop_columns("income"))
    with pytest.raises(
        MissingColumnsError,
        match=f"part-{3 * MAX_DRIVER_CHECK_FILES:04d}.parquet: income",
    ):
        read_table(spark, "viewfs://inputs/data", "borrowers")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert cluster.collect_bounded(spark.range(5), 5, "numbers").num_rows == 5
    with pytest.raises(TooManyRowsError, match="numbers"):
        cluster.collect_bounded(spark.range(6), 5, "numbers")


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(cluster.CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = cluster.materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingCheckpointDirError):
        cluster.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))

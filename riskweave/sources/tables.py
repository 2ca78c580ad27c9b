"""Versioned output tables that stay readable when a job fails mid-write.

Overwriting a folder deletes the old data before the new data is complete. Instead, every write goes to
a new numbered subfolder and is published with a marker file once complete. Readers see only published
versions, and nothing is ever deleted. Concurrent writers are not supported.
"""

import json
import math
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.cluster import materialize
from riskweave.functions.formulas import project, aggregate_by
from riskweave.operators.joins import semi_join, anti_join
from riskweave.operators.merging import get_latest_per_key, filter_newer_than_stored
from riskweave.schemas import Columns
from riskweave.sources.formats import PARQUET, FileFormat
from riskweave.sources.paths import SharedPath

PUBLISHED_MARKER = "_PUBLISHED"

# A keyed table of n rows targets RANGE_FACTOR * sqrt(n) rows per range partition, which balances file count against
# file size: 28 ranges of 7,000 rows for 200,000 rows, and 62,500 of 16 million for a trillion.
RANGE_FACTOR = 16

_VERSION_NAME = re.compile(r"(\d{8})-(full|changes)")
_RANGES_FILE = "_ranges.json"

# SQL templates that map each column type to a numeric sort position. Strings are hashed: co-located but not ordered.
_POSITION_EXPRESSIONS = {
    "bigint": "{}",
    "int": "bigint({})",
    "date": "bigint(unix_date({}))",
    "timestamp_ntz": "timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01', {})",
    "string": "xxhash64({})",
}


class VersionedFolder:
    """A folder of numbered versions, each holding a full snapshot or incremental changes."""

    def __init__(self, folder: SharedPath):
        self.folder = folder

    def latest(self) -> SharedPath | None:
        """Return the latest published version, or None if there is none."""
        return next(
            (
                version
                for version in reversed(self._all())
                if (version / PUBLISHED_MARKER).exists()
            ),
            None,
        )

    @contextmanager
    def publish(self, full: bool = True) -> Iterator[SharedPath]:
        """Yield the folder of a new version, and publish it if the block exits without an error."""
        version_no = (
            max(
                (int(version.name.partition("-")[0]) for version in self._all()),
                default=0,
            )
            + 1
        )
        version = self.folder / f"{version_no:08d}-{'full' if full else 'changes'}"
        yield version
        (version / PUBLISHED_MARKER).write_bytes(b"")

    def _all(self) -> list[SharedPath]:
        return [
            entry
            for entry in self.folder.children()
            if _VERSION_NAME.fullmatch(entry.name)
        ]


class Table:
    """A table in which every write is a full overwrite."""

    def __init__(
        self, folder: SharedPath, columns: Columns, file_format: FileFormat = PARQUET
    ):
        self.spark = folder.spark
        self.columns = columns
        self.file_format = file_format
        self.versions = VersionedFolder(folder)

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return self.versions.latest() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty before the first write and unaffected by later writes."""
        return self.file_format.read(
            self.spark, self.columns, *filter(None, [self.versions.latest()])
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. If the write fails, the previous version stays current."""
        with self.versions.publish() as version:
            self.file_format.write(rows, self.columns, version)

    def adopt(self, staging_dir: SharedPath) -> None:
        """Publish a folder staged by this job as the table's content. If it does not exist, the table becomes empty."""
        with self.versions.publish() as version:
            if staging_dir.exists():
                staging_dir.move_to(version)


class FileRange(NamedTuple):
    """Manifest entry for a keyed table's data file: version that wrote it, name, min and max position, row count."""

    version: str
    file: str
    first: int
    last: int
    rows: int


class KeyedTable:
    """A copy-on-write table with one row per key, whose write cost scales with the change instead of the table size.

    Rows are stored in plain Parquet files, range-partitioned by the key column ``ordered_by``. That column should
    correlate with arrival order, such as an ID or a date. New keys are appended, and only files that contain updated
    rows are rewritten. Each version has a manifest of the files that make up the table.
    """

    def __init__(
        self,
        folder: SharedPath,
        columns: Columns,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        ordered_by: str | None = None,
    ):
        self.spark = folder.spark
        self.columns = columns
        self.key = key
        self.precedence = precedence
        self.versions = VersionedFolder(folder)
        ordered_by = ordered_by or key[0]
        if ordered_by not in key:
            raise ValueError(
                f"{ordered_by} is not part of the key, so a key could not be found by it."
            )
        dtype = columns[ordered_by]
        self._position = f"coalesce({_POSITION_EXPRESSIONS[dtype].format(f'CAST({ordered_by} AS {dtype})')}, 0)"

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return self.versions.latest() is not None

    def ranges(self) -> list[FileRange]:
        """Return the file ranges in the current version's manifest."""
        latest = self.versions.latest()
        return (
            [
                FileRange(*entry)
                for entry in json.loads((latest / _RANGES_FILE).read_bytes())
            ]
            if latest
            else []
        )

    def read(self) -> DataFrame:
        """Read the most recently written row for each key. The result is empty before the first write."""
        return self._read(self.ranges())

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the files whose range covers an ``ordered_by`` value in ``rows``."""
        return self._read(self._near(self.ranges(), rows))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must have unique keys.

        Overwriting a table with its own rows compacts the small files left by many small appends.
        """
        snapshot_df = self._pinned(rows)
        self._write(snapshot_df, snapshot_df.count(), kept=[])

    def fill_from(self, stored: DataFrame) -> None:
        """Overwrite the table from a file-backed DataFrame, dropping exact duplicates.

        File-backed rows need no checkpoint, and deduplication reuses the range-partitioning shuffle. It runs before
        that shuffle only if a key is so skewed that its duplicates would exceed the target partition size.
        """
        typed_df = self._typed(stored)
        key_counts_df = aggregate_by(typed_df, *self.key, copies="count(*)")
        n_keys, max_per_key = aggregate_by(
            key_counts_df, n_keys="count(*)", most="coalesce(max(copies), 0)"
        ).first()
        is_skewed = max_per_key > RANGE_FACTOR * math.sqrt(n_keys)
        self._write(
            typed_df.distinct() if is_skewed else typed_df,
            n_keys,
            kept=[],
            has_copies=not is_skewed,
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert or update ``rows``, which must have unique keys. Empty input is a no-op on a non-empty table."""
        if not (ranges := self.ranges()):
            return self.replace(rows)
        changes_df = self._pinned(rows)
        if n_changes := changes_df.count():
            matched_df = semi_join(
                self._files_and_keys(self._near(ranges, changes_df)),
                changes_df,
                self.key,
            )
            matches_per_file = dict(matched_df.groupBy("_file").count().collect())
            affected_ranges = [
                entry for entry in ranges if entry.file in matches_per_file
            ]
            merged_df = changes_df.unionByName(
                anti_join(self._read(affected_ranges), changes_df, self.key)
            )
            n_rows = (
                n_changes
                + sum(entry.rows for entry in affected_ranges)
                - sum(matches_per_file.values())
            )
            self._write(
                merged_df,
                n_rows,
                kept=[entry for entry in ranges if entry.file not in matches_per_file],
            )

    def add(self, rows: DataFrame) -> None:
        """Append only the rows with new keys. This is idempotent: adding the same rows again writes nothing."""
        if not (ranges := self.ranges()):
            return self.replace(rows)
        incoming_df = self._pinned(rows)
        existing_df = semi_join(self.read_near(incoming_df), incoming_df, self.key)
        new_df = materialize(anti_join(incoming_df, existing_df, self.key))
        if n_rows := new_df.count():
            self._write(new_df, n_rows, kept=ranges)

    def merge(self, rows: DataFrame) -> None:
        """Upsert the row with the highest ``precedence`` per key, unless the stored row ranks equal or higher."""
        latest_df = get_latest_per_key(
            rows.selectExpr(*self.columns), self.key, self.precedence
        )
        if not self.exists():
            return self.replace(latest_df)
        incoming_df = materialize(latest_df)
        existing_df = semi_join(self.read_near(incoming_df), incoming_df, self.key)
        self.upsert(
            filter_newer_than_stored(
                incoming_df, existing_df, self.key, self.precedence
            )
        )

    def superseded_files(self) -> list[SharedPath]:
        """Return the data files not in the current version. They can be deleted once all their readers finish."""
        live_files = {entry.file for entry in self.ranges()}
        return (
            [
                file
                for file in self.versions.folder.data_files()
                if file.name not in live_files
            ]
            if self.exists()
            else []
        )

    def _typed(self, rows: DataFrame) -> DataFrame:
        return project(
            rows,
            **{
                name: f"CAST({name} AS {dtype})" for name, dtype in self.columns.items()
            },
        )

    def _pinned(self, rows: DataFrame) -> DataFrame:
        return materialize(self._typed(rows))

    def _read(self, ranges: Sequence[FileRange]) -> DataFrame:
        files = (self.versions.folder / entry.version / entry.file for entry in ranges)
        return PARQUET.read(self.spark, self.columns, *files)

    def _files_and_keys(self, ranges: Sequence[FileRange]) -> DataFrame:
        return self._read(ranges).selectExpr(
            *self.key, "_metadata.file_name AS _file" if ranges else "'' AS _file"
        )

    def _near(self, ranges: Sequence[FileRange], rows: DataFrame) -> list[FileRange]:
        """Prune ``ranges`` to those that cover a position in ``rows``.

        Each range boundary and each gap between boundaries is a numbered bucket, and tasks report the buckets they hit.
        """
        bounds = np.unique(
            np.array([(entry.first, entry.last) for entry in ranges], np.int64)
        )

        def bucketize(positions: pa.Array) -> pa.Array:
            return pa.array(
                bounds.searchsorted(positions, "left")
                + bounds.searchsorted(positions, "right")
            )

        buckets_df = rows.select(
            F.arrow_udf(bucketize, "bigint")(F.expr(self._position)).alias("slot")
        )
        hit_buckets = np.sort(
            aggregate_by(buckets_df, slots="collect_set(slot)").first().slots
        )
        start_indices = hit_buckets.searchsorted(
            bucketize([entry.first for entry in ranges]), "left"
        )
        end_indices = hit_buckets.searchsorted(
            bucketize([entry.last for entry in ranges]), "right"
        )
        return [
            entry
            for entry, overlaps in zip(ranges, start_indices < end_indices)
            if overlaps
        ]

    def _write(
        self,
        rows: DataFrame,
        n_rows: int,
        kept: Sequence[FileRange],
        has_copies: bool = False,
    ) -> None:
        """Write ``rows`` as range-partitioned files and publish them together with the unchanged ``kept`` ranges."""
        n_ranges = math.ceil(
            n_rows
            / (RANGE_FACTOR * math.sqrt(1 + n_rows + sum(entry.rows for entry in kept)))
        )
        sort_keys = ["_position", *self.key]
        with self.versions.publish(full=not kept) as version:
            new_ranges = []
            if n_ranges:
                partitioned_df = project(
                    rows, "*", _position=self._position
                ).repartitionByRange(n_ranges, *sort_keys)
                deduplicated_df = (
                    partitioned_df.distinct() if has_copies else partitioned_df
                )
                PARQUET.write(
                    deduplicated_df.sortWithinPartitions(*sort_keys),
                    self.columns,
                    version,
                )
                aggs = {
                    "first": f"min({self._position})",
                    "last": f"max({self._position})",
                    "rows": "count(*)",
                }
                stats_df = aggregate_by(
                    PARQUET.read(self.spark, self.columns, version),
                    "_metadata.file_name",
                    **aggs,
                )
                new_ranges = [
                    FileRange(version.name, *file_stats)
                    for file_stats in sorted(stats_df.collect())
                ]
            (version / _RANGES_FILE).write_bytes(
                json.dumps([*kept, *new_ranges]).encode()
            )

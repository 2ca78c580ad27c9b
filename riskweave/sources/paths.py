"""Path utilities for any file system Spark is configured for: HDFS, an object store or a local disk."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from riskweave.cluster import get_checkpoint_dir


class SharedPath:
    """A file or folder accessed through the Hadoop FileSystem API. It exposes no delete operation."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/{name}")

    def __str__(self) -> str:
        return self.location

    @property
    def name(self) -> str:
        """The final path component."""
        return self.location.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._filesystem.exists(self._path)

    def children(self) -> list[SharedPath]:
        """Return this folder's entries sorted by name, or an empty list if it does not exist."""
        statuses = self._filesystem.listStatus(self._path) if self.exists() else []
        return [
            self / name
            for name in sorted(status.getPath().getName() for status in statuses)
        ]

    def data_files(self) -> Iterator[SharedPath]:
        """Lazily list the files at or below this path, skipping the hidden files that Spark ignores."""
        root = self._filesystem.makeQualified(self._path).toString()
        files = self._filesystem.listFiles(self._path, True)
        while files.hasNext():
            location = files.next().getPath().toString()
            if not any(
                name.startswith(("_", "."))
                for name in location.removeprefix(root).split("/")
            ):
                yield SharedPath(self.spark, location)

    def move_to(self, target: SharedPath) -> None:
        """Move a folder staged by this job to ``target``, which must not exist."""
        self._filesystem.mkdirs(target._path.getParent())
        if target.exists() or not self._filesystem.rename(self._path, target._path):
            raise FileExistsError(f"{self} cannot be moved to {target}.")

    def read_bytes(self) -> bytes:
        """Read the contents of a small file, such as a model artifact."""
        with closing(self._filesystem.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._filesystem.create(self._path, False)) as stream:
            stream.write(content)

    def parquet_columns(self) -> list[str]:
        """Read the column names from this Parquet file's footer."""
        input_file = self._java(
            "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromPath(self._path, self._configuration)
        with closing(
            self._java("org.apache.parquet.hadoop.ParquetFileReader").open(input_file)
        ) as reader:
            schema = reader.getFileMetaData().getSchema()
            return [
                schema.getFieldName(index) for index in range(schema.getFieldCount())
            ]

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark.sparkContext._jvm, class_name)

    @cached_property
    def _configuration(self) -> JavaObject:
        return self.spark.sparkContext._jsc.hadoopConfiguration()

    @cached_property
    def _path(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.location)

    @cached_property
    def _filesystem(self) -> JavaObject:
        return self._path.getFileSystem(self._configuration)


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None = None
) -> SharedPath:
    """Return ``output_dir`` if given, otherwise a unique path under the cluster's shared checkpoint directory."""
    if output_dir:
        return SharedPath(spark, output_dir)
    return (
        SharedPath(spark, get_checkpoint_dir(spark)) / f"riskweave-{uuid.uuid4().hex}"
    )

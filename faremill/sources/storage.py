"""File system helpers that work on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total recursive size of a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names that match a glob, or an empty list if the folder is missing."""
    file_system, glob_path = _resolve_hadoop_path(
        spark, posixpath.join(folder, pattern)
    )
    return sorted(
        status.getPath().getName() for status in file_system.globStatus(glob_path) or ()
    )


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if ``path`` does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)


class TempFolder:
    """A randomly named temporary folder owned by this run. Only these folders are ever deleted."""

    def __init__(self, parent: str, prefix: str) -> None:
        self.path = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")

    def remove(self, spark: SparkSession) -> None:
        """Delete the folder recursively."""
        file_system, hadoop_path = _resolve_hadoop_path(spark, self.path)
        file_system.delete(hadoop_path, True)


@contextmanager
def new_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging folder, and rename it to ``path`` if the block succeeds.

    The rename commits the folder atomically, so readers never see partial output.
    """
    file_system, target = _resolve_hadoop_path(spark, path)
    if file_system.exists(target):
        raise FileExistsError(f"{path} already exists")
    with _staging_path(spark, path) as staging_dir:
        yield staging_dir
        _, source = _resolve_hadoop_path(spark, staging_dir)
        # Renaming onto an existing folder would move the staging folder inside it.
        if file_system.exists(target) or not file_system.rename(source, target):
            raise OSError(f"could not put {staging_dir} in place as {path}")


@contextmanager
def new_folder_of(spark: SparkSession, path: str, extension: str) -> Iterator[str]:
    """Like `new_folder`, but change each part file's extension to ``extension`` before committing."""
    with new_folder(spark, path) as staging_dir:
        yield staging_dir
        for part_file in list_names(spark, staging_dir, "part-*"):
            file_system, source = _resolve_hadoop_path(
                spark, posixpath.join(staging_dir, part_file)
            )
            _, target = _resolve_hadoop_path(
                spark,
                posixpath.join(staging_dir, part_file.rsplit(".", 1)[0] + extension),
            )
            if not file_system.rename(source, target):
                raise OSError(f"could not rename {part_file} in {staging_dir}")


@contextmanager
def replaced_file(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging folder, and overwrite ``path`` with its single part file if the block succeeds.

    Readers see the previous file until the rename, and a failed block leaves it unchanged.
    """
    with _staging_path(spark, path) as staging_dir:
        yield staging_dir
        (part_file,) = list_names(spark, staging_dir, "part-*")
        file_system, source = _resolve_hadoop_path(
            spark, posixpath.join(staging_dir, part_file)
        )
        hadoop_fs = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        file_context.rename(
            source, _resolve_hadoop_path(spark, path)[1], rename_options
        )


@contextmanager
def _staging_path(spark: SparkSession, path: str) -> Iterator[str]:
    # Spark's readers ignore names that start with an underscore.
    temp_folder = TempFolder(posixpath.dirname(path.rstrip("/")), "_draft")
    try:
        yield temp_folder.path
    finally:
        temp_folder.remove(spark)

"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import uuid

from pyspark.sql import SparkSession


class TemporaryFolder:
    """A randomly named folder that this object creates and owns. Nothing else may delete it."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        make_folder(spark, self.path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Mark the folder and its contents for deletion when the JVM exits."""
        self._system.deleteOnExit(self._location)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return [status.getPath().getName() for status in statuses]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to ``new_path``, which must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _get_filesystem_and_path(spark, new_path)[1]
    ):
        raise OSError(f"could not move {path} to {new_path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path`` without connecting to its file system."""
    default_fs, _ = _get_filesystem_and_path(spark, ".")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.makeQualified(
        default_fs.getUri(), default_fs.getWorkingDirectory()
    ).toString()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

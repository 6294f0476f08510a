"""Directory operations for any Hadoop-compatible file system: local, HDFS or an object store."""

import json
import uuid
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Controls whether a successful write creates a _SUCCESS marker in its output directory.
MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Archive for replaced directories. Spark readers ignore names that start with an underscore.
SUPERSEDED_FOLDER = "_superseded"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Check whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def finished_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """List the names of subdirectories that have a ``_SUCCESS`` marker."""
    fs, pattern = _resolve_hadoop_path(spark, f"{folder}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or []
    ]


def list_partition_dirs(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the ``<column>=<value>`` partition subdirectories."""
    fs, pattern = _resolve_hadoop_path(spark, f"{folder}/*=*")
    return [status.getPath().getName() for status in fs.globStatus(pattern) or []]


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_metadata(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value to a JSON file, unless the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(json.dumps(value).encode())


def read_metadata(spark: SparkSession, path: str) -> Any:
    """Return the value written by :func:`write_metadata`, or None if the file is missing or empty."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path) or not fs.getFileStatus(hadoop_path).getLen():
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def move_to_superseded(spark: SparkSession, folder: str) -> None:
    """Move any existing output to the sibling ``SUPERSEDED_FOLDER``, freeing the path for a new write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return
    name = f"{hadoop_path.getName()}-{uuid.uuid4().hex[:12]}"
    _, archive_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/{SUPERSEDED_FOLDER}/{name}"
    )
    fs.mkdirs(archive_path.getParent())
    if not fs.rename(hadoop_path, archive_path):
        raise OSError(f"{folder} could not be moved to {archive_path.toString()}")


def claim_output_dir(spark: SparkSession, folder: str, job: str) -> None:
    """Mark a directory as the output of ``job``, raising if it is non-empty and lacks the job's marker.

    For jobs that replace their previous results, this stops a mistyped path from replacing unrelated data.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    _, marker = _resolve_hadoop_path(spark, f"{folder}/_{job}")
    if fs.exists(marker):
        return
    if fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext():
        raise FileExistsError(
            f"{folder} is neither empty nor an earlier output of {job}"
        )
    fs.createNewFile(marker)


class ManagedDirectory:
    """A directory owned by this process, which must not exist yet. This module deletes no other directories."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._file_system.delete(self._location, True)

    def keep_until_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

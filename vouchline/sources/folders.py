"""Folder operations through the Hadoop FileSystem API, for HDFS, object stores and local disks."""

from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, for use on any node of the cluster."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"Cannot create the folder {path}")


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file from the driver. Fails if the path already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], object]:
    """Create a folder that is deleted when the application exits or the returned cleanup function is called.

    Fails if the path already exists, so cleanup never deletes pre-existing data.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    make_folder(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return lambda: file_system.cancelDeleteOnExit(hadoop_path) and file_system.delete(
        hadoop_path, True
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Cannot move {source} to {target}")

"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at `path`."""
    filesystem, hadoop_path = get_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = get_fs_and_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        child.getPath().getName() for child in filesystem.listStatus(hadoop_path)
    )


def list_child_numbers(
    spark: SparkSession, directory: str, prefix: str = ""
) -> list[int]:
    """Return the sorted numeric suffixes of directory entries named `<prefix><number>`."""
    names = [
        name for name in list_child_names(spark, directory) if name.startswith(prefix)
    ]
    return sorted(
        int(suffix)
        for name in names
        if (suffix := name.removeprefix(prefix)).isdecimal()
    )


def require_empty(spark: SparkSession, directory: str) -> str:
    """Return `directory` if it is empty or does not exist; otherwise raise `FileExistsError`."""
    if list_child_names(spark, directory):
        raise FileExistsError(
            f"{directory} is not empty; this job needs a folder of its own"
        )
    return directory


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    filesystem, hadoop_path = get_fs_and_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    filesystem, hadoop_path = get_fs_and_path(spark, path)
    with closing(filesystem.create(hadoop_path, True)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    filesystem, hadoop_path = get_fs_and_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a directory to `new_path`, which must not already exist."""
    (filesystem, source), (_, destination) = get_fs_and_path(
        spark, path
    ), get_fs_and_path(spark, new_path)
    filesystem.mkdirs(destination.getParent())
    if filesystem.exists(destination) or not filesystem.rename(source, destination):
        raise OSError(f"{path} could not be moved to {new_path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, as Spark would resolve it."""
    filesystem, hadoop_path = get_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

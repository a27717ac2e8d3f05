"""Path utilities for Hadoop-compatible file systems, and tracking of folders this process owns."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_owned_folders: set[str] = set()


def make_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """List the non-hidden names directly inside a folder. A missing folder gives an empty list."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith((".", "_")))


def resolve_absolute_path(spark: SparkSession, path: str) -> str:
    """Qualify a path as Spark's readers do; the catalog resolves relative paths differently."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def allocate_owned_folder(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent`` and register it as safe for this process to delete."""
    path = f"{parent}/{make_unique_name(prefix)}"
    _owned_folders.add(path)
    return path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder from :func:`allocate_owned_folder`. Any other path raises ``KeyError``."""
    _owned_folders.remove(path)
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.delete(hadoop_path, True)


def move_files(spark: SparkSession, owned_path: str, target: str) -> None:
    """Move each file atomically from an :func:`allocate_owned_folder` folder into ``target``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, target)
    file_system.mkdirs(hadoop_path)
    for name in list_folder(spark, owned_path):
        source, destination = (
            _get_filesystem_and_path(spark, f"{folder}/{name}")[1]
            for folder in (owned_path, target)
        )
        if not file_system.rename(source, destination):
            raise OSError(f"couldn't move {name} into {target}")
    remove_own_folder(spark, owned_path)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

"""Folder utilities for any file system the session can access: local, HDFS or an object store.

Deletion is deliberately restricted. `remove_if_owned` only deletes paths that `unique_folder_path`
generated in this process, so no argument, setting or data value can cause other data to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_OWN_FOLDERS: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def join_path(parent: str, *names: str) -> str:
    """Append the path segments `names` to `parent`."""
    return "/".join((str(parent).rstrip("/"), *names))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, which is also valid outside the session."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise `FileExistsError` if any output path already exists, so that a job can fail fast."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"output already exists: {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def unique_folder_path(parent: str, prefix: str) -> str:
    """Generate a unique folder path owned by this process. The folder is created on first write."""
    path = join_path(parent, f"{prefix}-{uuid.uuid4().hex[:16]}")
    _OWN_FOLDERS.add(path)
    return path


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = unique_folder_path(parent, prefix)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a folder if this process owns it, and return whether it was deleted."""
    if path not in _OWN_FOLDERS:
        return False
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)
    _OWN_FOLDERS.difference_update(
        [owned for owned in tuple(_OWN_FOLDERS) if owned.startswith(path)]
    )
    return True

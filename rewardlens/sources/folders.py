"""Path and listing helpers for any Hadoop-compatible file system: local, HDFS or an object store."""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession


def child(folder: str, *names: str) -> str:
    """Join path segments onto a directory path."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def contains(spark: SparkSession, folder: str, path: str) -> bool:
    """Return whether the path is the directory itself or one of its descendants."""
    folder_uri, path_uri = (
        child(qualify_path(spark, name), "") for name in (folder, path)
    )
    return path_uri.startswith(folder_uri)


def get_file_versions(
    spark: SparkSession, files: Sequence[str]
) -> dict[str, tuple[int, int]]:
    """Map each file URI to its size and modification time."""
    versions, jvm = {}, spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    for file in sorted(files):
        hadoop_path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        status = hadoop_path.getFileSystem(hadoop_conf).getFileStatus(hadoop_path)
        versions[file] = status.getLen(), status.getModificationTime()
    return versions


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, including its scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def mounted_path(spark: SparkSession, path: str) -> Path | None:
    """Return the local OS path, or None if the path does not use the ``file:`` scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None

"""Minimal file-system calls through the session's Hadoop file system, so the
same code works on local disk and on cluster storage."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Base names directly under ``path`` (empty when it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs_and_path(spark, path)
    fs.mkdirs(jpath)


def move_folders(spark: SparkSession, source: str, target: str, prefix: str) -> None:
    """Move the files in the folders under ``source`` whose names start with ``prefix`` into equally
    named folders under ``target``, folder by folder in the order of the names."""
    fs, _ = _fs_and_path(spark, target)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for folder in (n for n in list_names(spark, source) if n.startswith(prefix)):
        files, into = fs.listStatus(path(f"{source}/{folder}")), path(f"{target}/{folder}")
        fs.mkdirs(into)
        for file in files:
            if not fs.rename(file.getPath(), path(into, file.getPath().getName())):
                raise OSError(f"{file.getPath()} could not be moved to {into}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created earlier in the same run."""
    fs, jpath = _fs_and_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)

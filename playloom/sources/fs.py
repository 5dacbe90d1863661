"""Storage helpers through the Hadoop file system of the session, so the same code
works on local disks, HDFS or object stores. Nothing here renames; the only
removal is of paths the caller itself created earlier in the same run."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def disk_path(spark: SparkSession, path: str) -> str | None:
    """The plain path of a file or folder on a disk; None on any other storage."""
    fs, p = _fs(spark, path)
    return str(p.toUri().getPath()) if fs.getUri().getScheme() == "file" else None


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (its name carries the information)."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; [] when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the calling job created earlier in this run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)

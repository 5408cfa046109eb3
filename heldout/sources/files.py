"""Small file-system operations through Hadoop's FileSystem, so any URI works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Gives a folder a new name that is not taken, in a folder that exists."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.rename(hpath, _fs_and_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI, for readers that do not know Spark's default file system."""
    fs, hpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(hpath).toString())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def status(spark: SparkSession, uri: str) -> tuple[str, int, int]:
    """A file's URI, length and modification time in milliseconds."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
    return uri, found.getLen(), found.getModificationTime()

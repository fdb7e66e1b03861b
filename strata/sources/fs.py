"""Small file-system helpers over Hadoop's FileSystem API.

They work for any storage Spark can reach (local disk, HDFS, object stores)
and are used only for bookkeeping: does a checkpoint exist, which snapshot
versions are committed. Data always moves through DataFrames.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty if missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def has_entries(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder holding at least one visible entry."""
    return any(not n.startswith((".", "_")) for n in list_names(spark, path))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, path: str, new: str) -> None:
    """Move a file or folder to a new place in one step."""
    fs, p = _fs_and_path(spark, path)
    if not fs.rename(p, _fs_and_path(spark, new)[1]):
        raise FileExistsError(new)


def set_modified(spark: SparkSession, path: str, seconds: int) -> None:
    """Set a file's modification time, by which a stream orders the files it finds.

    Raises on storage that doesn't keep such a time (some object stores).
    """
    fs, p = _fs_and_path(spark, path)
    fs.setTimes(p, seconds * 1000, -1)
    if fs.getFileStatus(p).getModificationTime() != seconds * 1000:
        raise OSError(f"the storage keeps no modification time set for {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that readers see whole or not at all."""
    folder, _, name = path.rpartition("/")
    unfinished = f"{folder}/_{name}.part"
    fs, p = _fs_and_path(spark, unfinished)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename(spark, unfinished, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def delete(spark: SparkSession, path: str, recursive: bool = False) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.delete(p, recursive))

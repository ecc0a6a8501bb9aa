"""Listing and small control files on the cluster's file system (any Hadoop
file system the session can reach), used to publish completed writes."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def total_size(spark: SparkSession, paths: list[str]) -> int:
    """Total length in bytes of the given files."""
    total = 0
    for path in paths:
        fs, hpath = _fs(spark, path)
        total += int(fs.getFileStatus(hpath).getLen())
    return total


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small control file: written aside, then renamed into place, so a
    reader sees either no file or the whole file. The path must be new."""
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, hpath):
        raise OSError(f"could not publish {path}")


def publish_version(spark: SparkSession, folder: str, version: int, text: str) -> None:
    """Publish version ``version`` of a control record as its own immutable file
    (``_v<version>``); earlier versions stay, so there is never a moment
    without a published version. Republishing a version keeps the first."""
    path = f"{folder.rstrip('/')}/_v{int(version) + 1:020d}"
    if not exists(spark, path):
        write_text(spark, path, text)


def latest_version(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    """Text of the highest published version under ``folder`` (below ``before``, if given), or None."""
    names = sorted(n for n in list_names(spark, folder) if n.startswith("_v") and not n.endswith(".tmp"))
    if before is not None:
        names = [n for n in names if int(n[2:]) - 1 < before]
    return read_text(spark, f"{folder.rstrip('/')}/{names[-1]}") if names else None


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)

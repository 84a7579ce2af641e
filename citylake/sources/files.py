"""File-system steps that Spark's DataFrame API does not offer: listing data files and
moving a finished file into place. They go through the Hadoop FileSystem of the path, so
they work on any store the cluster can write (HDFS, object stores, local disk)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def data_files(spark: SparkSession, root: str) -> list[str]:
    """Data files under ``root`` (recursive), skipping hidden and bookkeeping entries
    (names starting with '_' or '.')."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        rel = st.getPath().toString()[len(fs.makeQualified(p).toString()):]
        if not any(part.startswith(("_", ".")) for part in rel.strip("/").split("/")):
            out.append(st.getPath().toString())
    return sorted(out)


def finished_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders right under ``root`` whose write has finished, in the order of their names."""
    fs, p = _fs(spark, root)
    found = [s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []
    return sorted(f for f in found if exists(spark, f"{f}/_SUCCESS"))


def move_if_absent(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst`` unless ``dst`` already exists (so repeating a move is
    harmless). Returns True when the file was moved."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        return False
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))

"""File-system operations needed by staged swaps, through Hadoop's ``FileSystem``.

PySpark exposes no file-system API of its own; these helpers reach the same Hadoop
``FileSystem`` Spark uses for the path, so they work for HDFS, object stores and local
files alike. Renames are atomic on HDFS and on local disks.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme and authority included)."""
    fs, p = _fs_path(spark, path)
    return str(fs.makeQualified(p).toString())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Atomic rename of ``src`` to ``dst`` (which must not exist)."""
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    if fs.exists(d):
        raise FileExistsError(f"rename target exists: {dst}")
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def existing(spark: SparkSession, path: str) -> str:
    """Qualified ``path`` as the file system names it; Spark reports some paths URL-encoded."""
    for name in (path, unquote(path)):
        if exists(spark, name):
            return qualify(spark, name)
    raise FileNotFoundError(path)


def inside(path: str, folder: str) -> bool:
    """Whether ``path`` lies below ``folder``; both qualified."""
    return path.startswith(f"{folder}/")


def restore_missing(spark: SparkSession, backup: str, folder: str) -> list[str]:
    """Move back every folder of ``backup`` that ``folder`` lacks; returns their relative names."""
    restored, waiting = [], [""]
    while waiting:
        below = waiting.pop()
        for name in list_children(spark, f"{backup}{below}"):
            here = f"{below}/{name}"
            if not exists(spark, f"{folder}{here}"):
                rename(spark, f"{backup}{here}", f"{folder}{here}")
                restored.append(here[1:])
            elif "=" in name:
                waiting.append(here)
    return restored


def delete_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created (stage or backup); no trash is used."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p) and not fs.delete(p, True):
        raise OSError(f"could not delete {path}")


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p)]


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files under ``path``, recursively, skipping hidden and metadata files."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        name = str(st.getPath().getName())
        rel = str(st.getPath().toString())
        if name.startswith(("_", ".")) or "/_" in rel[len(str(p.toString())):] or st.getLen() == 0:
            continue
        out.append(rel)
    return sorted(out)


def parent(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[0]


def basename(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[1]

"""Files and folders on any file system that Spark can reach: naming them, and small notes in them."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), located


def exists(spark: SparkSession, path: str) -> bool:
    files, located = _located(spark, path)
    return files.exists(located)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Paths of what ``folder`` holds, in name order, without hidden files."""
    files, located = _located(spark, folder)
    paths = [status.getPath() for status in files.listStatus(located)]
    return sorted(p.toString() for p in paths if not p.getName().startswith((".", "_")))


def make_folder(spark: SparkSession, folder: str) -> None:
    files, located = _located(spark, folder)
    files.mkdirs(located)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Give a file or folder a new path on the same file system; the new path must be free."""
    files, located = _located(spark, source)
    new = _located(spark, target)[1]
    if files.exists(new) or not files.rename(located, new):
        raise OSError(f"could not rename {source} to {target}")


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder with all it holds. Only for folders that the caller made in the same run."""
    files, located = _located(spark, folder)
    files.delete(located, True)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears under its name only when it is complete."""
    folder, _, name = path.rpartition("/")
    hidden = f"{folder}/.{name}"
    files, located = _located(spark, hidden)
    stream = files.create(located)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, hidden, path)


def read_note(spark: SparkSession, path: str) -> str:
    files, located = _located(spark, path)
    stream = files.open(located)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()

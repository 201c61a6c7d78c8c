"""Small-file I/O through the Hadoop FileSystem API, so any path Spark can read is supported."""

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, jpath = _resolve_path(spark, path)
    return fs.exists(jpath)


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as listed by Spark."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    return (
        jpath.getFileSystem(spark._jsc.hadoopConfiguration())
        .getFileStatus(jpath)
        .getLen()
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, jpath = _resolve_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(jpath) or ())


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, or a directory with an entry that Spark would read."""
    fs, jpath = _resolve_path(spark, path)
    if not fs.exists(jpath):
        return False
    entries = fs.listStatusIterator(jpath)
    while entries.hasNext():
        if not entries.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing content."""
    fs, jpath = _resolve_path(spark, path)
    if fs.getScheme() == "file":
        # Skip the checksum sidecar so that the file can be edited by hand.
        fs = fs.getRawFileSystem()
    stream = fs.create(jpath, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, jpath = _resolve_path(spark, path)
    stream = fs.open(jpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every node."""
    fs, jpath = _resolve_path(spark, path)
    return fs.makeQualified(jpath).toUri().toASCIIString()


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch directory that the caller has just created."""
    fs, jpath = _resolve_path(spark, path)
    fs.delete(jpath, True)

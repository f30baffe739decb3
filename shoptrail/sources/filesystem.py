"""Small-file and directory operations on any Spark path, using the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, which resolves the same way on every node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically."""
    write_bytes(spark, path, text.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.getParent().suffix(f"/_draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def get_latest_mtime(spark: SparkSession, pattern: str) -> int:
    """Return the latest modification time of files matching a pattern, in epoch milliseconds."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return max(status.getModificationTime() for status in fs.globStatus(hadoop_path))


class ManagedDirectory:
    """A uniquely named directory that this application creates and can therefore safely delete.

    It is deleted when ``remove`` is called or, unless ``lasting`` is set, on application exit.
    """

    PREFIX = "shoptrail-"

    def __init__(self, spark: SparkSession, parent: str, lasting: bool = False) -> None:
        self.path = f"{parent.rstrip('/')}/{self.PREFIX}{uuid.uuid4().hex}"
        self._system, self._target = _resolve_path(spark, self.path)
        self._system.mkdirs(self._target)
        if not lasting:
            self._system.deleteOnExit(self._target)

    def remove(self) -> None:
        """Delete the directory and its contents."""
        self._system.cancelDeleteOnExit(self._target)
        self._system.delete(self._target, True)

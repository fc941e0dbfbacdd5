"""File utilities for any file system the session can access. None of them delete files."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class HadoopDirectory:
    """A directory on a Hadoop-compatible file system. `name` arguments are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, for use by external tools."""
        return self._fs.makeQualified(self._resolve("")).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the named file or directory exists."""
        return self._fs.exists(self._resolve(name))

    def names(self) -> list[str]:
        """The names of the folder's entries; none if it doesn't exist."""
        entries = self._fs.listStatus(self._resolve("")) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def claim(self, name: str) -> bool:
        """Create an empty file if it doesn't exist, and return whether this call created it."""
        return self._fs.createNewFile(self._resolve(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
        temp_path = self._resolve(f"{name}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._resolve(name)):
            raise OSError(f"Could not create {self.path}/{name}")


def compute_fingerprint(spark: SparkSession, paths: Sequence[str]) -> int:
    """Hash the metadata of all files under `paths` to detect added, removed or rewritten files."""
    files = spark.read.format("binaryFile").load(list(paths), recursiveFileLookup=True)
    return (
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
        or 0
    )

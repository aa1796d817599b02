"""Directory operations on any Hadoop-compatible file system. Not used for row data."""

import uuid

from pyspark.sql import SparkSession

# By default, the file stream source ignores files more than a week older than the latest one.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}


class Folder:
    """Hadoop FileSystem wrapper for one directory. Names passed to methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        context = spark.sparkContext
        self._jvm = context._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._to_path(str(path))
        self._system = root.getFileSystem(context._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(root).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = ".") -> bool:
        """Return whether the named entry (by default, the directory itself) exists."""
        return self._system.exists(self._at(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match the glob pattern."""
        statuses = self._system.globStatus(self._at(pattern))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch a single "{path,path}" string, since a Py4J call per path would slow every batch.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(f",{listing[1:-1]}".split(f",{self.path}/")[1:])

    def head(self, name: str, size: int) -> bytes:
        """Read up to `size` bytes from the start of a file."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readNBytes(size))
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        return self.head(name, 2**31 - 1).decode()

    def size(self, name: str) -> int:
        """Return the total size in bytes of the files in a subdirectory."""
        return self._system.getContentSummary(self._at(name)).getLength()

    def make_temporary(self, name: str) -> str:
        """Create a new subdirectory that is deleted on application exit, and return its path."""
        if self.exists(name):
            raise FileExistsError(self / name)
        self._system.mkdirs(self._at(name))
        self._system.deleteOnExit(self._at(name))
        return self / name

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._at(name), False).close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._system.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def claim(self, staging_dir: str, name: str) -> bool:
        """Try to rename `staging_dir` to `name`, and return whether it succeeded.

        Exactly one of several concurrent callers succeeds.
        """
        token, target = uuid.uuid4().hex, self._at(name)
        self.touch(f"{staging_dir}/{token}")
        self._system.mkdirs(target.getParent())
        # A directory that loses the race either stays in place or is moved inside the winner's.
        self._system.rename(self._at(staging_dir), target)
        return self.exists(f"{name}/{token}")

    def move(self, name: str, target: str) -> None:
        """Move an entry to an absolute path on the same file system, failing if that exists."""
        destination = self._to_path(target)
        if self._system.exists(destination):
            raise FileExistsError(target)
        if not self._system.rename(self._at(name), destination):
            raise OSError(f"cannot move {self / name} to {target}")

    def discard(self, name: str) -> None:
        """Recursively delete a subdirectory. Only for data the caller wrote earlier in this run."""
        self._system.delete(self._at(name), True)

    def _at(self, name: str):
        return self._to_path(self / name)

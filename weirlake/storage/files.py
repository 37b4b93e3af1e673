"""Small-file operations using the Hadoop FileSystem API, so any cluster path is supported."""

import threading
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

_RENAME_LOCK = threading.Lock()


@dataclass(frozen=True)
class Usage:
    files: int = 0
    bytes: int = 0

    def __add__(self, other: "Usage") -> "Usage":
        return Usage(self.files + other.files, self.bytes + other.bytes)


class Folder:
    """A directory on shared storage. An instance only deletes entries whose names it generated."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own: set[str] = set()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def is_file(self) -> bool:
        return self._fs.isFile(self._locate(""))

    def create(self) -> None:
        self._fs.mkdirs(self._locate(""))

    def usage(self, name: str = "") -> Usage:
        summary = self._fs.getContentSummary(self._locate(name))
        return Usage(summary.getFileCount(), summary.getLength())

    def modification_times(self) -> dict[str, float]:
        """Return the modification time of each entry, in epoch seconds.

        Intended for small directories. The result is empty if the directory does not exist.
        """
        statuses = self._fs.listStatus(self._locate("")) if self.exists() else []
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }

    def qualified(self, name: str) -> str:
        """Return the fully qualified path of an entry, including its scheme."""
        return self._fs.makeQualified(self._locate(name)).toString()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, name: str, text: str) -> bool:
        """Atomically create a file if it does not exist. Return whether it was written."""
        temp_name = self.new_name(f"{name}.draft-")
        self.write_bytes(temp_name, text.encode())
        source = self._locate(temp_name)
        target = self._locate(name)
        with _RENAME_LOCK:
            written = not self._fs.exists(target) and self._fs.rename(source, target)
        if not written:
            self.remove_own(temp_name)
            if not self._fs.exists(target):
                raise OSError(f"can't write {self.child(name)}")
        return written

    def check_writable(self) -> None:
        """Write, read back and delete a probe file, raising if any step fails."""
        probe = self.new_name("_probe-")
        self.write_bytes(probe, probe.encode())
        if self.read_text(probe) != probe:
            raise OSError(f"{self.path} does not return what was written to it")
        self.remove_own(probe)

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name and register it as owned by this instance."""
        name = prefix + uuid4().hex
        self._own.add(name)
        return name

    def owns(self, name: str) -> bool:
        return name in self._own

    def remove_own(self, name: str, at_exit: bool = False) -> None:
        """Delete an entry registered by ``new_name``, immediately or on application exit."""
        if not self.owns(name):
            raise KeyError(name)
        if at_exit:
            self._fs.deleteOnExit(self._locate(name))
        else:
            self._own.remove(name)
            self._fs.delete(self._locate(name), True)

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, raising if it already exists."""
        stream = self._fs.create(self._locate(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _locate(self, name: str):
        return self._hadoop_path(self.child(name))

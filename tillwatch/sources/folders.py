"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path, which may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def literal(self) -> str:
        """The path with glob characters escaped, so Spark readers treat it literally."""
        return _escape_glob(self.path)

    def any_of(self, names: Sequence[str]) -> str:
        """Build a glob pattern that matches exactly the named entries in this directory."""
        return f"{self.literal}/{{{','.join(map(_escape_glob, names))}}}"

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self._resolved()
        return fs.makeQualified(path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        fs, path = self._resolved()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._resolved()
        return fs.exists(path)

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        fs, path = self._resolved()
        return fs.makeQualified(path).depth()

    def entries(self, name_filter: Callable[[str], bool]) -> list["Entry"]:
        """List directory entries that pass `name_filter`. A file lists itself; a glob lists all of its matches."""
        fs, path = self._resolved()
        stat_to_paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths
        matches = path if fs.exists(path) else stat_to_paths(fs.globStatus(path))
        if not matches:
            raise FileNotFoundError(f"Nothing matches {self.path}")
        statuses = fs.listStatus(matches)
        # Fetch all paths from the JVM in a single Py4J call.
        paths = (
            self._java("scala.Predef")
            .genericWrapArray(stat_to_paths(statuses))
            .mkString("\0")
        )
        locations = [
            Location(self.spark, entry) for entry in paths.split("\0") if entry
        ]
        selected = [
            (entry, statuses[i])
            for i, entry in enumerate(locations)
            if name_filter(entry.name)
        ]
        return [
            Entry(entry, status.isDirectory(), status.getLen())
            for entry, status in selected
        ]

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches the glob `pattern`."""
        fs, glob = (Location(self.spark, self.literal) / pattern)._resolved()
        return bool(fs.globStatus(glob))

    def read(self, offset: int = 0, length: int = 2**31 - 1) -> bytes:
        """Read up to `length` bytes from the file, starting at `offset`."""
        fs, path = self._resolved()
        with closing(fs.open(path)) as stream:
            stream.seek(offset)
            return bytes(stream.readNBytes(length))

    def publish(self, content: bytes) -> None:
        """Atomically create a small file at this path. Raise FileExistsError if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        fs, path = temp_file._resolved()
        with closing(fs.create(path, False)) as stream:
            stream.write(content)
        temp_file.move_to(self)

    def make_folder(self) -> None:
        """Create this directory if it does not exist."""
        fs, path = self._resolved()
        fs.mkdirs(path)

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator["Location"]:
        """Create a uniquely named subdirectory and delete it on exit."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        try:
            yield temp_dir
        finally:
            fs, path = temp_dir._resolved()
            fs.delete(path, True)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to `target`, which must not exist."""
        fs, path = self._resolved()
        if target.exists() or not fs.rename(path, target._resolved()[1]):
            raise (FileExistsError if target.exists() else OSError)(
                f"Could not move {self.path} to {target.path}"
            )

    def _resolved(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


class Entry(NamedTuple):
    """Metadata for one entry in a directory listing."""

    location: Location
    is_folder: bool
    size: int


def _escape_glob(text: str) -> str:
    return re.sub(r"[\\{},\[\]*?]", r"\\\g<0>", text)

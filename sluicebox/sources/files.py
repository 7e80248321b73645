"""File system operations on any path that Spark can read, using its Hadoop configuration."""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@dataclass(frozen=True)
class Location:
    """A file or folder in shared storage."""

    spark: SparkSession
    path: str

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{child}")

    def qualified(self) -> "Location":
        """Return this location with a fully qualified URI."""
        fs, path = self._resolve()
        return Location(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def children(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        # Join the paths in the JVM, because one Py4J call per entry is slow on large folders.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        names = (line.rpartition("/")[2] for line in listing.splitlines())
        return sorted(name for name in names if not name.startswith("."))

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def rename(self, target: "Location") -> None:
        """Rename this file or folder. The target must not exist."""
        fs, path = self._resolve()
        _, target_path = target._resolve()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def move_over(self, target: "Location") -> None:
        """Atomically replace ``target`` with this file, which must come from `write_text`."""
        fs, path = self._resolve(checksums=False)
        _, target_path = target._resolve()
        if not fs.rename(path, target_path):
            # HDFS supports rename with overwrite only through the FileContext API.
            rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
            options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context_class = self._java("org.apache.hadoop.fs.FileContext")
            file_context = file_context_class.getFileContext(path.toUri(), fs.getConf())
            file_context.rename(path, target_path, options)

    def read_text(self) -> str:
        """Read a small file as text."""
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Atomically create a small file."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/.{uuid4().hex}"
        )
        fs, path = temp_file._resolve(checksums=False)
        with closing(fs.create(path, False)) as stream:
            stream.write(bytearray(content))
        temp_file.rename(self)

    def _resolve(self, checksums: bool = True):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        # On a local disk the checksum is a sidecar file, and two files cannot be moved atomically.
        if not checksums and fs.getUri().getScheme() == "file":
            fs = fs.getRawFileSystem()
        return fs, path

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


def create_session_folder(parent: Location, purpose: str) -> Location:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = parent / f"sluicebox-{purpose}-{uuid4().hex}"
    fs, path = folder._resolve()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(parent: Location) -> Iterator[Location]:
    """Yield a unique folder location without creating it, and delete it on exit."""
    folder = parent / f"sluicebox-{uuid4().hex}"
    try:
        yield folder
    finally:
        fs, path = folder._resolve()
        fs.delete(path, True)


@contextmanager
def moved_until_done(draft: Location, parent: Location) -> Iterator[Location]:
    """Move a `temporary_folder` under ``parent``. Delete it only if the ``with`` block succeeds."""
    folder = parent / uuid4().hex
    draft.rename(folder)
    yield folder
    fs, path = folder._resolve()
    fs.delete(path, True)

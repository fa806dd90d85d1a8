"""Lightweight file operations on any Hadoop-compatible file system."""

import posixpath
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory identified by a path or URI. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, uri: str):
        self._jvm = spark._jvm
        self._configuration = spark._jsc.hadoopConfiguration()
        self._new_path = self._hadoop("Path")
        path = self._new_path(uri)
        self._file_system = path.getFileSystem(self._configuration)
        # Qualify the path: SQL resolves relative paths from the warehouse, not the working dir.
        self.uri = self._file_system.makeQualified(path).toString()

    def child(self, path: str) -> str:
        """Return the URI of a file or subdirectory."""
        return f"{self.uri}/{path}"

    def create(self, subfolder: str = "") -> None:
        """Create a directory and its parents if they don't exist."""
        self._file_system.mkdirs(self._path(subfolder))

    def exists(self, path: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._file_system.exists(self._path(path))

    def names(self, subfolder: str = "") -> list[str]:
        """List the names of a directory's direct children, or return `[]` if it doesn't exist."""
        if not self.exists(subfolder):
            return []
        entries = self._file_system.listStatus(self._path(subfolder))
        return [entries[index].getPath().getName() for index in range(len(entries))]

    def count(self, subfolder: str = "") -> int:
        """Count a directory's entries without fetching their names."""
        if not self.exists(subfolder):
            return 0
        return len(self._file_system.listStatus(self._path(subfolder)))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, path: str, text: str) -> str:
        """Atomically create a small file if it doesn't exist, and return the stored text.

        The file must be the only one in its directory. On local file systems a rename can overwrite
        a file but not a directory, so renaming the directory lets only one concurrent writer win.
        """
        parent_dir, file_name = posixpath.split(path)
        if not self.exists(path):
            staging_dir = f"_drafts/{uuid.uuid4().hex}"
            stream = self._file_system.create(self._path(f"{staging_dir}/{file_name}"))
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            self.create(posixpath.dirname(parent_dir))
            self.rename_if_absent(staging_dir, parent_dir)
        return self.read_text(path)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory. `target` must not exist, but its parent must."""
        if not self._file_system.rename(self._path(source), self._path(target)):
            raise OSError(
                f"could not move {self.child(source)} to {self.child(target)}"
            )

    def rename_if_absent(self, source: str, target: str) -> None:
        """Atomically rename a directory, unless `target` already exists."""
        context = self._hadoop("FileContext").getFileContext(
            self._file_system.getUri(), self._configuration
        )
        no_options = self._jvm.java.lang.reflect.Array.newInstance(
            self._hadoop("Options$Rename")._java_lang_class, 0
        )
        try:
            context.rename(self._path(source), self._path(target), no_options)
        except Py4JJavaError:
            if not self.exists(target):
                raise

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by this run."""
        self._file_system.delete(self._path(""), True)

    def remove_at_exit(self) -> None:
        """Delete the directory on application exit. Use only on directories created by this run."""
        self._file_system.deleteOnExit(self._path(""))

    def _path(self, path: str):
        return self._new_path(self.child(path))

    def _hadoop(self, class_name: str):
        return getattr(self._jvm, f"org.apache.hadoop.fs.{class_name}")

"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import SparkSession


class Files:
    """File system client for directory listings and small metadata files, never table data."""

    def __init__(self, spark: SparkSession) -> None:
        self._java = spark._jvm
        self._path_type = getattr(self._java, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted non-hidden entry names, or an empty list if it is missing."""
        fs, path = self._open(directory)
        if not fs.exists(path):
            return []
        # Fetch all paths as one string, since a JVM round trip costs more than listing an entry.
        paths = self._java.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
        uris = (
            self._java.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
        )
        basenames = (uri.rpartition("/")[2] for uri in uris)
        return sorted(name for name in basenames if name and not _is_hidden(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths of non-hidden files matching a path, directory or glob."""
        fs, path = self._open(pattern)
        file_paths = []
        for match in fs.globStatus(path) or []:
            for status in (
                fs.listStatus(match.getPath()) if match.isDirectory() else [match]
            ):
                if status.isFile() and not _is_hidden(status.getPath().getName()):
                    file_paths.append(status.getPath().toString())
        return sorted(file_paths)

    def qualified(self, location: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._open(location)
        return fs.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        """Return whether a file or directory exists at ``location``."""
        fs, path = self._open(location)
        return fs.exists(path)

    def read_text(self, location: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, path = self._open(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, location: str, content: bytes) -> None:
        """Atomically create a small file, failing if it already exists."""
        fs, path = self._open(location)
        temp_path = self._path_type(path.getParent(), f".draft-{uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(location)

    def move_folders(self, source: str, target: str, names: Iterable[str]) -> None:
        """Move subdirectories of ``source`` to ``target``. A retry resumes an interrupted move."""
        fs, parent = self._open(target)
        fs.mkdirs(parent)
        source_names = set(self.names(source))
        target_names = set(self.names(target))
        for name in filter(source_names.__contains__, names):
            # Object stores rename a directory file by file, so an earlier move may be incomplete.
            remaining = self.names(f"{source}/{name}") if name in target_names else None
            for entry in (
                [name]
                if remaining is None
                else [f"{name}/{file}" for file in remaining]
            ):
                target_path = self._path_type(f"{target}/{entry}")
                renamed = fs.rename(self._path_type(f"{source}/{entry}"), target_path)
                if not renamed and not fs.exists(target_path):
                    raise OSError(f"could not move {entry} from {source} to {target}")

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Return a handle to a unique directory path under ``parent``."""
        location = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        return OwnFolder(location, *self._open(location))

    def _open(self, location: str):
        path = self._path_type(location)
        return path.getFileSystem(self._settings), path


class OwnFolder:
    """A directory owned by the current run. The library never deletes any other path."""

    def __init__(self, path: str, fs, hadoop_path) -> None:
        self.path = path
        self._system = fs
        self._hadoop_path = hadoop_path

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._hadoop_path, True)


def _is_hidden(name: str) -> bool:
    return name.startswith((".", "_"))

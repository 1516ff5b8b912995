"""File listing and small text file I/O on any file system that Spark supports."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import ExitStack
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


class Files:
    """Thin wrapper around the Hadoop FileSystem operations that the jobs use."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """Return the sorted glob matches relative to ``folder``, or an empty list if the folder is missing."""
        fs, hadoop_path = self._locate(f"{folder}/{pattern}")
        paths = (
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        )
        return sorted(
            "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def depth(self, folder: str) -> int:
        """Return the number of components in the folder's absolute path."""
        fs, hadoop_path = self._locate(folder)
        return fs.makeQualified(hadoop_path).depth()

    def fit_in(self, paths: Iterable[str], limit_bytes: int) -> bool:
        """Return whether the total size of the files is at most ``limit_bytes``."""
        for path in paths:
            fs, hadoop_path = self._locate(path)
            limit_bytes -= fs.getFileStatus(hadoop_path).getLen()
            if limit_bytes < 0:
                return False
        return True

    def signature(self, path: str) -> str:
        """Hash the path, size and mtime of every file under ``path``. Any load or correction changes the result."""
        listing = self._spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        return str(
            listing.agg(
                bit_xor(xxhash64("path", "length", "modificationTime"))
            ).first()[0]
        )

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file. The file must not already exist."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f"_draft-{uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_path.toString(), path)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or folder. The destination must not already exist."""
        fs, target = self._locate(new_path)
        if fs.exists(target):
            raise FileExistsError(new_path)
        fs.mkdirs(target.getParent())
        if not fs.rename(self._path(path), target):
            raise OSError(f"could not rename {path} to {new_path}")

    def create_temporary_folder(
        self, parent: str, prefix: str, exit_stack: ExitStack | None = None
    ) -> str:
        """Create a unique folder in ``parent``, deleted when ``exit_stack`` closes or, if None, on application exit."""
        folder = f"{parent}/{prefix}-{uuid4().hex}"
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)
        if exit_stack is None:
            fs.deleteOnExit(hadoop_path)
        else:
            exit_stack.callback(fs.delete, hadoop_path, True)
        return folder

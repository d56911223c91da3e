"""File utilities that reuse Spark's Hadoop file systems and credentials."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Hadoop capability that identifies object stores, where a write is visible only once it completes.
ATOMIC_UPLOAD_CAPABILITY = "fs.capability.outputstream.abortable"


class Folder:
    """A directory accessible to Spark. Keys and glob patterns are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._apache = spark._jvm.org.apache
        self._path_class = self._apache.hadoop.fs.Path
        self._store = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, key: str = "") -> bool:
        """Return whether ``key`` exists, or the directory itself if no key is given."""
        return self._store.exists(self._path(key))

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted keys that match a glob pattern."""
        return [
            _key(status, pattern)
            for status in self._store.globStatus(self._path(pattern))
        ]

    def read(self, key: str) -> str:
        """Read a small file as UTF-8 text."""
        with closing(self._store.open(self._path(key))) as file:
            return self._apache.commons.io.IOUtils.toString(file, "UTF-8")

    def write(self, key: str, content: str | bytes) -> None:
        """Create a file atomically."""
        temp_path = self._draft_path(key)
        _write_file(self._store, temp_path, content)
        if not self._store.rename(temp_path, self._path(key)):
            raise OSError(f"Could not create {self.location}/{key}.")

    def replace(self, key: str, text: str) -> None:
        """Overwrite a small file atomically, so readers see either the old or the new content."""
        hadoop_fs = self._apache.hadoop.fs
        fs = self._store
        target_path = self._path(key)
        temp_path = self._draft_path(key)
        if fs.hasPathCapability(target_path, ATOMIC_UPLOAD_CAPABILITY):
            _write_file(fs, target_path, text)
        elif fs.getUri().getScheme() == "file":
            # Skip the checksum file, which cannot be replaced atomically with the data file.
            raw_fs = hadoop_fs.RawLocalFileSystem()
            raw_fs.initialize(fs.getUri(), fs.getConf())
            _write_file(raw_fs, temp_path, text)
            if not raw_fs.rename(temp_path, target_path):
                raise OSError(f"Could not replace {self.location}/{key}.")
        else:
            _write_file(fs, temp_path, text)
            options = self._gateway.new_array(hadoop_fs.Options.Rename, 1)
            options[0] = hadoop_fs.Options.Rename.OVERWRITE
            context = hadoop_fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
            context.rename(temp_path, target_path, options)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its location and delete it on exit."""
        key = f"temporary-{uuid.uuid4().hex}"
        self._store.mkdirs(self._path(key))
        try:
            yield f"{self.location}/{key}"
        finally:
            self._store.delete(self._path(key), True)

    def _path(self, key: str) -> JavaObject:
        return self._path_class(f"{self.location}/{key}")

    def _draft_path(self, key: str) -> JavaObject:
        return self._path(f"{key}.{uuid.uuid4().hex}.draft")


def _write_file(fs: JavaObject, path: JavaObject, content: str | bytes) -> None:
    with closing(fs.create(path)) as file:
        file.write(content.encode() if isinstance(content, str) else content)


def _key(status: JavaObject, pattern: str) -> str:
    return "/".join(status.getPath().toString().split("/")[-pattern.count("/") - 1 :])

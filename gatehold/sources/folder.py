"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk, using the session's Hadoop config."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self.path = self._new_path(location)
        self.file_system = self.path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def child(self, name: str):
        """Return the Hadoop path of an entry in this directory."""
        return self._new_path(self.path, name)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.file_system.exists(self.path):
            return []
        names = (
            status.getPath().getName()
            for status in self.file_system.listStatus(self.path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def has(self, name: str) -> bool:
        return self.file_system.exists(self.child(name))

    def read_text(self, name: str) -> str:
        with closing(self.file_system.open(self.child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically by renaming a temp file. Never overwrite an existing file."""
        temp_path = self.child(f".draft-{uuid.uuid4().hex}")
        target_path = self.child(name)
        with closing(self.file_system.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        if self.file_system.exists(target_path) or not self.file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"another writer has published {self.location}/{name}"
            )

"""Access to small metadata files through Spark's configured Hadoop file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Entry names are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted, non-hidden entry names in `subdir`, or an empty list if it does not exist."""
        if not self.has(subdir):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(subdir))
        )
        return sorted(name for name in entries if not name.startswith((".", "_")))

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry."""
        return self._files.makeQualified(self._at(name)).toString()

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        self.publish(name, json.dumps(content, indent=1).encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        target = self._at(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._at(name), target):
            raise FileExistsError(
                f"{self.path}/{new_name} was created by another writer"
            )

    def _at(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

"""Folder operations on Spark's configured file system: HDFS, an object store or local disk."""

from __future__ import annotations

import os
import re
import uuid
from dataclasses import dataclass
from urllib.parse import quote

from py4j.java_gateway import JavaClass, JavaObject
from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.errors import UnsupportedOperationException
from pyspark.sql import SparkSession


def resolve_arrow_location(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and path. Arrow uses `s3:` for all S3 schemes."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


@dataclass(frozen=True)
class Folder:
    """A location in shared storage. Handles only small metadata; Spark jobs do the bulk I/O."""

    uri: str
    _files: JavaObject
    _path: JavaClass

    @staticmethod
    def at(spark: SparkSession, location: str) -> Folder:
        """Return the folder at a URI or a path on the default file system. It need not exist."""
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = path_class(str(location))
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        return Folder(fs.makeQualified(path).toString(), fs, path_class)

    def child(self, name: str) -> Folder:
        return Folder(f"{self.uri}/{name}", self._files, self._path)

    def resolve(self, location: str) -> str:
        """Resolve a path relative to this folder to a URI. URIs are returned unchanged."""
        return location if ":/" in location else self.child(location).uri

    def path_to(self, descendant: Folder) -> str:
        return descendant.uri.removeprefix(f"{self.uri}/")

    def fresh(self, prefix: str) -> FreshFolder:
        """Return a uniquely named subfolder."""
        return FreshFolder(
            f"{self.uri}/{prefix}-{uuid.uuid4().hex}", self._files, self._path
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(self.uri, name))

    def size(self) -> int:
        """Return the total size in bytes of this location, which may also be a single file."""
        return self._files.getContentSummary(self._path(self.uri)).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        path = self._path(self.uri)
        if not self._files.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(path)
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(self.uri, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a small file via a temp file. Only one concurrent writer succeeds."""
        temp_path = self._path(self.uri, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        created = self._claim(temp_path, self._path(self.uri, name))
        self._files.delete(temp_path, False)
        if not created and not self.has(name):
            raise OSError(f"can't create {name} in {self.uri}")
        return created

    def _claim(self, temp_path: JavaObject, target: JavaObject) -> bool:
        """Commit the temp file to `target` unless it already exists.

        HDFS renames never overwrite. Renames on a mounted disk do, so use a hard link there.
        """
        if not self.uri.startswith("file:"):
            return not self._files.exists(target) and self._files.rename(
                temp_path, target
            )
        try:
            os.link(temp_path.toUri().getPath(), target.toUri().getPath())
        except FileExistsError:
            return False
        return True


class FreshFolder(Folder):
    """A folder this process allocated with `Folder.fresh`, and so the only kind it may delete."""

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry within this folder."""
        if not self._files.rename(
            self._path(self.uri, name), self._path(self.uri, new_name)
        ):
            raise OSError(f"can't move {name} to {new_name} in {self.uri}")

    def concatenate(self, names: list[str], target_uri: str) -> bool:
        """Merge files into `target_uri` by native concat (e.g. HDFS); return False if unsupported."""
        parts = SparkContext._gateway.new_array(self._path, len(names))
        for index, name in enumerate(names):
            parts[index] = self._path(self.uri, name)
        temp_path = self._path(self.uri, f"_draft-{uuid.uuid4().hex}")
        self._files.create(temp_path, False).close()
        try:
            self._files.concat(temp_path, parts)
        except UnsupportedOperationException:
            return False
        self._files.mkdirs(self._path(target_uri).getParent())
        if not self._files.rename(temp_path, self._path(target_uri)):
            raise OSError(f"can't create {target_uri}")
        return True

    def discard(self) -> None:
        self._files.delete(self._path(self.uri), True)

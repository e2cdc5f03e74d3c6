"""Path utilities for any file system accessible to the Spark session."""

from __future__ import annotations

import hashlib
import json
import os
import re
from contextlib import closing
from datetime import datetime, timezone
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

STAGING_FOLDER = "_unfinished"
BACKUP_FOLDER = "_replaced"


class SharedPath:
    """A file or folder path accessed through the Hadoop FileSystem API, as in Spark itself."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self._text = str(path)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._text.rstrip('/')}/{name}")

    def _java_class(self, name: str) -> Any:
        return getattr(self.spark._jvm, name)

    @cached_property
    def _path(self) -> Any:
        return self._java_class("org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _file_system(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @cached_property
    def parent(self) -> SharedPath:
        """The parent folder."""
        return SharedPath(
            self.spark, self._file_system.makeQualified(self._path).getParent()
        )

    @property
    def absolute(self) -> str:
        """The absolute path, without scheme or host."""
        return self._file_system.makeQualified(self._path).toUri().getPath()

    @property
    def uri(self) -> str:
        """The fully qualified URI, for libraries that open files without Hadoop."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    @property
    def literal(self) -> str:
        """The path with glob characters escaped, so Spark readers do not treat it as a pattern."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._text)

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._path)

    def _matches(self, pattern: str) -> Any:
        glob_path = SharedPath(self.spark, self.literal) / pattern
        return self._file_system.globStatus(glob_path._path) or []

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob, or an empty list if this is not a folder."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def folder_names(self) -> list[str]:
        """Return sorted subfolder names, excluding those that Spark treats as hidden."""
        return [
            status.getPath().getName()
            for status in self._matches("[^_.]*")
            if status.isDirectory()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last result of :meth:`names`, or None, without fetching the other names."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def count(self, pattern: str) -> int:
        """Count the entries matching a glob without fetching their names."""
        return len(self._matches(pattern))

    def fingerprint(self) -> str:
        """Hash file metadata to detect files added, removed or rewritten at or under this path."""
        status = self._file_system.getFileStatus(self._path)
        metadata = status.getLen(), status.getModificationTime()
        if status.isDirectory():
            # Spark lists large trees in parallel and does not open the files for these columns.
            files = self.spark.read.load(
                self.literal, "binaryFile", recursiveFileLookup=True
            )
            metadata = files.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()
        return hashlib.sha256(repr((self.uri, *metadata)).encode()).hexdigest()

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(
                f"{target} already exists; is another job writing it?"
            )
        if not target.parent.exists():
            target.parent.make_folder()
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        with closing(self._file_system.open(self._path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, content: Any) -> None:
        """Create a small JSON file atomically."""
        temp_path = self.parent / f"_{uuid4().hex}.draft"
        with closing(self._file_system.create(temp_path._path, False)) as stream:
            stream.write(json.dumps(content, indent=2).encode())
        temp_path.move_to(self)


PathLike = str | os.PathLike | SharedPath


class TemporaryFolder(SharedPath):
    """A new, randomly named folder. This is the only kind of path the library ever deletes."""

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent.spark, parent / f"{prefix}-{uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._file_system.deleteOnExit(self._path)


def restore_interrupted(target: SharedPath) -> None:
    """Restore ``target`` from its backup if an interrupted publish left it missing."""
    backup = target.parent / BACKUP_FOLDER
    staging = target.parent / STAGING_FOLDER
    if target.exists() or not backup.exists():
        return
    version_glob = (
        f"{SharedPath(target.spark, target.name).literal}-{'?' * 8}T{'?' * 6}-{'?' * 8}"
    )
    if interrupted := set(backup.names(version_glob)) & set(
        staging.names(version_glob)
    ):
        (backup / max(interrupted)).move_to(target)


class StagedOutput(SharedPath):
    """A hidden staging path next to ``target``, to be published once it is fully written.

    Readers never see partial output, and a failed write leaves the previous output in place. The
    target only goes missing after a crash between the two renames in :meth:`publish`; the next
    ``StagedOutput`` for that target restores it.
    """

    def __init__(self, target: SharedPath):
        version = f"{target.name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        super().__init__(target.spark, target.parent / STAGING_FOLDER / version)
        self.target = target
        restore_interrupted(target)

    def publish(self) -> None:
        """Move the staged output to the target, backing up any existing output in ``_replaced``."""
        if self.target.exists():
            self.target.move_to(self.target.parent / BACKUP_FOLDER / self.name)
        self.move_to(self.target)

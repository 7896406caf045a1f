"""File operations missing from the DataFrame API, for any file system that Spark can write to."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession

from shelfcast.errors import StoredDataError

_COMMIT_MARKER = "_sealed.json"
_OWNERSHIP_MARKER = "_written_by_shelfcast"
_COPY_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class Folder:
    """A file system path, which need not exist yet.

    Multi-file outputs are committed with ``seal`` once all files are written. Readers ignore folders
    without a commit marker, so a failed job's partial output is never mistaken for a complete result.
    """

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._location.getName()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        if not self.exists():
            return 0
        return self._file_system.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of this folder's entries."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def data_files(self) -> Iterator[str]:
        """Yield the URIs of all files at or below this path, skipping those that Spark treats as hidden."""
        for entry in self._file_system.listStatus(self._location):
            if not entry.getPath().getName().startswith(("_", ".")):
                child = Folder(self.spark, str(entry.getPath()))
                yield from (
                    child.data_files()
                    if entry.isDirectory()
                    else [str(entry.getPath().toUri())]
                )

    def has_data_files(self) -> bool:
        return any(self.data_files())

    def temporary_child(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        self._file_system.mkdirs(child._location)
        self._file_system.deleteOnExit(child._location)
        return child

    def discard(self) -> None:
        """Delete this path recursively. Use only on data that the caller wrote during this run."""
        self._file_system.delete(self._location, True)

    def seal(self, metadata: dict | None = None) -> None:
        """Commit the folder by atomically writing a commit marker that contains ``metadata``."""
        temp_file = self / f"_sealing-{uuid.uuid4().hex}"
        temp_file.write_file(json.dumps(metadata or {}))
        if not self._file_system.rename(
            temp_file._location, (self / _COMMIT_MARKER)._location
        ):
            raise StoredDataError(
                f"could not seal {self.path}; is another job writing to it?"
            )

    def is_sealed(self) -> bool:
        return (self / _COMMIT_MARKER).exists()

    def record(self) -> dict:
        """Return the metadata stored in the commit marker."""
        return json.loads((self / _COMMIT_MARKER).read_bytes())

    def read_bytes(self) -> bytes:
        """Read the file at this path into memory. Intended for small files."""
        with closing(self._file_system.open(self._location)) as source:
            return bytes(source.readAllBytes())

    def replace_json(self, content: dict | list) -> None:
        """Write or overwrite a small JSON file. Values such as dates are serialized as strings."""
        self.require_replaceable()
        self.replace_file(
            json.dumps(content, indent=2, ensure_ascii=False, default=str)
        )

    def write_file(
        self, content: str | bytes, followed_by: Iterable[Folder] = ()
    ) -> None:
        """Write ``content`` to this path, then append the ``followed_by`` files with a streaming copy."""
        copy_bytes = self.spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes
        with closing(self._file_system.create(self._location)) as target:
            target.write(
                content.encode("utf-8") if isinstance(content, str) else content
            )
            for part_file in followed_by:
                with closing(
                    part_file._file_system.open(part_file._location)
                ) as source:
                    copy_bytes(source, target, _COPY_BUFFER_BYTES)

    def replace_file(
        self, content: str | bytes, followed_by: Iterable[Folder] = ()
    ) -> None:
        """Write a temporary file and rename it to this path, so a failure leaves any existing file intact."""
        temp_file = self._beside(f".{self.name}.{uuid.uuid4().hex}")
        try:
            temp_file.write_file(content, followed_by)
            self._beside(f".{self.name}{_OWNERSHIP_MARKER}").write_file("")
            if not self._file_system.rename(temp_file._location, self._location):
                hadoop = self.spark._jvm.org.apache.hadoop.fs
                rename_options = self.spark.sparkContext._gateway.new_array(
                    hadoop.Options.Rename, 1
                )
                rename_options[0] = hadoop.Options.Rename.OVERWRITE
                context = hadoop.FileContext.getFileContext(
                    self._file_system.getUri(), self._file_system.getConf()
                )
                context.rename(temp_file._location, self._location, rename_options)
        finally:
            temp_file.discard()

    def mark_as_output(self) -> None:
        """Write this package's ownership marker, which allows a rerun to overwrite the folder."""
        (self / _OWNERSHIP_MARKER).write_file("")

    def require_replaceable(self) -> None:
        """Raise ``StoredDataError`` if overwriting this path would delete data that this package did not write."""
        if self.is_file():
            unowned = (
                []
                if self._beside(f".{self.name}{_OWNERSHIP_MARKER}").exists()
                else ["other content"]
            )
        else:
            owned_prefixes = (
                ("part-", "_", ".")
                if (self / _OWNERSHIP_MARKER).exists()
                else ("_temporary",)
            )
            unowned = [
                name for name in self.names() if not name.startswith(owned_prefixes)
            ]
        if unowned:
            raise StoredDataError(
                f"{self.path} is not an earlier output: it holds {unowned[-1]}"
            )

    def overlaps(self, other: Folder) -> bool:
        """Return whether the two paths are equal or one contains the other."""
        shorter, longer = sorted((self._address, other._address), key=len)
        return longer.startswith(shorter)

    def _beside(self, name: str) -> Folder:
        return (
            Folder(
                self.spark,
                str(self._file_system.makeQualified(self._location).getParent()),
            )
            / name
        )

    @property
    def _address(self) -> str:
        uri = self._file_system.makeQualified(self._location).toUri()
        return (
            os.path.realpath(uri.getPath()) if uri.getScheme() == "file" else str(uri)
        ).rstrip("/") + "/"

    @property
    def _location(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

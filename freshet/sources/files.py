"""Small file-system helpers over Hadoop's FileSystem API.

Used for table metadata (schema, run manifests) and for moving staged files
into place.  They work on any Hadoop-compatible store (HDFS, object stores,
local disk), unlike Python's ``os`` module.  Only folders that this process
made, and registered with ``claim``, can be removed.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import SparkSession

MOVES_AT_ONCE = 16
#: Folders this process made for its own use.
_CLAIMED: set[str] = set()


@dataclass(frozen=True)
class FileInfo:
    path: str
    size: int
    is_dir: bool

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rsplit("/", 1)[-1]


class Files:
    """File operations on the store that holds ``anchor``."""

    def __init__(self, spark: SparkSession, anchor: str):
        self._context = spark.sparkContext
        self._jvm = self._context._jvm
        self._fs = self._path(anchor).getFileSystem(self._context._jsc.hadoopConfiguration())

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._path(p)))

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self._path(p))

    def write_text(self, p: str, text: str) -> None:
        """Write a small file in one step: readers find its old text or its new one, never a part."""
        part = f"{p}.{uuid.uuid4().hex}.part"
        self._create(part, text)
        files = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._fs.makeQualified(self._path(p)).toUri(), self._context._jsc.hadoopConfiguration())
        rename = self._jvm.org.apache.hadoop.fs.Options.Rename
        options = self._context._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        files.rename(self._fs.makeQualified(self._path(part)), self._fs.makeQualified(self._path(p)), options)

    def _create(self, p: str, text: str) -> None:
        out = self._fs.create(self._path(p), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self._path(p))
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def list(self, p: str) -> list[FileInfo]:
        if not self.exists(p):
            return []
        return [
            FileInfo(str(s.getPath().toString()), int(s.getLen()), bool(s.isDirectory()))
            for s in self._fs.listStatus(self._path(p))
        ]

    def list_files(self, p: str) -> list[FileInfo]:
        """All files below ``p``, recursively."""
        if not self.exists(p):
            return []
        found = []
        it = self._fs.listFiles(self._path(p), True)
        while it.hasNext():
            s = it.next()
            found.append(FileInfo(str(s.getPath().toString()), int(s.getLen()), False))
        return found

    def move_all(self, moves: list[tuple[str, str]]) -> None:
        """Move files to their places, several at a time; those already in place are skipped.

        Stores may report a failed move by its return value alone, so each one
        is checked.  The folders must exist.
        """
        def move(pair: tuple[str, str]) -> None:
            src, dst = pair
            if not self.exists(dst) and not self._fs.rename(self._path(src), self._path(dst)):
                raise OSError(f"could not move {src} to {dst}")

        with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
            list(pool.map(move, moves))

    def claim(self, p: str) -> None:
        """Register a folder that this process is about to make; one that exists stays whoever made it."""
        if not self.exists(p):
            _CLAIMED.add(p)

    def remove_own(self, p: str) -> bool:
        """Remove a folder if this process made it; others are left alone."""
        if p not in _CLAIMED:
            return False
        self._fs.delete(self._path(p), True)
        _CLAIMED.discard(p)
        return True


def relative(path: str, root: str) -> str:
    """``path`` relative to ``root``, both as the store spells them."""
    def bare(p: str) -> str:
        return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", p)
    p, r = bare(path).lstrip("/"), bare(root).strip("/")
    return p[len(r):].lstrip("/") if p.startswith(r) else p


def data_files(files: list[FileInfo], root: str) -> list[FileInfo]:
    """Parquet data files below ``root``, leaving out hidden folders and markers."""
    keep = []
    for f in files:
        parts = relative(f.path, root).split("/")
        if f.name.endswith(".parquet") and not any(x.startswith(("_", ".")) for x in parts):
            keep.append(f)
    return keep

"""Versioned Parquet tables: staging snapshots and merge targets.

A table is a folder of version folders ``v<number>[-t<tag>]-<token>``. A version is
written into a folder of its own and counts only once ``_SUCCESS`` has been
written into it, after Spark's job has committed and any check of its rows has passed. So readers see the previous version whole until
the new one is complete, and a half-written folder (a crashed or failed job)
is never read. Nothing is overwritten in place and earlier versions stay
readable. The newest complete version is the table's current state.

One writer per table is assumed; the token keeps a retried write of the same
version number from colliding with a partial folder left by an earlier try.
A reader that needs a version for longer holds it open with ``reading``. ``prune``
then removes old versions that nobody reads, but only those that this process wrote;
a retention job of your own can remove what earlier processes left.

Folders are listed through the Hadoop FileSystem API, so the same code works
on HDFS, object stores and local disks.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablesync.session import small_tasks

_TAG = r"[A-Za-z0-9_.-]+"
# Rows of one busy key compress so well that a file could hold tens of millions of them.
# A task that reads whole files to sort them needs memory for the rows, not for the file.
ROWS_PER_FILE = 100_000
_VERSION_DIR = re.compile(rf"^v(\d{{12}})(?:-t({_TAG}))?-([0-9a-f]{{12}})$")


CODEC = "spark.sql.parquet.compression.codec"

# Every version folder that this process began to write, complete or not.
_written_here: set[str] = set()


def valid_tag(tag: str) -> str:
    """``tag`` itself, or a ``ValueError`` if a version's folder name can't carry it."""
    if not re.fullmatch(_TAG, tag):
        raise ValueError(f"not a run id (letters, digits, '_', '.' and '-' only): {tag!r}")
    return tag


@dataclass(frozen=True)
class Version:
    number: int
    path: str
    complete: bool
    tag: str | None = None


class VersionedTable:
    """A table whose every write is a new, atomically visible version."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    # -- listing -----------------------------------------------------------------------------
    def _path(self, p: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self):
        return self._path(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def versions(self) -> list[Version]:
        """All version folders, complete or not, in version order.

        Two listing calls whatever the number of versions: the folders, and
        one glob for their commit markers.
        """
        fs = self._fs()
        root = self._path(self.root)
        if not fs.exists(root):
            return []
        markers = fs.globStatus(self._path(f"{self.root}/v*/_SUCCESS")) or []
        done = {m.getPath().getParent().getName() for m in markers}
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            m = _VERSION_DIR.match(name)
            if m and status.isDirectory():
                found.append(Version(int(m.group(1)), f"{self.root}/{name}", name in done, m.group(2)))
        return sorted(found, key=lambda v: (v.number, not v.complete, v.path))

    def complete_versions(self) -> list[Version]:
        """Complete versions, one per number (the first complete folder wins)."""
        seen: dict[int, Version] = {}
        for v in self.versions():
            if v.complete and v.number not in seen:
                seen[v.number] = v
        return [seen[n] for n in sorted(seen)]

    def latest(self, before: int | None = None) -> Version | None:
        """The newest complete version, optionally the newest below ``before``."""
        done = [v for v in self.complete_versions() if before is None or v.number < before]
        return done[-1] if done else None

    def has_version(self, number: int) -> bool:
        return any(v.number == number for v in self.complete_versions())

    def tagged(self, tag: str) -> Version | None:
        """The complete version published with ``tag``, if any."""
        done = [v for v in self.complete_versions() if v.tag == tag]
        return done[-1] if done else None

    # -- reading and writing -----------------------------------------------------------------
    def read(self, version: Version | int | None = None) -> DataFrame | None:
        """A version as a DataFrame (default: the newest complete one); None if there is none."""
        if version is None:
            version = self.latest()
        elif isinstance(version, int):
            matches = [v for v in self.complete_versions() if v.number == version]
            version = matches[0] if matches else None
        if version is None:
            return None
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(version.path)

    def read_or(self, default: DataFrame) -> DataFrame:
        """The current version, or ``default`` while nothing has been published."""
        current = self.read()
        return default if current is None else current

    def read_all(self) -> DataFrame:
        """The rows of every complete version, for tables whose versions are additions (needs a schema)."""
        paths = [v.path for v in self.complete_versions()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def next_number(self) -> int:
        existing = self.versions()
        return (max(v.number for v in existing) + 1) if existing else 1

    def publish(self, df: DataFrame, number: int | None = None, tag: str | None = None) -> Version:
        """Write ``df`` as a new version and return it once it is complete.

        The folder is new, so a table being read is never overwritten. If the
        job fails, the folder stays incomplete and readers keep the old version.
        ``tag`` (letters, digits, ``_``, ``.`` and ``-``) records which run wrote it.
        """
        return self.complete(self.write(df, number, tag))

    def write(self, df: DataFrame, number: int | None = None, tag: str | None = None) -> Version:
        """Write ``df`` as a version that nobody sees until ``complete`` is called; ``discard`` removes it instead."""
        n = self.next_number() if number is None else number
        label = f"-t{valid_tag(tag)}" if tag else ""
        path = f"{self.root}/v{n:012d}{label}-{uuid.uuid4().hex[:12]}"
        out = df if self.schema is None else df.select(*self.schema.names)
        _written_here.add(path)
        # Every run writes its targets whole, so they are packed tightly unless the session names a codec.
        codec = self.spark.conf.get(CODEC, None) or "zstd"
        with small_tasks(out.sparkSession):
            (out.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
             .option("maxRecordsPerFile", ROWS_PER_FILE).option("compression", codec).parquet(path))
        return Version(n, path, False, tag)

    def complete(self, version: Version) -> Version:
        """Let readers see a written version."""
        self._fs().create(self._path(f"{version.path}/_SUCCESS"), False).close()
        return replace(version, complete=True)

    def discard(self, version: Version) -> None:
        """Remove a version's folder, if this process wrote it."""
        if version.path in _written_here:
            self._fs().delete(self._path(version.path), True)
            _written_here.discard(version.path)

    # -- retention ---------------------------------------------------------------------------
    def _readers(self) -> str:
        return f"{self.root}/_readers"

    @contextmanager
    def reading(self, version: Version | int | None = None) -> Iterator[DataFrame]:
        """A version as a DataFrame (default: the newest) that no ``prune`` removes before the block ends."""
        while True:
            chosen = self.latest() if version is None else next(
                (v for v in self.complete_versions() if version in (v, v.number)), None)
            if chosen is None:
                raise LookupError(f"{self.root} has no such complete version: {version}")
            marker = self._path(f"{self._readers()}/{chosen.path.rsplit('/', 1)[1]}.{uuid.uuid4().hex[:12]}")
            self._fs().create(marker, False).close()
            # Another process may have pruned it just before the marker was there.
            if self._fs().exists(self._path(f"{chosen.path}/_SUCCESS")):
                break
            self._fs().delete(marker, False)
        try:
            yield self.read(chosen)
        finally:
            self._fs().delete(marker, False)

    def _being_read(self) -> set[str]:
        markers = self._fs().globStatus(self._path(f"{self._readers()}/v*")) or []
        return {m.getPath().getName().rsplit(".", 1)[0] for m in markers}

    def prune(self, keep: int = 3) -> list[Version]:
        """Remove versions older than the newest ``keep`` complete ones that nobody reads; returns them.

        Half-written versions of that age go too. Versions that another process wrote stay.
        """
        done = self.complete_versions()
        if keep < 1 or len(done) < keep:
            return []
        in_use = self._being_read()
        old = [v for v in self.versions() if v.number < done[-keep].number and v.path in _written_here
               and v.path.rsplit("/", 1)[1] not in in_use]
        for version in old:
            self.discard(version)
        return old

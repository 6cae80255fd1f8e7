"""Commit-based storage for job outputs on a shared file system.

Files are never deleted or overwritten. Every write goes to a new ``commit=N`` directory and becomes
visible only once its marker file exists, so readers never see a partial write and an interrupted
job can safely be rerun. Each output supports one writer at a time.

Appended commits are merged by tiered compaction, so the number of directories a reader opens and
the number of times a row is rewritten grow only logarithmically with the number of appends.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number
from pyspark.sql.types import StructType

from cohortlens.operators.frames import create_small_dataframe
from cohortlens.session import run_concurrently, ensure_checkpoint_dir

# Py4J encodes bytes as text, at many times their size, so files are transferred in chunks.
CHUNK_BYTES = 1 << 20

_COMMIT_MARKER_PATTERN = re.compile(r"_(\d+)\.(replace|append|merge)\.(.*)")
_COMMIT_DIR_PATTERN = re.compile(r"commit=(\d+)")
_KEYS_MARKER_PREFIX = "_keys."


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toUri().toString()

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        jvm = self.spark._jvm
        statuses = self._files.listStatus(self._path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Join the paths in the JVM to avoid one Py4J round trip per entry.
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\n") if path]

    def read_bytes(self) -> bytes:
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist.")
        stream = self._files.open(self._path)
        try:
            return b"".join(iter(partial(stream.readNBytes, CHUNK_BYTES), b""))
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            for offset in range(0, len(content), CHUNK_BYTES):
                stream.write(content[offset : offset + CHUNK_BYTES])
        finally:
            stream.close()


class Commit(NamedTuple):
    """A completed write. ``tag`` is an identifier supplied by the writer, such as a batch id.

    The tag of a merge commit is the number of the first commit that it supersedes.
    """

    number: int
    kind: str
    tag: str


class CommitLog:
    """The commit history of one output, oldest first."""

    def __init__(self, location: Location):
        self.location = location
        names = location.names()
        marker_matches = filter(None, map(_COMMIT_MARKER_PATTERN.fullmatch, names))
        dir_matches = filter(None, map(_COMMIT_DIR_PATTERN.fullmatch, names))
        self.commits = sorted(
            Commit(int(match[1]), match[2], match[3]) for match in marker_matches
        )
        self._last_started = max((int(match[1]) for match in dir_matches), default=0)

    def folder(self, number: int) -> Location:
        return self.location / f"commit={number}"

    def current(self) -> list[Location]:
        """Return the active commit directories: the last replace and all data appended since."""
        if not self.commits:
            raise FileNotFoundError(f"Nothing has been saved at {self.location.path}.")
        return [self.folder(number) for number in self._tiers()]

    def newest_peers(self) -> list[int]:
        """Return the numbers of the active commits in the same compaction tier as the latest one."""
        tiers = self._tiers()
        return [number for number, tier in tiers.items() if tier == tiers[max(tiers)]]

    def _tiers(self) -> dict[int, float]:
        """Map each active commit to its compaction tier, the number of times its rows were merged.

        A replace commit has an infinite tier, so it is never compacted.
        """
        tiers: dict[int, float] = {}
        for number, kind, tag in self.commits:
            if kind == "replace":
                tiers = {number: math.inf}
            elif kind == "append":
                tiers[number] = 0
            else:
                merged_tiers = [
                    tiers.pop(active_number)
                    for active_number in list(tiers)
                    if active_number >= int(tag)
                ]
                tiers[number] = max(merged_tiers) + 1
        return tiers

    @contextmanager
    def commit(self, kind: str = "replace", tag: str = "done") -> Iterator[Location]:
        """Yield a new commit directory, and write its marker file if the block succeeds."""
        self._last_started += 1
        commit = Commit(self._last_started, kind, tag)
        yield self.folder(commit.number)
        (self.location / f"_{commit.number}.{kind}.{tag}").write_bytes(b"")
        self.commits.append(commit)


class Table:
    """A Parquet table with atomic replace and append commits."""

    COMPACT_AFTER = 16

    def __init__(self, location: Location, schema: StructType | str | None = None):
        self.spark = location.spark
        self.history = CommitLog(location)
        self._schema = schema

    def exists(self) -> bool:
        return bool(self.history.commits)

    def has_commit(self, tag: str) -> bool:
        return any(commit.tag == tag for commit in self.history.commits)

    def read(self) -> DataFrame:
        """Read the current snapshot. A table with a declared schema is empty until first written."""
        if not self.exists() and self._schema is not None:
            return create_small_dataframe(self.spark, [], self._schema)
        return self._scan(self.history.current()).drop("commit")

    def replace(self, df: DataFrame, tag: str = "done") -> None:
        self._write(df, "replace", tag)

    def append(self, df: DataFrame, tag: str = "done") -> None:
        self._write(df, "append", tag)
        while len(tier_commits := self.history.newest_peers()) > self.COMPACT_AFTER:
            merged_df = self._scan(
                [self.history.folder(number) for number in tier_commits]
            )
            self._write(merged_df.drop("commit"), "merge", str(tier_commits[0]))

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose keys are not in the table, so that reruns are idempotent."""
        self.append(self.missing(df, keys))

    def missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table."""
        if not self.exists():
            return df
        existing_keys_df = self.read().select(*keys).distinct()
        return df.join(existing_keys_df, list(keys), "left_anti").select(df.columns)

    def _scan(self, commit_dirs: Sequence[Location]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.history.location.path)
        if self._schema is not None:
            reader = reader.schema(self._schema)
        return reader.parquet(*(commit_dir.path for commit_dir in commit_dirs))

    def _write(self, df: DataFrame, kind: str, tag: str) -> None:
        with self.history.commit(kind, tag) as commit_dir:
            df.write.parquet(commit_dir.path)
        self._schema = df.schema


class KeyedTable(Table):
    """A merge-on-read table with one row per key. An upsert writes only the changed rows."""

    def __init__(
        self,
        location: Location,
        keys: Sequence[str],
        schema: StructType | str | None = None,
    ):
        super().__init__(location, schema)
        self.keys = list(keys)

    def upsert(self, df: DataFrame, tag: str = "done") -> None:
        """Insert the rows of ``df``, superseding those with the same keys. Its keys must be unique."""
        marker = self.history.location / (_KEYS_MARKER_PREFIX + ".".join(self.keys))
        if not marker.exists():
            marker.write_bytes(b"")
        self.append(df, tag)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the latest row for each key in ``keys_df``, filtering before deduplicating."""
        versions_df = super()._scan(self.history.current())
        return self._newest(versions_df.join(keys_df, self.keys, "left_semi")).drop(
            "commit"
        )

    def _scan(self, commit_dirs: Sequence[Location]) -> DataFrame:
        versions_df = super()._scan(commit_dirs)
        return versions_df if len(commit_dirs) == 1 else self._newest(versions_df)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("commit"))
        )
        return (
            versions_df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
        )


class Workspace:
    """The directory that holds one job's named outputs."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.location = Location(
            spark, path or f"{ensure_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"
        )

    def __truediv__(self, name: str) -> Location:
        return self.location / name

    def within(self, name: str) -> Workspace:
        """Return a nested workspace in the subdirectory ``name``."""
        return Workspace(self.spark, (self / name).path)

    def table(self, name: str, schema: StructType | str | None = None) -> Table:
        return Table(self / name, schema)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table with ``df`` and return it as read back from storage."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def save_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Replace several independent tables concurrently."""
        save_actions = (partial(self.save, name, df) for name, df in tables.items())
        return run_concurrently(self.spark, *save_actions)

    def load(self, name: str) -> DataFrame:
        """Read a table's current snapshot; for an upserted table, the latest row per key."""
        for entry in (self / name).names():
            if entry.startswith(_KEYS_MARKER_PREFIX):
                return KeyedTable(
                    self / name, entry.removeprefix(_KEYS_MARKER_PREFIX).split(".")
                ).read()
        return self.table(name).read()

    def has(self, name: str) -> bool:
        return bool(CommitLog(self / name).commits)

    def save_json(self, name: str, content: Any) -> None:
        with CommitLog(self / name).commit() as commit_dir:
            (commit_dir / "content.json").write_bytes(
                json.dumps(content, indent=1).encode()
            )

    def load_json(self, name: str) -> Any:
        return json.loads(
            (CommitLog(self / name).current()[-1] / "content.json").read_bytes()
        )

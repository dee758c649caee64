"""Typed Parquet tables with atomic writes.

Spark's overwrite modes delete before they commit, so a failure in between loses data. Here every write goes to a new
subfolder, and a small versioned manifest then lists the table's *parts*: whole folders, or the individual files still
live in a partly replaced folder. A table supports one writer at a time.
"""

import json
import math
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tercet.sources.files import Folder, FileStats

MANIFEST_DIR = "_manifests"
FILE_COLUMN = "_file"
TARGET_FILE_BYTES = 128 * 2**20
COMMITS_PER_COMPACTION = 16
# How long a running job retains the files it superseded, since readers and streams may still need them.
GRACE_S = 86_400


class Table:
    """A stored table with a declared schema. Missing columns are filled with nulls on write.

    Writes take an optional idempotency ``token``, and an append whose token was already applied is skipped. For
    ``<writer>/<number>`` tokens only the latest per writer is stored, which makes replaying a micro-batch safe.
    Small files are compacted every few commits, so the part count scales with data volume rather than commit count.

    Args:
        partition_by: A non-null date or integer column to partition by, with one folder per value.
        sort_by: Columns to sort each file by, so that filters on them skip row groups and pages.
        fold: Maps each non-key column to the SQL aggregate that merges rows with the same key. It must give
            the same result in one pass as when applied incrementally. An update is then just an append, and
            rows not yet compacted are merged on read.
        gather: Whether to rebalance by the partition column before writing, which avoids a small file per task
            and partition. The shuffle is unnecessary if each task already writes to only a few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        fold: Mapping[str, str] | None = None,
        gather: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self._sort_by = list(sort_by)
        self._fold = dict(fold or {})
        self._gather = gather
        self._folder = Folder(spark, path)
        self._version = _find_latest_version(self._folder)
        self._own_writes: set[str] = set()
        self._superseded_at: dict[str, float] = {}

    def exists(self) -> bool:
        """Return whether the table has been created and not since dropped."""
        return self._stored_manifest() is not None

    def is_blank(self) -> bool:
        """Return whether the table has no data files, without running a Spark job."""
        return not self._manifest()["parts"]

    def size(self) -> FileStats:
        """Return the table's file count and total size, without running a Spark job."""
        return FileStats(
            *map(sum, zip((0, 0), *self._manifest()["parts"].values(), strict=True))
        )

    def paths(self) -> list[str]:
        """Return the paths of the table's live folders and files."""
        return [f"{self.path}/{part}" for part in self._parts()]

    def last_number(self, writer: str) -> str | None:
        """Return the number from the writer's latest ``<writer>/<number>`` token, if any."""
        return self._manifest()["tokens"].get(writer)

    def has_applied(self, token: str) -> bool:
        """Return whether an append with this token would be skipped as already applied."""
        writer, _, number = token.partition("/")
        return self.last_number(writer) == number

    def create(self, initial_df: DataFrame | None = None) -> "Table":
        """Create the table if it doesn't exist, optionally seeding it with ``initial_df``."""
        if not self.exists():
            self.recreate(initial_df)
        return self

    def recreate(
        self, df: DataFrame | None = None, token: str | None = None
    ) -> DataFrame:
        """Drop any existing table at this path and create this one in a single commit. Return the stored rows."""
        manifest = {
            "parts": (self._stored_manifest() or {}).get("parts", {}),
            "tokens": {},
        }
        new_parts = {} if df is None else self._write_files(df)
        self._commit(
            manifest,
            new_parts,
            manifest["parts"],
            None if manifest["parts"] else new_parts,
            token,
        )
        return self._scan(new_parts)

    def drop(self) -> None:
        """Drop the table and its schema if it exists, without deleting its data files."""
        if manifest := self._stored_manifest():
            self._publish(None)
            self._note_superseded(manifest["parts"], live=())

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally limited to ``partitions``. Later writes don't affect it."""
        parts = self._parts(partitions)
        return (
            self._folded(self._scan(parts))
            if len(set(map(_parse_write_dir, parts))) > 1
            else self._scan(parts)
        )

    def read_with_files(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the stored rows without merging them, adding each row's file path as ``FILE_COLUMN``."""
        return self._scan(self._parts(partitions), with_files=True)

    def read_added(self, versions: Collection[int]) -> DataFrame:
        """Read the rows inserted or updated by the given commits, for streaming consumers.

        Raises:
            ValueError: If one of the commits dropped or replaced the table.
        """
        if len(versions) == max(versions, default=0) and (
            manifest := _read_manifest(self._folder, len(versions))
        ):
            return self._scan(manifest["parts"])
        added_per_commit = [
            (_read_manifest(self._folder, version) or {}).get("added")
            for version in versions
        ]
        if None in added_per_commit:
            raise ValueError(
                f"{self.path} was dropped or replaced, so a stream can't go on following it"
            )
        return self._scan([part for added in added_per_commit for part in added])

    def append(
        self, df: DataFrame, token: str | None = None, tasks: int | None = None
    ) -> DataFrame:
        """Append rows and return them as stored. For a sorted table, ``tasks`` sets the number of range partitions."""
        if token is not None and self.has_applied(token):
            return self._scan([])
        manifest = self._manifest()
        new_parts = self._write_files(df, tasks) if tasks else self._write_files(df)
        self._commit(manifest, new_parts, (), new_parts, token)
        self._tidy()
        return self._scan(new_parts)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table itself. Return the stored rows."""
        manifest = self._manifest()
        new_parts = self._write_files(df)
        self._commit(
            manifest,
            new_parts,
            manifest["parts"],
            None if manifest["parts"] else new_parts,
        )
        return self._scan(new_parts)

    def revise(
        self,
        df: DataFrame,
        stale_df: DataFrame,
        filter_fn: Callable[[DataFrame], DataFrame],
        token: str | None = None,
        tasks: int | None = None,
    ) -> None:
        """Append ``df`` and rewrite stale files in a single commit.

        Each file listed in the ``FILE_COLUMN`` of ``stale_df`` retains only the rows that ``filter_fn`` returns.
        """
        manifest = self._manifest()
        files = [
            "".join(uri.rpartition("write=")[1:])
            for (uri,) in stale_df.select(FILE_COLUMN).distinct().collect()
        ]
        rewritten_parts = (
            self._write_files(filter_fn(self._scan(files))) if files else {}
        )
        new_parts = self._write_files(df, tasks)
        self._commit(manifest, rewritten_parts | new_parts, files, new_parts, token)
        self._tidy()

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact each partition's files under half of ``file_bytes``, skipping folders averaging at least that size.

        A table with ``fold`` is fully rewritten once it has doubled, so an update's amortised cost scales with its size.
        """
        manifest = self._manifest()
        part_sizes = [size for _, size in manifest["parts"].values()]
        threshold = (
            math.inf
            if self._fold and sum(part_sizes) >= 2 * max(part_sizes, default=0)
            else file_bytes / 2
        )
        candidates_by_partition = defaultdict(dict)
        input_files = {}
        for part, (file_count, size) in manifest["parts"].items():
            if size < file_count * threshold:
                candidates_by_partition[_parse_partition(part)][part] = file_count
        for file_counts in candidates_by_partition.values():
            listings = (
                map(self._folder.files, file_counts)
                if sum(file_counts.values()) > 1
                else ()
            )
            small_files = {
                name: size
                for listing in listings
                for name, size in listing.items()
                if size < threshold
            }
            input_files |= small_files if len(small_files) > 1 else {}
        if input_files:
            new_parts = self._write_files(
                self._scan(input_files), max(sum(input_files.values()) // file_bytes, 1)
            )
            self._commit(manifest, new_parts, input_files, added=())

    def remove_superseded(self, grace_s: float = 0) -> None:
        """Delete files that this instance wrote and then superseded at least ``grace_s`` seconds ago."""
        for part, superseded_at in list(self._superseded_at.items()):
            if time.monotonic() - superseded_at >= grace_s:
                self._folder.remove(part)
                del self._superseded_at[part]

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted write folders from any run. Only delete them while no job uses the table."""
        live_dirs = set(map(_parse_write_dir, self._parts()))
        write_dirs = (
            name for name in self._folder.children() if name.startswith("write=")
        )
        return [f"{self.path}/{name}" for name in write_dirs if name not in live_dirs]

    def _tidy(self) -> None:
        if self._version % COMMITS_PER_COMPACTION == 0:
            self.remove_superseded(GRACE_S)
            self.compact()

    def _write_files(
        self, df: DataFrame, tasks: int | None = None
    ) -> dict[str, FileStats]:
        name = f"write=v{self._version + 1}-{uuid.uuid4().hex[:12]}"
        partition_by = [self.partition_by] if self.partition_by else []
        df = df.withColumns(
            {
                column: F.lit(None)
                for column in self.schema.names
                if column not in df.columns
            }
        )
        df = self._folded(
            df.select(
                *(F.col(field.name).cast(field.dataType) for field in self.schema)
            )
        )
        if tasks and tasks > 1 and self._sort_by:
            df = df.repartitionByRange(tasks, *partition_by, *self._sort_by)
        elif tasks:
            df = (
                df.hint("rebalance", *partition_by)
                if partition_by
                else df.coalesce(tasks)
            )
        elif partition_by and self._gather:
            # Unlike repartition, a rebalance splits a skewed partition across multiple tasks.
            df = df.hint("rebalance", *partition_by, *self._sort_by[:1])
        if self._sort_by:
            df = df.sortWithinPartitions(*partition_by, *self._sort_by)
        writer = df.write.partitionBy(*partition_by).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(f"{self.path}/{name}")
        self._own_writes.add(name)
        parts = (
            [f"{name}/{child}" for child in self._folder.children(name) if "=" in child]
            if partition_by
            else [name]
        )
        return {part: self._folder.size(part) for part in parts}

    def _folded(self, df: DataFrame) -> DataFrame:
        if not self._fold:
            return df
        grouped = df.groupBy(
            *(name for name in self.schema.names if name not in self._fold)
        )
        return grouped.agg(
            *(F.expr(sql).alias(name) for name, sql in self._fold.items())
        ).select(self.schema.names)

    def _scan(self, parts: Collection[str], with_files: bool = False) -> DataFrame:
        if parts:
            reader = self.spark.read.schema(self.schema).option("basePath", self.path)
            df = reader.parquet(*(f"{self.path}/{part}" for part in parts))
            file_path = F.col("_metadata.file_path")
        else:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            df = self.spark.range(1).select(*null_columns).limit(0)
            file_path = F.lit("")
        return df.select(
            *self.schema.names, *([file_path.alias(FILE_COLUMN)] if with_files else [])
        )

    def _parts(self, partitions: Iterable | None = None) -> list[str]:
        dir_names = (
            None
            if partitions is None
            else {f"{self.partition_by}={value}" for value in partitions}
        )
        return [
            part
            for part in self._manifest()["parts"]
            if dir_names is None or _parse_partition(part) in dir_names
        ]

    def _commit(
        self,
        manifest: dict,
        new_parts: dict,
        removed: Collection[str],
        added: Iterable[str] | None,
        token: str | None = None,
    ) -> None:
        """Replace the ``removed`` parts or files with ``new_parts``. Streaming consumers read the ``added`` parts."""
        parts = manifest["parts"] | new_parts
        for folder in {
            name.rpartition("/")[0] for name in removed if name not in parts
        }:
            if parts.pop(folder, None) is None:
                raise FileExistsError(
                    f"another writer replaced {self.path}/{folder} first"
                )
            parts |= {
                name: FileStats(1, size)
                for name, size in self._folder.files(folder).items()
            }
        for name in removed:
            del parts[name]
        tokens = manifest["tokens"] | (
            dict([token.partition("/")[::2]]) if token else {}
        )
        added = None if added is None else list(added)
        self._publish(
            {"layout": self._layout(), "tokens": tokens, "parts": parts, "added": added}
        )
        self._note_superseded(removed, parts)

    def _note_superseded(self, removed: Iterable[str], live: Iterable[str]) -> None:
        live_dirs = set(map(_parse_write_dir, live))
        for part in removed:
            if (write_dir := _parse_write_dir(part)) in self._own_writes:
                self._superseded_at[part if write_dir in live_dirs else write_dir] = (
                    time.monotonic()
                )

    def _layout(self) -> dict:
        schema = self.schema.simpleString()
        return {
            "schema": schema,
            "partition_by": self.partition_by,
            "sort_by": self._sort_by,
            "fold": self._fold,
        }

    def _stored_manifest(self) -> dict | None:
        while self._folder.exists(_manifest_name(self._version + 1)):
            self._version += 1
        return _read_manifest(self._folder, self._version)

    def _manifest(self) -> dict:
        manifest = self._stored_manifest()
        if manifest and manifest["layout"] != self._layout():
            raise ValueError(
                f"{self.path} holds {manifest['layout']}, not {self._layout()}"
            )
        return manifest or {"tokens": {}, "parts": {}}

    def _publish(self, manifest: dict | None) -> None:
        self._folder.publish_text(
            _manifest_name(self._version + 1), json.dumps(manifest)
        )
        self._version += 1


def open_table(spark: SparkSession, path: str) -> Table:
    """Open an existing table using the schema and layout in its latest manifest."""
    folder = Folder(spark, path)
    manifest = _read_manifest(folder, _find_latest_version(folder))
    if manifest is None:
        raise FileNotFoundError(f"no table at {path}")
    return Table(spark, path, **manifest["layout"])


def publish(df: DataFrame, path: str) -> DataFrame:
    """Create or replace the table at ``path`` with ``df`` and return the stored rows."""
    return Table(df.sparkSession, path, df.schema).recreate(df)


def _parse_write_dir(part: str) -> str:
    return part.partition("/")[0]


def _parse_partition(part: str) -> str | None:
    return next((name for name in part.split("/")[1:] if "=" in name), None)


def _manifest_name(version: int) -> str:
    return f"{MANIFEST_DIR}/{version:012d}.json"


def _find_latest_version(folder: Folder) -> int:
    """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
    version, step = 0, 1
    while step:
        exists = folder.exists(_manifest_name(version + step))
        version, step = (version + step, 2 * step) if exists else (version, step // 2)
    return version


def _read_manifest(folder: Folder, version: int) -> dict | None:
    return json.loads(folder.read_text(_manifest_name(version))) if version else None

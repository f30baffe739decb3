"""A merge-on-read Parquet table that is updated by appending versioned change sets.

Late events affect almost every day of a large table, so overwriting the affected partitions would
rewrite nearly all of it. Instead, each delivery or micro-batch writes only its changed rows to its
own directory, and readers filter out superseded rows. Replaced and deleted keys are stored
separately and counted, so a few edits never force a reader to shuffle the table.

A directory is visible only once it has a commit marker. Commits are therefore atomic and
idempotent: a partial write leaves the table unchanged, and recommitting a version is a no-op.
"""

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from shoptrail.functions.events import equi_join_condition
from shoptrail.operators.joins import fits_broadcast, join_lookup
from shoptrail.sources import filesystem
from shoptrail.sources.event_files import write_table
from shoptrail.sources.filesystem import ManagedDirectory
from shoptrail.sources.scratch import Stored

# The change type column and its values. An edit (replace or delete) supersedes rows with the
# same key in earlier versions.
CHANGE_COLUMN = "_change"
INSERT, REPLACE, DELETE = 0, 1, 2

VERSION_COLUMN = "_version"

# A commit marker stores the name of the version's data subdirectory and its edit count.
_COMMIT_MARKER = "_COMMITTED"

# A table is compacted once a read would have to open more directories than this.
COMPACT_AFTER = 100


class ChangeTable:
    """A versioned, single-writer table at ``path``. Without a ``key`` it is append-only.

    With a ``layout``, every version is partitioned by its first column and sorted by the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        layout: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.layout = list(layout)
        self._stored_schema = StructType.fromDDL(
            f"{schema}, {CHANGE_COLUMN} INT, {VERSION_COLUMN} BIGINT"
        )
        self._own_files: dict[str, ManagedDirectory] = {}
        # Committed directories are immutable, so their markers and file listings can be cached.
        self._marker = functools.lru_cache(2 * COMPACT_AFTER)(self._read_marker)
        self._rows = functools.lru_cache(2 * COMPACT_AFTER)(self._read_rows)

    def versions(self, before: int | None = None) -> list[int]:
        """Return the committed versions, oldest first."""
        return self._committed("changes", before)

    def has(self, version: int) -> bool:
        """Return whether a version has been committed."""
        return filesystem.exists(
            self.spark, f"{self._folder('changes', version)}/{_COMMIT_MARKER}"
        )

    def commit(self, version: int, changes: DataFrame, arranged: bool = False) -> None:
        """Commit ``changes`` as a version, unless it exists. The change type defaults to insert.

        Set ``arranged`` to skip the shuffle if rows are partitioned by the first layout column.
        """
        if self.has(version):
            return
        prior_versions = self.versions()
        if version < max(prior_versions, default=0):
            raise ValueError(f"{self.path} has moved past version {version}")
        if CHANGE_COLUMN not in changes.columns:
            changes = changes.withColumn(CHANGE_COLUMN, lit(INSERT))
        self._write("changes", version, changes, arranged)
        if (
            len(prior_versions) >= COMPACT_AFTER
            and len(self._live_folders()) > COMPACT_AFTER
        ):
            self.compact()

    def read(
        self,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table's current state, or its state ``before`` a given version.

        ``narrow`` is a filter applied early, before superseded rows are removed.
        """
        directories = self._live_folders(before)
        dfs = list(map(self._rows, directories))
        dfs = dfs or [self.spark.createDataFrame([], self._stored_schema).limit(0)]
        rows = functools.reduce(DataFrame.union, dfs).filter(
            col(CHANGE_COLUMN) != DELETE
        )
        if narrow:
            rows = narrow(rows)
        edits = self._edits(directories)
        if edits:
            rows = self._hide_superseded(rows, edits)
        return rows.drop(CHANGE_COLUMN, VERSION_COLUMN)

    def written(self, version: int) -> DataFrame:
        """Return the rows inserted or replaced by a version."""
        rows = self._rows(self._folder("changes", version))
        return rows.filter(col(CHANGE_COLUMN) != DELETE).drop(
            CHANGE_COLUMN, VERSION_COLUMN
        )

    def compact(self, merge_files: bool = True) -> None:
        """Write a full snapshot, so that reads no longer need the older directories.

        If ``merge_files`` is false, rows keep their input partitioning, which avoids a shuffle.
        """
        latest = self.versions()[-1:]
        if latest != self._committed("snapshot")[-1:]:
            rows = self.read().withColumn(CHANGE_COLUMN, lit(INSERT))
            self._write("snapshot", latest[0], rows, arranged=not merge_files)

    def vacuum(self) -> list[str]:
        """Compact the table and delete the superseded files written by this instance.

        Earlier versions become unreadable, so this must not run concurrently with readers.

        Returns:
            The superseded directories from earlier runs. They are left for their owner to delete.
        """
        edits = self._edits(self._live_folders())
        # The layout is lost only if the read has to shuffle the rows.
        self.compact(merge_files=edits is not None and not fits_broadcast(edits))
        live_dirs = self._live_folders()
        for directory in self._own_files.keys() - live_dirs:
            self._own_files.pop(directory).remove()
        live_names = tuple(
            self._marker(directory)[0].rpartition("/")[2] for directory in live_dirs
        )
        data_dirs = filesystem.glob(
            self.spark, f"{self.path}/*/{ManagedDirectory.PREFIX}*"
        )
        return [data_dir for data_dir in data_dirs if not data_dir.endswith(live_names)]

    def _edits(self, directories: list[str]) -> Stored | None:
        """Return the keys replaced or deleted in all but the first directory, if any."""
        edit_counts = {
            data_dir: n for data_dir, n in map(self._marker, directories[1:]) if n
        }
        if not edit_counts:
            return None
        paths = [f"{data_dir}/edits" for data_dir in edit_counts]
        keys = self.spark.read.schema(self._stored_schema).parquet(*paths)
        return Stored(
            keys.select(*self.key, VERSION_COLUMN), sum(edit_counts.values()), {}
        )

    def _hide_superseded(self, rows: DataFrame, edits: Stored) -> DataFrame:
        if fits_broadcast(edits):
            is_later = col(f"edit.{VERSION_COLUMN}") > col(f"row.{VERSION_COLUMN}")
            join_condition = [*equi_join_condition("row", "edit", self.key), is_later]
            broadcast_edits = broadcast(edits.frame.alias("edit"))
            return rows.alias("row").join(broadcast_edits, join_condition, "left_anti")
        if not fits_broadcast(edits, cells_per_row=1):
            return self._hide_by_shuffle(rows, edits)
        # The key hashes still fit in a broadcast, so only rows with a matching hash are shuffled.
        hashes = broadcast(edits.frame.select(xxhash64(*self.key).alias("_key_hash")))
        hash_matches = xxhash64(*self.key) == col("_key_hash")
        resolved_rows = self._hide_by_shuffle(
            rows.join(hashes, hash_matches, "left_semi"), edits
        )
        return rows.join(hashes, hash_matches, "left_anti").union(resolved_rows)

    def _hide_by_shuffle(self, rows: DataFrame, edits: Stored) -> DataFrame:
        key = struct(*self.key).alias("_key")
        latest = edits.frame.groupBy(key).agg(F.max(VERSION_COLUMN).alias("_edited"))
        joined = join_lookup(
            rows.select("*", key), edits._replace(frame=latest), ["_key"], "left"
        )
        return joined.filter(zeroifnull("_edited") <= col(VERSION_COLUMN)).select(
            rows.columns
        )

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}-{version:010d}"

    def _committed(self, kind: str, before: int | None = None) -> list[int]:
        markers = filesystem.glob(self.spark, f"{self.path}/{kind}-*/{_COMMIT_MARKER}")
        versions = sorted(
            int(marker.split("/")[-2].removeprefix(f"{kind}-")) for marker in markers
        )
        return [version for version in versions if before is None or version < before]

    def _live_folders(self, before: int | None = None) -> list[str]:
        """Return the directories of the latest snapshot, if any, and all later change sets."""
        snapshot_version = max(self._committed("snapshot", before), default=-1)
        new_versions = [
            version for version in self.versions(before) if version > snapshot_version
        ]
        base = (
            [self._folder("snapshot", snapshot_version)]
            if snapshot_version >= 0
            else []
        )
        return base + [self._folder("changes", version) for version in new_versions]

    def _read_marker(self, directory: str) -> tuple[str, int]:
        name, edit_count = filesystem.read_text(
            self.spark, f"{directory}/{_COMMIT_MARKER}"
        ).split()
        return f"{directory}/{name}", int(edit_count)

    def _read_rows(self, directory: str) -> DataFrame:
        return self._scan(self._marker(directory)[0])

    def _scan(self, files: str) -> DataFrame:
        rows = self.spark.read.schema(self._stored_schema).parquet(f"{files}/rows")
        return rows.select(self._stored_schema.names)

    def _write(
        self, kind: str, version: int, rows: DataFrame, arranged: bool = False
    ) -> None:
        directory = self._folder(kind, version)
        observation = Observation()
        data_dir = ManagedDirectory(self.spark, directory, lasting=True)
        if self.layout:
            rows = rows if arranged else rows.hint("rebalance", self.layout[0])
            rows = rows.sortWithinPartitions(self.layout)
        is_edit = col(CHANGE_COLUMN) != INSERT
        rows = rows.withColumn(VERSION_COLUMN, lit(version).cast("bigint"))
        rows = rows.observe(observation, count_if(is_edit).alias("edits"))
        write_table(rows, f"{data_dir.path}/rows", self.layout[:1])
        edit_count = observation.get["edits"]
        if edit_count:
            keys = (
                self._scan(data_dir.path)
                .filter(is_edit)
                .select(*self.key, VERSION_COLUMN)
            )
            write_table(keys, f"{data_dir.path}/edits")
        name = data_dir.path.rpartition("/")[2]
        filesystem.write_text(
            self.spark, f"{directory}/{_COMMIT_MARKER}", f"{name} {edit_count}"
        )
        self._own_files[directory] = data_dir

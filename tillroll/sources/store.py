"""Parquet tables with atomic multi-table commits for incremental jobs.

Plain Parquet has no transactions, so each change writes new ``TABLE/WRITE/shard=S`` folders and
commits by publishing a manifest of the active folders. Uncommitted changes are invisible to
readers. If two runs start from the same version, the second to commit fails. Nothing is deleted;
`unused_folders` lists the folders that can be expired.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, xxhash64
from pyspark.sql.types import StructType

from tillroll.sources.folders import Folder
from tillroll.sources.tables import create_small_table

# Once a shard has this many small writes, they are compacted before the next append.
MAX_WRITES = 32
SMALL_WRITE_BYTES = 32 << 20

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """A stored table definition, with one shard per value of the SQL expression ``shard_by``.

    An update reads only the affected shards. Rows that arrive together should therefore share a
    shard key, and data growth should produce more shards rather than larger ones.

    If ``resolve`` is set, appended rows supersede earlier ones: it deduplicates rows across writes
    on read and during compaction. Each individual write must already be deduplicated.
    """

    name: str
    schema: str
    shard_by: str | None = None
    resolve: Callable[[DataFrame], DataFrame] | None = None

    def shard(self) -> Column:
        return (xxhash64(expr(self.shard_by)) if self.shard_by else lit(0)).alias(
            "shard"
        )


class TableStore:
    """A snapshot of a folder's tables at the last commit, plus this instance's pending changes.

    ``notes`` holds a small amount of string metadata that is committed together with the tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._commits = Folder(spark, f"{folder}/commits")
        self.version = max(map(int, self._commits.names()), default=0)
        manifest = json.loads(self._commits.read(str(self.version)) or "{}")
        self._tables = manifest.get("tables", {})
        self.notes = manifest.get("notes", {})

    def read(self, table: Table, touched_by: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally pruned to the shards that the rows of ``touched_by`` map to."""
        return self._resolved(table, self._filled_shards(table, touched_by))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table, first compacting any shards with too many small writes."""
        small_writes = {
            shard: [
                write_id
                for write_id, size in writes.items()
                if size < SMALL_WRITE_BYTES
            ]
            for shard, writes in self._writes(table).items()
        }
        if to_compact := {
            shard: ids for shard, ids in small_writes.items() if len(ids) >= MAX_WRITES
        }:
            self._write(table, self._take_out(table, to_compact))
        self._write(table, df)

    def rewrite(
        self,
        table: Table,
        touched_by: DataFrame,
        change: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the shards that ``touched_by`` maps to by applying ``change`` to their rows."""
        stored_df = self._take_out(table, self._filled_shards(table, touched_by))
        self._write(table, change(stored_df))

    def commit(self) -> None:
        """Atomically publish all changes made since the last commit."""
        manifest = {"tables": self._tables, "notes": self.notes}
        self._commits.publish(str(self.version + 1), json.dumps(manifest))
        self.version += 1
        logger.info("committed version %d of %s", self.version, self._folder)

    def unused_folders(self, table: Table) -> list[str]:
        """List the table's folders that are used only by older versions or uncommitted runs."""
        root = f"{self._folder}/{table.name}"
        return [
            f"{root}/{write_id}/{shard}"
            for write_id in Folder(self._spark, root).names()
            for shard in Folder(self._spark, f"{root}/{write_id}").names("shard=*")
            if write_id not in self._writes(table).get(shard, {})
        ]

    def _write(self, table: Table, df: DataFrame) -> None:
        write_id = f"{self.version + 1}-{uuid.uuid4().hex[:8]}"
        path = f"{self._folder}/{table.name}/{write_id}"
        sharded_df = df.select(*StructType.fromDDL(table.schema).names, table.shard())
        if table.shard_by:
            # Rebalancing coalesces small shards into one task and splits large ones across tasks.
            sharded_df = sharded_df.hint("rebalance", "shard")
        sharded_df.write.partitionBy("shard").parquet(path)
        write_folder = Folder(self._spark, path)
        for shard in write_folder.names("shard=*"):
            self._writes(table).setdefault(shard, {})[write_id] = write_folder.size(
                shard
            )

    def _take_out(
        self, table: Table, shard_writes: Mapping[str, list[str]]
    ) -> DataFrame:
        """Remove the given writes of each shard from the manifest and return their rows."""
        for shard, write_ids in shard_writes.items():
            for write_id in write_ids:
                del self._writes(table)[shard][write_id]
        return self._resolved(table, shard_writes)

    def _writes(self, table: Table) -> dict[str, dict[str, int]]:
        """Return the table's manifest entry as ``{shard: {write_id: size_in_bytes}}``."""
        return self._tables.setdefault(table.name, {})

    def _filled_shards(
        self, table: Table, touched_by: DataFrame | None
    ) -> dict[str, list[str]]:
        shards = set(self._writes(table))
        if touched_by is not None and shards:
            # Collects at most one row per shard.
            affected_shards = touched_by.select(table.shard()).distinct().collect()
            shards &= {f"shard={row.shard}" for row in affected_shards}
        return {shard: list(self._writes(table)[shard]) for shard in sorted(shards)}

    def _resolved(
        self, table: Table, shard_writes: Mapping[str, list[str]]
    ) -> DataFrame:
        def read_shards(shards: Iterable[str]) -> DataFrame:
            root = f"{self._folder}/{table.name}"
            paths = [
                f"{root}/{write_id}/{shard}"
                for shard in shards
                for write_id in shard_writes[shard]
            ]
            if not paths:
                return create_small_table(self._spark, [], table.schema)
            return self._spark.read.schema(table.schema).parquet(*paths)

        to_resolve = {
            shard
            for shard, ids in shard_writes.items()
            if table.resolve and len(ids) > 1
        }
        df = read_shards(shard for shard in shard_writes if shard not in to_resolve)
        return (
            df.unionByName(table.resolve(read_shards(sorted(to_resolve))))
            if to_resolve
            else df
        )

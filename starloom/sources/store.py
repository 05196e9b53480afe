"""Versioned storage with atomic commits across multiple Parquet tables.

A commit writes new Parquet folders, then a small numbered JSON manifest that lists the folders of
every table. A run that fails before the manifest is written leaves the previous version intact,
and nothing is ever overwritten::

    output/_versions/3.json
    output/3-9f2c41aa/ratings.parquet/part-...

A run can expire only the superseded folders it wrote. Those from other runs are listed, never deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from starloom.runtime import map_concurrently
from starloom.sources.files import HadoopFileSystem
from starloom.sources.lookups import (
    prune_files_by_key,
    write_key_ranges,
    build_pushdown_filter,
)

PARTS_PER_COMPACTION = 8


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table. Upserts are appended, so their cost scales with the changed rows.

    ``merge`` reduces any union of parts to one row per key and must be associative and commutative;
    the default keeps all rows. It is applied on read, and on commit once enough parts accumulate
    at one compaction level. This keeps the part count low without a full rewrite on every commit.

    If an integer ``lookup`` column is set, parts are sorted by it. Reads that filter on that column
    then skip the files of compacted parts that do not contain the requested values.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame] = lambda df: df
    lookup: str | None = None

    @classmethod
    def summed(cls, name: str, *keys: str, lookup: str | None = None) -> MergedTable:
        """Create a table that merges rows by grouping on ``keys`` and summing the other columns."""

        def sum_by_key(df: DataFrame) -> DataFrame:
            return df.groupBy(*keys).agg(
                *(F.sum(c).alias(c) for c in df.columns if c not in keys)
            )

        return cls(name, sum_by_key, lookup)

    def read(
        self, store: VersionedStore, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the merged table, optionally semi-joined to ``matching`` on all columns of ``matching``."""
        if matching is not None and self.lookup in matching.columns:
            keys = matching.select(self.lookup)
            df = store.read(
                self.name, prune_files_by_key(store.folders(self.name), keys)
            ).filter(build_pushdown_filter(keys))
        else:
            df = store.read(self.name)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi").select(*df.columns)
        return self.merge(df) if len(store.folders(self.name)) > 1 else df

    def laid_out(self, df: DataFrame, compacted: bool) -> DataFrame:
        """Sort by ``lookup`` within partitions. Compacted parts are large, so range-partition them first."""
        if not self.lookup:
            return df
        if compacted:
            df = df.repartitionByRange(self.lookup, xxhash64(*df.columns))
        return df.sortWithinPartitions(self.lookup)


class VersionedStore:
    """Reads and commits the latest version of the tables under ``path``. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = HadoopFileSystem(spark, path)
        self._written: set[str] = set()
        self.version = self._latest_version()
        self._state: dict[str, dict] = {"tables": {}, "notes": {}}
        if self.version:
            self._state = self._load(self.version)

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    @property
    def notes(self) -> dict[str, Any]:
        """Small JSON metadata committed with the tables, such as reports, settings and progress."""
        return self._state["notes"]

    def folders(self, table: str) -> list[str]:
        """Return the folders of ``table``. They are plain Parquet, so external tools can read them."""
        if table not in self:
            raise FileNotFoundError(f"{self.path} holds no table named {table}")
        return [f"{self.path}/{folder}" for folder in self._parts(table)]

    def read(self, table: str, paths: list[str] | None = None) -> DataFrame:
        """Read ``table``, optionally restricted to the folders and files in ``paths``."""
        paths = self.folders(table) if paths is None else paths
        schema = StructType.fromJson(self._state["tables"][table]["schema"])
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def commit(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        merge: Mapping[MergedTable, DataFrame] | None = None,
        notes: Mapping[str, Any] | None = None,
        partition_by: str | None = None,
    ) -> VersionedStore:
        """Atomically replace, append to and upsert into tables and update ``notes`` in a new version.

        Each DataFrame in ``merge`` must already have one row per key. ``partition_by`` names the
        partition column and applies only to the tables in ``replace``.
        """
        replace = replace or {}
        table_dfs = {**replace, **(append or {})}
        retained_parts = {table: self._parts(table) for table in append or {}}
        n_merges = {table.name: self._n_merges(table.name) + 1 for table in merge or {}}
        for table, df in (merge or {}).items():
            table_dfs[table.name], retained_parts[table.name] = self._compacted(
                table, df, n_merges[table.name]
            )
        folder = f"{self.version + 1}-{uuid.uuid4().hex[:8]}"
        range_columns = {
            table.name: table.lookup
            for table in merge or {}
            if n_merges[table.name] % PARTS_PER_COMPACTION == 0
        }

        def write_table(table: str) -> None:
            path = f"{self.path}/{folder}/{table}.parquet"
            table_dfs[table].write.parquet(
                path, partitionBy=partition_by if table in replace else None
            )
            if range_columns.get(table):
                write_key_ranges(self.spark, path, range_columns[table])

        map_concurrently(self.spark, write_table, table_dfs)
        table_entries = {
            table: {
                "schema": df.schema.jsonValue(),
                "folders": [
                    *retained_parts.get(table, []),
                    f"{folder}/{table}.parquet",
                ],
                "n_merges": n_merges.get(table, 0),
            }
            for table, df in table_dfs.items()
        }
        manifest = {
            "tables": self._state["tables"] | table_entries,
            "notes": {**self.notes, **(notes or {})},
        }
        self._files.create_text(
            self._version_file(self.version + 1), json.dumps(manifest)
        )
        self.version, self._state = self.version + 1, manifest
        self._written |= {f"{folder}/{table}.parquet" for table in table_dfs}
        return self

    def expire(self, keep_versions: int) -> None:
        """Delete folders written by this instance that the latest ``keep_versions`` versions do not reference."""
        expired_parts = self._written - self._listed(keep_versions)
        self._written -= expired_parts
        active_folders = {part.split("/")[0] for part in self._written}
        for part in expired_parts:
            folder = part.split("/")[0]
            self._files.remove(
                f"{self.path}/{part if folder in active_folders else folder}"
            )

    def superseded_folders(self, keep_versions: int = 1) -> list[str]:
        """List folders from any run that only older versions reference. They are safe to delete."""
        paths = (
            f"{self.path}/{part}"
            for part in self._listed(self.version) - self._listed(keep_versions)
        )
        return sorted(filter(self._files.exists, paths))

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Replace one table and read it back from storage."""
        return self.commit({table: df}).read(table)

    def _compacted(
        self, table: MergedTable, df: DataFrame, n_merges: int
    ) -> tuple[DataFrame, list[str]]:
        """Return the new part and the existing parts to retain, applying tiered compaction when due."""
        parts, n_to_compact = self._parts(table.name), 0
        while n_merges % PARTS_PER_COMPACTION == 0:
            n_merges //= PARTS_PER_COMPACTION
            n_to_compact += PARTS_PER_COMPACTION - 1
        if not n_to_compact:
            return table.laid_out(df, compacted=False), parts
        existing_df = self.read(table.name, self.folders(table.name)[-n_to_compact:])
        return (
            table.laid_out(table.merge(existing_df.unionByName(df)), compacted=True),
            parts[:-n_to_compact],
        )

    def _load(self, version: int) -> dict[str, dict]:
        return json.loads(self._files.read_text(self._version_file(version)))

    def _listed(self, n_versions: int) -> set[str]:
        """Return the parts referenced by the latest ``n_versions`` versions, always including the current one."""
        versions = range(self.version, max(0, self.version - max(n_versions, 1)), -1)
        return {
            part
            for v in versions
            for table in self._load(v)["tables"].values()
            for part in table["folders"]
        }

    def _parts(self, table: str) -> list[str]:
        return self._state["tables"][table]["folders"] if table in self else []

    def _n_merges(self, table: str) -> int:
        return self._state["tables"][table]["n_merges"] if table in self else 0

    def _version_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
        version, step = 0, 1
        while step:
            if self._files.exists(self._version_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

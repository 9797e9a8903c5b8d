"""Versioned Parquet tables with atomic, idempotent commits keyed by change ID.

Each change writes its rows to a new directory, then commits a small manifest listing all data
directories of the new version. Until that manifest exists, readers see the previous version::

    <path>/data/<version>     immutable data files written by a change
    <path>/versions           one manifest per change
    <path>/applied            commit markers mapping earlier change IDs to their versions

A table supports one writer at a time. Nothing is deleted automatically; ``superseded`` lists the
directories that are safe to delete.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass, replace
from typing import Any, TypeVar
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from wardsight.operators.joins import broadcast_if_small
from wardsight.sources import files
from wardsight.workspace import Snapshot, create_snapshot

Partitions = Sequence[str | int] | None
Manifest = dict[str, Any]
Table = TypeVar("Table", bound="_Versioned")

_PARTITION_COLUMN = "part_value"
# Up to this many lookup values are pushed down to Parquet as an IN filter; more use a range filter.
_MAX_LISTED_VALUES = 1000


@dataclass(frozen=True)
class _Versioned:
    """Manages the manifests of the table at ``path``. Set ``version`` to pin reads to a version."""

    spark: SparkSession
    path: str
    schema: str
    _: KW_ONLY
    version: int | None = None

    def needs(self, change_id: str) -> bool:
        """Return True if the change has not been committed yet."""
        return self._version_of(change_id) is None

    def last_change(self) -> str | None:
        """Return the ID of the change that created this version, or None for a new table."""
        return self._manifest()["change"]

    def after(self: Table, change_id: str) -> Table:
        """Return a view of the table at the version created by a committed change."""
        return replace(self, version=self._version_of(change_id))

    def before(self: Table, change_id: str) -> Table:
        """Return a view of the table at the version preceding a committed change."""
        return replace(self, version=self._version_of(change_id) - 1)

    def superseded(self) -> list[str]:
        """List the data directories not referenced by either of the two latest versions."""
        latest = self._latest_version()
        recent = (self._manifest(version) for version in (max(latest - 1, 0), latest))
        in_use = {
            folder["version"] for manifest in recent for folder in manifest["folders"]
        }
        return [
            f"{self.path}/data/{version}"
            for version in range(1, latest)
            if version not in in_use
        ]

    def _scan(self, folders: Sequence[dict]) -> DataFrame:
        paths = (
            f"{self.path}/data/{folder['version']}"
            + (
                f"/{_PARTITION_COLUMN}={folder['partition']}"
                if "partition" in folder
                else ""
            )
            for folder in folders
        )
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df if folders else df.limit(0)

    def _manifest(self, version: int | None = None) -> Manifest:
        if version is None:
            version = self._latest_version() if self.version is None else self.version
        empty = {"version": 0, "change": None, "folders": []}
        return (
            files.read_json_metadata(self.spark, self._manifest_path(version))
            if version
            else empty
        )

    def _commit(
        self, base: Manifest, change_id: str, folders: list[dict], **metadata: Any
    ) -> None:
        # Only its manifest records the latest change, so write its marker before superseding it.
        if base["version"] and not files.exists(
            self.spark, self._receipt_path(base["change"])
        ):
            marker = {"version": base["version"]}
            files.write_note(self.spark, self._receipt_path(base["change"]), marker)
        version = base["version"] + 1
        manifest = {
            "version": version,
            "change": change_id,
            "folders": folders,
            **metadata,
        }
        files.write_note(self.spark, self._manifest_path(version), manifest)

    def _version_of(self, change_id: str) -> int | None:
        latest = self._manifest(self._latest_version())
        if latest["change"] == change_id:
            return latest["version"]
        return (
            files.read_json_metadata(self.spark, self._receipt_path(change_id)) or {}
        ).get("version")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, avoiding a directory listing.

        This relies on version numbers being contiguous.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/versions/{version}.json"

    def _receipt_path(self, change_id: str) -> str:
        return f"{self.path}/applied/{quote(change_id, safe='')}.json"


@dataclass(frozen=True)
class StoredTable(_Versioned):
    """A copy-on-write table where each change overwrites all rows or selected partitions.

    Values of the ``partition`` column must be non-null numbers or path-safe strings.
    """

    partition: str | None = None

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Return the current rows, isolated from later changes. A new table is empty."""
        return self._scan(
            [
                f
                for f in self._manifest()["folders"]
                if _matches_partitions(f, partitions)
            ]
        )

    def touched_by(self, change_id: str) -> Partitions:
        """Return the partitions overwritten by a committed change, or None for the whole table."""
        return self.after(change_id)._manifest()["partitions"]

    def rewrite(
        self,
        change_id: str,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Partitions = None,
    ) -> None:
        """Apply ``transform`` to the given partitions, or all rows, and overwrite them."""
        if not all(re.fullmatch(r"[\w+-]+", str(value)) for value in partitions or ()):
            raise ValueError(
                f"partition values must be plain folder names: {partitions}"
            )
        if not self.needs(change_id):
            return
        base = self._manifest(self._latest_version())
        existing = self.read(partitions)
        updated = transform(existing).to(existing.schema)
        version = base["version"] + 1
        target = f"{self.path}/data/{version}"
        if self.partition:
            # Unlike a repartition, a rebalance splits a skewed partition across multiple tasks.
            rebalanced = updated.withColumn(
                _PARTITION_COLUMN, col(self.partition)
            ).hint("rebalance", _PARTITION_COLUMN)
            writer = rebalanced.write.option("partitionOverwriteMode", "static")
            writer.parquet(target, mode="overwrite", partitionBy=_PARTITION_COLUMN)
            names = files.glob_names(self.spark, f"{target}/{_PARTITION_COLUMN}=*")
            written = [
                {"version": version, "partition": name.partition("=")[2]}
                for name in names
            ]
        else:
            updated.write.parquet(target, mode="overwrite")
            written = [{"version": version}]
        retained = [
            folder
            for folder in base["folders"]
            if not _matches_partitions(folder, partitions)
        ]
        self._commit(base, change_id, retained + written, partitions=partitions)

    def merge(
        self,
        change_id: str,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite a small table with ``merge_fn(existing, updates)``."""
        self.rewrite(change_id, lambda existing: merge_fn(existing, updates))

    def fold(
        self,
        change_id: str,
        updates: DataFrame,
        reduce: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Union the existing rows with ``updates`` and aggregate them to one row per key."""
        self.merge(
            change_id,
            updates,
            lambda old, new: reduce(old.select(new.columns).union(new)),
        )


def _matches_partitions(folder: dict, partitions: Partitions) -> bool:
    return partitions is None or folder["partition"] in map(str, partitions)


@dataclass(frozen=True)
class KeyedTable(_Versioned):
    """A merge-on-read table whose write cost scales with the change rather than the table size.

    ``reduce`` aggregates rows to one per value of ``keys``, which must be non-null. It must be
    associative, giving the same result whether applied once or in stages. Each change is appended
    as a layer, and layers are merged on read. The newest layers are compacted while the layer
    below them is less than twice their size, which limits the table to log2(n) layers and the
    write amplification to about the same factor.
    """

    keys: Sequence[str]
    reduce: Callable[[DataFrame], DataFrame]

    def add(self, change_id: str, updates: DataFrame, *, compact: bool = True) -> None:
        """Append rows matching the table's schema, unless ``change_id`` is already committed.

        With ``compact=False``, aggregation and compaction are deferred to a later change.
        The base layer is always aggregated because readers use it as is.
        """
        if not self.needs(change_id):
            return
        base = self._manifest(self._latest_version())
        layers_to_compact = (
            _select_layers_to_compact(base["folders"]) if compact else []
        )
        existing = self._scan(layers_to_compact)
        df = existing.union(updates.to(existing.schema))
        if compact or not base["folders"]:
            df = self.reduce(df).to(existing.schema)
        self._add_layer(base, change_id, df, layers_to_compact)

    def revise(
        self,
        change_id: str,
        lookup_keys: DataFrame,
        n_rows: int,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Update the unaggregated rows matching ``lookup_keys`` by applying ``transform``.

        ``n_rows`` is the estimated number of matches. For each row, ``transform`` must return an
        equal row or one that supersedes it under ``reduce``. This lets compaction drop the old
        rows before the shuffle.
        """
        if not self.needs(change_id):
            return
        base = self._manifest(self._latest_version())
        key_snapshot = self._wanted(lookup_keys)
        layers_to_compact = _select_layers_to_compact(base["folders"], n_rows)
        existing = self._scan(layers_to_compact)
        unchanged = existing.join(
            broadcast_if_small(key_snapshot), lookup_keys.columns, "anti"
        )
        df = (
            transform(self._matching(key_snapshot))
            .to(existing.schema)
            .unionByName(unchanged)
        )
        self._add_layer(
            base, change_id, self.reduce(df).to(existing.schema), layers_to_compact
        )

    def read(self) -> DataFrame:
        """Return the current row for each key, avoiding a shuffle of unchanged base-layer rows."""
        layers = self._manifest()["folders"]
        base_df = self._scan(layers[:1])
        delta_df = self._scan(layers[1:])
        if len(layers) < 2:
            return base_df
        mostly_unchanged = 2 * _count_layer_rows(layers[1:]) < layers[0]["rows"]
        if not (
            mostly_unchanged
            and (changed_keys := create_snapshot(delta_df.select(*self.keys))).is_small
        ):
            return self.reduce(base_df.union(delta_df)).to(base_df.schema)
        changed, unchanged = (
            base_df.join(broadcast(changed_keys.rows), list(self.keys), how)
            for how in ("semi", "anti")
        )
        return (
            self.reduce(delta_df.unionByName(changed))
            .to(base_df.schema)
            .unionByName(unchanged)
        )

    def look_up(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the current rows matching ``lookup_keys``, which must include the first key.

        Files are sorted by the first key, so the Parquet reader skips pages that cannot match.
        """
        return self.reduce(self._matching(self._wanted(lookup_keys))).to(
            self._scan([]).schema
        )

    def _wanted(self, lookup_keys: DataFrame) -> Snapshot:
        return create_snapshot(
            lookup_keys.distinct(), low=F.min(self.keys[0]), high=F.max(self.keys[0])
        )

    def _matching(self, key_snapshot: Snapshot) -> DataFrame:
        sort_key = self.keys[0]
        if key_snapshot.n_rows <= _MAX_LISTED_VALUES:
            predicate = col(sort_key).isin(
                [row[sort_key] for row in key_snapshot.rows.collect()]
            )
        else:
            predicate = col(sort_key).between(
                key_snapshot.measures["low"], key_snapshot.measures["high"]
            )
        df = self._scan(self._manifest()["folders"])
        return df.filter(predicate).join(
            broadcast_if_small(key_snapshot), key_snapshot.rows.columns, "semi"
        )

    def _add_layer(
        self, base: Manifest, change_id: str, df: DataFrame, compacted: list[dict]
    ) -> None:
        """Write and commit ``df`` as the newest layer, replacing the ``compacted`` layers."""
        layer = {"version": base["version"] + 1}
        sorted_df = df.sortWithinPartitions(*self.keys)
        sorted_df.write.parquet(
            f"{self.path}/data/{layer['version']}", mode="overwrite"
        )
        layer["rows"] = self._scan([layer]).count()
        retained = [folder for folder in base["folders"] if folder not in compacted]
        self._commit(base, change_id, [*retained, layer] if layer["rows"] else retained)


def _select_layers_to_compact(layers: list[dict], n_replaced: int = 0) -> list[dict]:
    """Return the newest layers to compact, or an empty list if fewer than two qualify.

    Selection stops at a layer at least twice as large as both their total and ``n_replaced``.
    """
    start = len(layers) - 1
    while start > 0 and layers[start - 1]["rows"] < 2 * max(
        _count_layer_rows(layers[start:]), n_replaced
    ):
        start -= 1
    return layers[start:] if start < len(layers) - 1 else []


def _count_layer_rows(layers: Sequence[dict]) -> int:
    return sum(layer["rows"] for layer in layers)

"""Parquet tables with atomic commits, so readers never see a partial write.

Plain Parquet has no transactions, and overwriting a folder while reading it destroys the data.
Every change is therefore written to a new folder, which becomes visible only once a success marker
or manifest commits it. Each table assumes a single writer at a time.
"""

import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, collect_set, lit, month, pmod, year, zeroifnull

from martwork.functions.numbers import integer_divide
from martwork.sources.files import (
    join_path,
    exists,
    find,
    validate_folder_name,
    read_folders,
    write_file,
)
from martwork.sources.journal import Journal

IDS_PER_SHARD = 2**24
MAX_SHARDS = 4096
MAX_FOLDERS_PER_SHARD = 16

_SHARD = "shard"
_SUCCESS_MARKER = "_SUCCESS"
_MANIFESTS_DIR = "_manifests"
_LOADS_DIR = "_loads"
_VERSION_PREFIX = "version-"
_SHARDS_WRITTEN_WITHOUT_SHUFFLE = 4


def shard_by_id_range(column: str, ids_per_shard: int = IDS_PER_SHARD) -> Column:
    """Shard by ranges of a numeric id, so that a batch of recent ids touches few shards."""
    return integer_divide(col(column), ids_per_shard)


def shard_by_month(column: str) -> Column:
    """Shard by the calendar month of a date or timestamp column."""
    return year(column) * 12 + month(column)


@dataclass(frozen=True, eq=False)
class VersionedTable:
    """A sharded, copy-on-write table that supports batch upserts by key.

    A merge rewrites only the shards that its batch touches, to ``<path>/<version>/shard=<n>``.
    It then commits a manifest listing the active folders of every shard, so the cost of a read
    or a merge does not grow with the table's history.

    Attributes:
        schema: The table schema as a DDL string.
        shard_by: An integer expression over the row key, such as ``shard_by_id_range(key)``. It is
            taken modulo ``MAX_SHARDS`` and must not change for the lifetime of the table.
        defaults: Default values by column, for rows written before the column was added.
    """

    spark: SparkSession
    path: str
    schema: str
    shard_by: Column
    defaults: Mapping[str, Any] = field(default_factory=dict)

    @property
    def shard(self) -> Column:
        """The expression for a row's shard number, in the range ``[0, MAX_SHARDS)``."""
        return zeroifnull(pmod(self.shard_by, lit(MAX_SHARDS)))

    def read(self, shards: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given shards, unaffected by later merges."""
        return self._read(self._manifests.latest()[1], shards)

    def shards_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct shard numbers of ``rows``."""
        return rows.agg(collect_set(self.shard)).first()[0]

    def add_column(self, name: str, data_type: str, default: Any) -> Self:
        """Return a new table instance with an added column, without rewriting any data.

        Use it for all later merges, since a merge writes only the columns in its instance's schema.
        """
        schema = f"{self.schema}, {name} {data_type}"
        return replace(self, schema=schema, defaults={**self.defaults, name: default})

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
        load_id: str = "",
        touched: Collection[int] | None = None,
    ) -> None:
        """Replace the shards that ``batch_df`` touches with ``merge_fn(existing_df, batch_df)``.

        Without ``merge_fn``, the batch is appended as new folders in its shards. A shard is then
        rewritten only if it has reached ``MAX_FOLDERS_PER_SHARD``, compacting it into one folder.

        Passing a ``load_id`` makes the merge idempotent. If the ``touched`` shards are already
        known, pass them to avoid an extra scan of the batch.
        """
        version, manifest = self._manifests.latest()
        if load_id and self._has_loaded(manifest, validate_folder_name(load_id)):
            return
        touched = self.shards_of(batch_df) if touched is None else touched
        if not touched and manifest:
            return
        folders = _folders_by_shard(manifest)
        shards_to_rewrite = folders.keys() & set(touched)
        if merge_fn is None:
            merge_fn = DataFrame.unionByName
            shards_to_rewrite = {
                shard
                for shard in shards_to_rewrite
                if len(folders[shard]) >= MAX_FOLDERS_PER_SHARD
            }
        active_folders = [
            folder
            for shard in folders.keys() - shards_to_rewrite
            for folder in folders[shard]
        ]
        if touched:
            merged_df = merge_fn(self._read(manifest, shards_to_rewrite), batch_df)
            active_folders += self._write(
                merged_df, version, len(touched) > _SHARDS_WRITTEN_WITHOUT_SHUFFLE
            )
        self._commit(version, manifest, active_folders, load_id)

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with ``rows``, which may be derived from the table."""
        version, manifest = self._manifests.latest()
        self._commit(version, manifest, self._write(rows, version, rebalance=True), "")

    def superseded_folders(self) -> list[str]:
        """List the shard folders that the table no longer needs."""
        return superseded_folders(self.spark, self.path)

    @property
    def _manifests(self) -> Journal:
        return Journal(self.spark, join_path(self.path, _MANIFESTS_DIR))

    def _read(
        self, manifest: Mapping[str, Any], shards: Collection[int] | None
    ) -> DataFrame:
        folders = _folders_by_shard(manifest)
        selected_shards = (
            folders.keys() if shards is None else folders.keys() & set(shards)
        )
        paths = [
            join_path(self.path, folder)
            for shard in selected_shards
            for folder in folders[shard]
        ]
        return _with_defaults(
            read_folders(self.spark, paths, self.schema), self.defaults
        )

    def _write(self, rows: DataFrame, after: int, rebalance: bool) -> list[str]:
        """Write a new version and return its shard folders. Each attempt uses a unique path."""
        schema = self._read({}, None).schema
        sharded_df = (
            rows.select(*schema.names).to(schema).withColumn(_SHARD, self.shard)
        )
        sharded_df = sharded_df.hint("rebalance", _SHARD) if rebalance else sharded_df
        version_folder = f"{_VERSION_PREFIX}{after + 1:08d}-{uuid.uuid4().hex[:8]}"
        sharded_df.write.partitionBy(_SHARD).parquet(
            join_path(self.path, version_folder)
        )
        return find(self.spark, self.path, f"{version_folder}/{_SHARD}=*")

    def _commit(
        self,
        after: int,
        prev_manifest: Mapping[str, Any],
        folders: list[str],
        load_id: str,
    ) -> None:
        if not prev_manifest and find(self.spark, self.path, "v0*"):
            raise RuntimeError(
                f"{self.path} was written without manifests; load it anew elsewhere"
            )
        # A manifest records only its own load id, so persist the previous one as a marker file.
        if prev_manifest.get("load_id") and not self._has_loaded(
            {}, prev_manifest["load_id"]
        ):
            write_file(
                self.spark,
                join_path(self.path, _LOADS_DIR, prev_manifest["load_id"]),
                b"",
            )
        schema_metadata = {"schema": self.schema, "defaults": dict(self.defaults)}
        self._manifests.add(
            after, {**schema_metadata, "folders": sorted(folders), "load_id": load_id}
        )

    def _has_loaded(self, manifest: Mapping[str, Any], load_id: str) -> bool:
        is_latest_load = manifest.get("load_id") == load_id
        return is_latest_load or exists(
            self.spark, join_path(self.path, _LOADS_DIR, load_id)
        )


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table in which each load id is committed exactly once."""

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        """Read all committed loads."""
        return read_folders(
            self.spark, _list_committed_loads(self.spark, self.path), self.schema
        )

    def append(self, rows: DataFrame, load_id: str) -> DataFrame:
        """Append ``rows`` unless ``load_id`` is already committed, and return the stored load."""
        folder = join_path(self.path, f"load-{validate_folder_name(load_id)}")
        if not exists(self.spark, join_path(folder, _SUCCESS_MARKER)):
            _writer_with_success_marker(rows).mode("overwrite").parquet(folder)
        return read_folders(self.spark, [folder], self.schema)


def list_active_folders(spark: SparkSession, path: str) -> list[str]:
    """List the active data folders of a versioned, append-only or plain Parquet dataset."""
    if manifest := _read_latest_manifest(spark, path):
        return [join_path(path, folder) for folder in manifest["folders"]]
    return _list_committed_loads(spark, path) if find(spark, path, "load-*") else [path]


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the versioned, append-only or plain Parquet dataset at ``path``."""
    if manifest := _read_latest_manifest(spark, path):
        folders = [join_path(path, folder) for folder in manifest["folders"]]
        rows = read_folders(spark, folders, manifest["schema"])
        return _with_defaults(rows, manifest["defaults"])
    return spark.read.parquet(*list_active_folders(spark, path))


def is_dataset(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single complete dataset rather than a folder of datasets."""
    patterns = (
        _MANIFESTS_DIR,
        _SUCCESS_MARKER,
        "_spark_metadata",
        "part-00000*",
        f"load-*/{_SUCCESS_MARKER}",
    )
    return any(find(spark, path, pattern) for pattern in patterns)


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List a versioned table's shard folders that were replaced, or orphaned by a failed merge."""
    version, manifest = Journal(spark, join_path(path, _MANIFESTS_DIR)).latest()
    unreferenced = set(find(spark, path, f"{_VERSION_PREFIX}*/{_SHARD}=*")) - set(
        manifest.get("folders", ())
    )
    in_progress_prefix = f"{_VERSION_PREFIX}{version + 1:08d}"
    return [
        join_path(path, folder)
        for folder in sorted(unreferenced)
        if folder < in_progress_prefix
    ]


def _read_latest_manifest(spark: SparkSession, path: str) -> dict[str, Any]:
    return Journal(spark, join_path(path, _MANIFESTS_DIR)).latest()[1]


def _folders_by_shard(manifest: Mapping[str, Any]) -> dict[int, list[str]]:
    folders: dict[int, list[str]] = {}
    for folder in manifest.get("folders", ()):
        folders.setdefault(int(folder.rpartition("=")[2]), []).append(folder)
    return folders


def _with_defaults(rows: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    return rows.fillna(dict(defaults)) if defaults else rows


def _list_committed_loads(spark: SparkSession, path: str) -> list[str]:
    return [
        join_path(path, marker.split("/")[0])
        for marker in find(spark, path, f"load-*/{_SUCCESS_MARKER}")
    ]


def _writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the ``_SUCCESS`` marker even if the cluster disables it."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")

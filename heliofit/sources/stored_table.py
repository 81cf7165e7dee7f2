"""A versioned Parquet table with atomic appends and merges."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from heliofit.operators.joins import fits_broadcast, size_in_bytes
from heliofit.operators.ordering import get_latest_records
from heliofit.session import checkpoint_with_totals
from heliofit.sources.files import (
    ManagedFolder,
    exists,
    join,
    list_names,
    write_json_atomic,
    read_json,
)
from heliofit.sources.tables import parquet_writer, create_local_df

# Number of same-generation parts that are compacted into one part of the next generation.
PARTS_PER_MERGE = 4
ROWS_PER_BLOCK = 1_000_000
MAX_BLOCKS = 256


class _Part(NamedTuple):
    """A data directory, range-partitioned into blocks by lookup key if ``bounds`` is set."""

    name: str
    generation: int = 0
    bounds: Sequence[int] = ()


class _MergeRule(NamedTuple):
    """How to merge rows with equal ``keys``: keep the latest by ``order``, or sum if unordered."""

    keys: Sequence[str]
    order: Sequence[str] = ()

    def apply(self, rows: DataFrame) -> DataFrame:
        if self.order:
            return get_latest_records(rows, self.keys, self.order)
        sums = (
            F.sum(name).alias(name) for name in rows.columns if name not in self.keys
        )
        return rows.groupBy(*self.keys).agg(*sums).select(rows.columns)


class _Version(NamedTuple):
    number: int = 0
    load_id: str | None = None
    parts: Sequence[_Part] = ()
    rule: _MergeRule | None = None


class StoredTable:
    """A merge-on-read table of Parquet directories (parts) tracked by versioned manifests.

    Each load writes only its own rows as a new part, then commits the next manifest. Readers use
    the latest manifest and merge rows with equal keys, so a failed load leaves the table unchanged.
    Parts of the same generation are compacted four at a time. After n loads there are about log n
    parts, and each row has been written about log n times. Concurrent writers are not supported.

    A stream replays its last micro-batch after a restart. Loads that are not otherwise idempotent
    take a ``load_id`` and are skipped if it matches that of the last committed load.

    Args:
        lookup_key: the column used to partition compacted parts into blocks, which
            :meth:`unseen` can prune.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        lookup_key: str | None = None,
    ):
        self._spark = spark
        self._location = location
        self._schema = StructType.fromDDL(schema)
        self._lookup_key = lookup_key
        self._own_folders: dict[str, ManagedFolder] = {}

    def read(self) -> DataFrame:
        """Return the latest committed snapshot, which stays readable during the next load."""
        latest = self._newest()
        return self._combined(latest.parts, latest.rule)

    def unseen(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose keys are not in the table, using a null-safe anti join.

        Input keys must be unique. If the first key is the lookup key, blocks that cannot contain
        a match are pruned.
        """
        parts = self._newest().parts
        if not parts:
            return rows
        prunable_parts = [
            part for part in parts if part.bounds and keys[0] == self._lookup_key
        ]
        rows, (n_bytes, *blocks_per_part) = checkpoint_with_totals(
            rows,
            size_in_bytes(rows.select(keys[0])),
            *(collect_set(self._block(part.bounds)) for part in prunable_parts),
        )
        folders = [part.name for part in parts if part not in prunable_parts]
        for part, block_ids in zip(prunable_parts, blocks_per_part):
            folders += [join(part.name, f"_block={block_id}") for block_id in block_ids]

        join_key = struct(*keys)
        key_hashes = rows.select(xxhash64(*keys).alias("_wanted"))
        stored_df = self._scan(folders)
        if fits_broadcast(n_bytes):
            stored_df = stored_df.join(
                broadcast(key_hashes), xxhash64(*keys) == col("_wanted"), "semi"
            )
        return rows.join(
            stored_df.select(join_key.alias("_stored")),
            join_key == col("_stored"),
            "left_anti",
        )

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Append rows without modifying existing ones."""
        self._load(rows, None, load_id)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        """Upsert rows, keeping the latest row by ``order`` for each key.

        The operation is idempotent, and the result does not depend on load order.
        """
        self._load(rows, _MergeRule(keys, order), None)

    def accumulate(self, rows: DataFrame, keys: Sequence[str], load_id: str) -> None:
        """Insert new keys; for existing keys, add the non-key columns to the stored totals."""
        self._load(rows, _MergeRule(keys), load_id)

    def leftovers(self) -> list[str]:
        """List unreferenced part directories, which can be deleted while no job is writing.

        A job deletes parts that it both wrote and replaced, but never parts from another run.
        """
        referenced = {part.name for part in self._newest().parts}
        names = list_names(self._spark, self._folder(""))
        return [self._folder(name) for name in names if name not in referenced]

    def _load(
        self, rows: DataFrame, rule: _MergeRule | None, load_id: str | None
    ) -> None:
        latest = self._newest()
        if load_id is not None and load_id == latest.load_id:
            return
        parts = [*latest.parts, self._write(rule.apply(rows) if rule else rows)]
        while len(parts) >= PARTS_PER_MERGE:
            if parts[-PARTS_PER_MERGE].generation != parts[-1].generation:
                break
            parts[-PARTS_PER_MERGE:] = [self._merge(parts[-PARTS_PER_MERGE:], rule)]
        version = _Version(latest.number + 1, load_id, parts, rule)
        write_json_atomic(
            self._spark, self._version_file(version.number), version._asdict()
        )

        retained = {part.name for part in [*latest.parts, *parts]}
        for name in self._own_folders.keys() - retained:
            self._own_folders.pop(name).remove()

    def _merge(self, parts: Sequence[_Part], rule: _MergeRule | None) -> _Part:
        rows, bounds = self._combined(parts, rule), []
        if self._lookup_key:
            n_blocks = min(math.ceil(rows.count() / ROWS_PER_BLOCK), MAX_BLOCKS)
            if probabilities := [i / n_blocks for i in range(1, n_blocks)]:
                quantiles = rows.agg(
                    percentile_approx(self._key_number(), probabilities)
                ).first()[0]
                bounds = sorted(set(quantiles or []))
        if bounds:
            rows = rows.withColumn("_block", self._block(bounds)).hint(
                "rebalance", "_block"
            )
        elif not rule:
            rows = rows.hint("rebalance")
        return self._write(rows, parts[0].generation + 1, bounds)

    def _write(
        self, rows: DataFrame, generation: int = 0, bounds: Sequence[int] = ()
    ) -> _Part:
        folder = ManagedFolder(self._spark, self._folder(""))
        partition_columns = ["_block"] if bounds else []
        self._own_folders[folder.name] = folder
        writer = parquet_writer(
            rows.selectExpr(*self._schema.names, *partition_columns)
        )
        writer.partitionBy(partition_columns).save(folder.location)
        return _Part(folder.name, generation, bounds)

    def _combined(self, parts: Sequence[_Part], rule: _MergeRule | None) -> DataFrame:
        rows = self._scan([part.name for part in parts])
        return rule.apply(rows) if rule and len(parts) > 1 else rows

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_local_df(self._spark, [], self._schema.toDDL())
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(*map(self._folder, folders), recursiveFileLookup=True)

    def _key_number(self) -> Column:
        """Convert the lookup key to a bigint: the id itself, epoch seconds, or a string's hash."""
        is_string = self._schema[self._lookup_key].dataType == StringType()
        return (
            xxhash64(self._lookup_key)
            if is_string
            else col(self._lookup_key).cast("bigint")
        )

    def _block(self, bounds: Sequence[int], offset: int = 0) -> Column:
        """Binary-search for a row's block id: the number of sorted bounds <= its key, 0 if null."""
        if not bounds:
            return lit(offset)
        mid = len(bounds) // 2
        upper = self._block(bounds[mid + 1 :], offset + mid + 1)
        lower = self._block(bounds[:mid], offset)
        return when(self._key_number() >= bounds[mid], upper).otherwise(lower)

    def _newest(self) -> _Version:
        """Find the latest version. Numbers are contiguous, so exponential search avoids listing."""
        number, step = 0, 1
        while step:
            if exists(self._spark, self._version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number == 0:
            return _Version()
        version = _Version(**read_json(self._spark, self._version_file(number)))
        parts = [_Part(*part) for part in version.parts]
        return version._replace(
            parts=parts, rule=version.rule and _MergeRule(*version.rule)
        )

    def _folder(self, name: str) -> str:
        return join(self._location, "data", name)

    def _version_file(self, number: int) -> str:
        return join(self._location, "versions", f"{number:010d}.json")

"""Keyed upserts on directories of plain Parquet, such as ``daily_weather/part=2026-01-01/*.parquet``.

Spark cannot overwrite Parquet that it is reading, and an interrupted overwrite loses rows. Changed partitions are
therefore written to a hidden staging directory and then *published*: a single rename commits the write, and the staged
partitions are swapped with the old ones. If the swap is interrupted, the next write completes it.

Nothing is deleted. Replaced data is backed up under ``_replaced``, which readers ignore and a retention job may clear.
A table supports one writer at a time, and a DataFrame over it is valid until its partitions are next written.
"""

import math
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    expr,
    lit,
    pmod,
    to_date,
    trunc,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import StructType

from skyledger.operators.keyed import latest_per_key
from skyledger.runtime import files

_FILES_PER_TASK = 3
_PART, _LANE = "part", "_lane"
_SINGLE_PARTITION = "all"
# Spark's name for the null partition. Here it is only used to store the schema of an empty table.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ORIGIN = "_origin"
_COMPLETE = "_complete"
_LAST_WRITE = "_write-"


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by the value of ``column``, by its ``day``, ``month`` or ``year``, or by hash bucket."""

    column: str
    period: str | None = None
    buckets: int | None = None

    def value(self) -> Column:
        if self.buckets:
            return pmod(xxhash64(self.column), lit(self.buckets))
        if self.period is None:
            return col(self.column)
        return (
            to_date(self.column)
            if self.period == "day"
            else trunc(to_date(self.column), self.period)
        )

    def among(self, partitions: Collection[str]) -> Column:
        """Return a filter for ``partitions``. Date periods add bounds on the source column for predicate pushdown."""
        in_partitions = self.value().isin(*partitions)
        if self.period is None or not partitions:
            return in_partitions
        end = f"DATE '{max(partitions)}' + INTERVAL 1 {self.period}"
        return (
            expr(f"{self.column} >= DATE '{min(partitions)}' AND {self.column} < {end}")
            & in_partitions
        )


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, schema, key and partitioning.

    Rows with the same ``key`` must belong to the same partition. Deduplication keeps the row with the
    greatest values in the ``precedence`` columns.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    precedence: tuple[str, ...] = ()
    partitioning: Partitioning | None = None


@dataclass(frozen=True)
class PendingWrite:
    """Staged, unpublished partitions and the commit marker they are based on, used to detect concurrent writes."""

    folder: str
    follows: list[str]


class Table:
    """A Parquet table under ``location``. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{location}/{spec.name}"

    def exists(self) -> bool:
        return any(
            name in (_ORIGIN, _COMPLETE) or name.startswith(_LAST_WRITE)
            for name in self._children()
        )

    def create(self, source_path: str | None = None) -> None:
        """Create the table if absent, either empty or backed by ``source_path``, which is copied on first write."""
        if self.exists():
            return
        if source_path:
            files.write_text_atomic(self.spark, f"{self.path}/{_ORIGIN}", source_path)
        else:
            files.make_folder(self.spark, f"{self.path}/{_LAST_WRITE}0")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to ``partitions``."""
        reader = self.spark.read.schema(self.spec.schema)
        children = self._children()
        if _ORIGIN in children and _COMPLETE not in children:
            source_df = reader.parquet(
                files.read_text(self.spark, f"{self.path}/{_ORIGIN}")
            )
            read_all = partitions is None or self.spec.partitioning is None
            return (
                source_df
                if read_all
                else source_df.filter(self.spec.partitioning.among(partitions))
            )
        partition_paths = {
            part: f"{parent}/{_PART}={part}"
            for parent in (self.path, f"{self.path}/{_COMPLETE}")
            for part in files.list_partition_values(self.spark, parent, _PART)
            if partitions is None or part in partitions
        }
        return (
            reader.parquet(*partition_paths.values())
            if partition_paths
            else self._empty()
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partition values in ``df``. These are months, days, runs or buckets, so few enough to collect."""
        if self.spec.partitioning is None:
            return [_SINGLE_PARTITION]
        return sorted(
            str(part)
            for (part,) in df.select(self.spec.partitioning.value())
            .distinct()
            .collect()
        )

    def partitions_from(self, start: date) -> list[str]:
        """Return the written partitions beginning on or after ``start``. Requires a date-partitioned table."""
        return [
            part
            for part in self._written()
            if part != _NULL_PARTITION and date.fromisoformat(part) >= start
        ]

    def upsert(self, df: DataFrame, distinct: bool = False) -> None:
        self.publish(self.write_merged(df, distinct=distinct))

    def replace(self, df: DataFrame, partitions: Collection[str] | None = None) -> None:
        """Overwrite ``partitions``, or the whole table, with ``df``, which must have unique keys."""
        if partitions is not None and _ORIGIN in self._children():
            self.settle()
        self._finish_publishing()
        pending = self._write(
            self._in_lanes(self._conform(df)).sortWithinPartitions(
                _PART, *self.spec.key
            )
        )
        staged_parts = files.list_partition_values(self.spark, pending.folder, _PART)
        empty_parts = sorted(
            set(self._written() if partitions is None else partitions).difference(
                staged_parts
            )
        )
        if not staged_parts and not empty_parts:
            empty_parts = [
                _NULL_PARTITION if self.spec.partitioning else _SINGLE_PARTITION
            ]
        for part in empty_parts:
            files.make_folder(self.spark, f"{pending.folder}/{_PART}={part}")
        if not staged_parts:
            self._empty().write.mode("append").parquet(
                f"{pending.folder}/{_PART}={empty_parts[0]}"
            )
        self.publish(pending)

    def settle(self) -> None:
        """Materialize a table that was never written, so that any Parquet reader can open its directory."""
        self._finish_publishing()
        if not self._written():
            self.replace(self.read())

    def write_merged(
        self, df: DataFrame, force: bool = False, distinct: bool = False
    ) -> PendingWrite | None:
        """Stage an upsert of the partitions ``df`` affects, if any, and return the pending write to :meth:`publish`.

        A new row fully replaces the existing row with the same key unless that row has higher precedence. ``force``
        replaces it regardless. Set ``distinct`` to skip a shuffle when keys in ``df`` are unique or have only a few
        duplicates. ``df`` is evaluated twice, so materialize it first if it is expensive.
        """
        self._finish_publishing()
        shares = self._shares(df)
        if not shares:
            return None
        existing_df = self.read(None if _ORIGIN in self._children() else shares)
        return self._write(
            self.merged(existing_df, df, len(shares), force, distinct, shares)
        )

    def write_unshuffled(self, batches: Iterable[DataFrame]) -> PendingWrite:
        """Stage ``batches`` sequentially without shuffling them and return the pending write to :meth:`publish`.

        Each batch is evaluated once. Keys must be unique across batches, and new rows always replace existing ones.
        A task writes one file per table partition in its data, so each task should span only a few partitions.
        """
        self._finish_publishing()
        pending = self._new_draft()
        files.make_folder(self.spark, pending.folder)
        for batch_df in batches:
            self._add(pending, self._with_part(self._conform(batch_df)))
        affected_parts = files.list_partition_values(self.spark, pending.folder, _PART)
        existing_df = self.read(None if _ORIGIN in self._children() else affected_parts)
        if not existing_df.isEmpty():
            # Force a sort-merge join: keys compress so well that their size on disk could trigger a broadcast.
            staged_df = (
                self.spark.read.schema(self.spec.schema)
                .parquet(pending.folder)
                .hint("merge")
            )
            join_condition = [
                existing_df[name].eqNullSafe(staged_df[name]) for name in self.spec.key
            ]
            self._add(
                pending,
                self._in_lanes(
                    existing_df.join(staged_df, join_condition, "left_anti")
                ),
            )
        return pending

    def merged(
        self,
        existing_df: DataFrame,
        updates_df: DataFrame,
        parts: int,
        force: bool,
        distinct: bool,
        shares: Mapping[str, float] | None = None,
    ) -> DataFrame:
        """Return the merged rows for an upsert into ``parts`` partitions.

        The merge's single shuffle and sort also determine the file layout. A hot key is reduced to one row per task
        before any shuffle.
        """
        key = self.spec.key
        precedence = self.spec.precedence
        updates_df = self._conform(updates_df)
        if self.spec.partitioning and not distinct:
            updates_df = latest_per_key(updates_df, key, precedence)
        combined_df = existing_df.withColumn("_new", lit(False)).union(
            updates_df.withColumn("_new", lit(True))
        )
        order_cols = ("_new", *precedence) if force else (*precedence, "_new")
        partition_cols = (_PART, _LANE, *key) if self.spec.partitioning else key
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*map(desc, order_cols))
        )
        return (
            self._in_lanes(combined_df, parts, shares)
            .withColumn("_standing", row_number)
            .filter("_standing = 1")
        )

    def publish(self, pending: PendingWrite | None) -> None:
        """Commit a pending write. Raise ``FileExistsError`` if another writer has committed since it began."""
        if pending is None:
            return
        if pending.follows != self._last_write():
            raise FileExistsError(
                f"{self.path} was written by someone else in the meantime"
            )
        files.rename(self.spark, pending.folder, f"{self.path}/{_COMPLETE}")
        self._finish_publishing()

    def _finish_publishing(self) -> None:
        """Move committed partitions into place. Idempotent and safe to interrupt at any step."""
        children = self._children()
        committed_dir = f"{self.path}/{_COMPLETE}"
        if _COMPLETE not in children:
            return
        backup_dir = files.new_backup_folder(self.spark, self.path)
        for part in files.list_partition_values(self.spark, committed_dir, _PART):
            files.move_with_backup(
                self.spark,
                f"{committed_dir}/{_PART}={part}",
                f"{self.path}/{_PART}={part}",
                backup_dir,
            )
        for name in children:
            if name == _ORIGIN or name.startswith(_LAST_WRITE):
                files.rename(self.spark, f"{self.path}/{name}", f"{backup_dir}/{name}")
        files.rename(
            self.spark, committed_dir, f"{self.path}/{_LAST_WRITE}{uuid4().hex}"
        )

    def _shares(self, df: DataFrame) -> dict[str, float]:
        """Return the fraction of the rows of ``df`` in each partition."""
        if self.spec.partitioning is None:
            return {_SINGLE_PARTITION: 1.0}
        counts = dict(df.groupBy(self.spec.partitioning.value()).count().collect())
        total = sum(counts.values())
        return {str(part): count / total for part, count in counts.items()}

    def _with_part(self, df: DataFrame) -> DataFrame:
        partitioning = self.spec.partitioning
        return df.withColumn(
            _PART, partitioning.value() if partitioning else lit(_SINGLE_PARTITION)
        )

    def _in_lanes(
        self,
        df: DataFrame,
        parts: int | None = None,
        shares: Mapping[str, float] | None = None,
    ) -> DataFrame:
        """Add the partition column and repartition by it and a salt (``_lane``), so each task spans few partitions.

        A task writes one file per table partition in its data. If the partition count is unknown, adaptive query
        execution splits and coalesces by size instead. Skewed partitions, those with above-average ``shares``, get
        proportionally more salt buckets.
        """
        partitioning = self.spec.partitioning
        df = self._with_part(df)
        if partitioning is None:
            return df
        if parts is None:
            return df.hint("rebalance", _PART)
        total_salts = _FILES_PER_TASK * int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        num_salts = lit(math.ceil(total_salts / parts))
        skewed = {
            part: math.ceil(total_salts * share)
            for part, share in (shares or {}).items()
            if share > 1 / parts
        }
        if skewed:
            num_salts_by_part = create_map(
                *(lit(value) for entry in skewed.items() for value in entry)
            )
            num_salts = coalesce(
                try_element_at(num_salts_by_part, col(_PART).cast("string")), num_salts
            )
        salt_key = next(
            name for name in self.spec.key if Partitioning(name) != partitioning
        )
        return df.withColumn(_LANE, pmod(F.hash(salt_key), num_salts)).repartition(
            _PART, _LANE
        )

    def _write(self, df: DataFrame) -> PendingWrite:
        pending = self._new_draft()
        self._add(pending, df)
        return pending

    def _new_draft(self) -> PendingWrite:
        return PendingWrite(f"{self.path}/_drafts/{uuid4().hex}", self._last_write())

    def _add(self, pending: PendingWrite, df: DataFrame) -> None:
        df.select(*self.spec.schema.names, _PART).write.mode("append").partitionBy(
            _PART
        ).parquet(pending.folder)

    def _children(self) -> list[str]:
        return files.list_child_names(self.spark, self.path)

    def _written(self) -> list[str]:
        return files.list_partition_values(self.spark, self.path, _PART)

    def _last_write(self) -> list[str]:
        return [name for name in self._children() if name.startswith(_LAST_WRITE)]

    def _conform(self, df: DataFrame) -> DataFrame:
        """Bind ``df`` to this table's session and select the table's columns, filling missing ones with null."""
        return (
            self._empty()
            .unionByName(df, allowMissingColumns=True)
            .select(*self.spec.schema.names)
        )

    def _empty(self) -> DataFrame:
        nulls = (
            f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
            for column in self.spec.schema
        )
        return self.spark.sql(f"SELECT {', '.join(nulls)} WHERE false")

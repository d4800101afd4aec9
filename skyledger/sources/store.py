"""The data store: a raw layer of unmodified payloads and a clean layer of typed rows."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.runtime import files
from skyledger.runtime.scratch import create_scratch_folder
from skyledger.runtime.threads import run_concurrently
from skyledger.schemas import BIGINT, DAY_KEY, INT, TIMESTAMP, struct
from skyledger.sources.inputs import table_path
from skyledger.sources.table import Partitioning, Table, TableSpec

# Every stored row has lineage columns: the run, and the timestamp, ID and position of its source response or
# batch row. A response only overwrites rows from an older source, so response loads are idempotent and can be
# split or reordered. Rows seeded from existing tables have no lineage and can be overwritten by any load.
SOURCE = struct(run_id=BIGINT, source_at=TIMESTAMP, source_id=BIGINT, source_pos=INT)
SOURCE_PRECEDENCE = ("source_at", "source_id", "source_pos")
BY_MONTH = Partitioning("date", "month")
BY_RUN = Partitioning("run_id")

RAW_COUNTRIES = TableSpec(
    "raw_countries",
    struct(schemas.RAW_COUNTRIES, SOURCE),
    ("region_name",),
    SOURCE_PRECEDENCE,
)
RAW_WEATHER = TableSpec(
    "raw_weather",
    struct(schemas.RAW_WEATHER, SOURCE),
    ("country_name",),
    SOURCE_PRECEDENCE,
)
COUNTRIES = TableSpec(
    "countries", struct(schemas.COUNTRIES, SOURCE), ("country_name",), SOURCE_PRECEDENCE
)
DAILY_WEATHER = TableSpec(
    "daily_weather",
    struct(schemas.DAILY_WEATHER, SOURCE),
    DAY_KEY,
    SOURCE_PRECEDENCE,
    BY_MONTH,
)
MAIN_TABLES = (RAW_COUNTRIES, RAW_WEATHER, COUNTRIES, DAILY_WEATHER)

# The rows to upsert into each table, in the required commit order.
Changes = dict[TableSpec, DataFrame]


class Store:
    """The four main tables under one root folder, plus the quarantine and log tables that jobs maintain."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        """If ``location`` is omitted, use a temporary store that is deleted when the application exits."""
        self.spark = spark
        self.is_trial = not location
        self.location = (
            str(location).rstrip("/")
            if location
            else create_scratch_folder(spark, "store")
        )

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Store":
        """Open the store at ``location``, which must already exist."""
        store = cls(spark, location)
        if not all(store.table(spec).exists() for spec in MAIN_TABLES):
            raise FileNotFoundError(f"no store at {location}")
        return store

    def create(self, copy_of: str | None = None) -> "Store":
        """Create any main tables that do not exist yet.

        Tables start empty or are seeded from the matching tables in the data folder ``copy_of``. That
        folder is never modified, and each table is copied lazily on its first write or publish.
        """
        if copy_of and not files.exists(self.spark, str(copy_of)):
            raise FileNotFoundError(f"no data folder at {copy_of}")
        for spec in MAIN_TABLES:
            seed_path = (
                files.qualify_path(self.spark, table_path(copy_of, spec.name))
                if copy_of
                else None
            )
            self.table(spec).create(seed_path)
        return self

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.location, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def upsert(
        self,
        changes: Changes,
        force: bool = False,
        distinct: bool = False,
        unshuffled: Collection[TableSpec] = (),
    ) -> None:
        """Upsert each table with :meth:`Table.write_merged`, or :meth:`Table.write_unshuffled` if in ``unshuffled``.

        All writes are staged concurrently against the store's pre-upsert state. They are then published in order,
        stopping at the first failure, so no table is ever ahead of one that precedes it.
        """
        tables = [self.table(spec) for spec in changes]
        writes = [
            (
                partial(table.write_unshuffled, [changes[table.spec]])
                if table.spec in unshuffled
                else partial(table.write_merged, changes[table.spec], force, distinct)
            )
            for table in tables
        ]
        staged_writes = []
        try:
            for staged_write in run_concurrently(self.spark, *writes):
                staged_writes.append(staged_write)
        finally:
            for table, staged_write in zip(tables, staged_writes):
                table.publish(staged_write)

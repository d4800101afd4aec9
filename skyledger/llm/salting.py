"""Join per-key values back to their rows, using salting to handle key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

from skyledger.llm.columns import unique_column_name


class SaltedRows:
    """``rows`` salted by a hash of ``salt_columns``, with as many salt buckets as there are shuffle partitions.

    :meth:`groups` records the buckets in which each key occurs, and :meth:`join` replicates a key's row to those
    buckets only. Hot keys are thus spread across all tasks and rare keys are not needlessly replicated, without
    identifying either in advance. The salt depends only on the row, so it is deterministic across task retries.
    """

    def __init__(
        self, rows: DataFrame, key: Sequence[str], salt_columns: Sequence[str]
    ):
        num_buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._key = list(key)
        self._lane = unique_column_name(rows, "lane")
        self._rows = rows.withColumn(
            self._lane, pmod(xxhash64(*salt_columns), lit(num_buckets)).cast("int")
        )

    def groups(self, *aggregates: Column) -> DataFrame:
        """Return one row per key with its ``aggregates``. Callers may filter it or add columns before :meth:`join`."""
        return self._rows.groupBy(*self._key).agg(
            collect_set(self._lane).alias(self._lane), *aggregates
        )

    def copies(self, groups: DataFrame) -> DataFrame:
        """Replicate each row of ``groups`` once per salt bucket in which its key occurs."""
        return groups.withColumn(self._lane, explode(self._lane))

    def join(self, groups: DataFrame, how: str = "inner") -> DataFrame:
        """Join the rows to ``groups`` on the key and salt."""
        return self.join_copies(self.copies(groups), how)

    def join_copies(
        self, replicated_groups: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return self._rows.join(replicated_groups, [*self._key, self._lane], how).drop(
            self._lane
        )

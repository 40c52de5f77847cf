"""Mitigate data skew by salting only hot keys, in proportion to their row counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
)

from varloom.operators.partitioning import get_shuffle_partitions

MAX_HOT_KEYS = 1024
"""Maximum number of keys to broadcast. Any other key accounts for less than 0.1% of the rows."""


class HotKeys:
    """The most frequent keys of a DataFrame and the number of salt buckets for each."""

    def __init__(self, counts: DataFrame, rows_per_salt: int = 128):
        """`counts` has the key columns and their `count`, as returned by `groupBy(...).count()`."""
        self.keys = [name for name in counts.columns if name != "count"]
        max_salts = get_shuffle_partitions(counts.sparkSession)
        num_salts = least(ceil(col("count") / rows_per_salt), lit(max_salts))
        top_keys = counts.orderBy(desc("count"), *self.keys).limit(MAX_HOT_KEYS)
        self._salts = broadcast(top_keys.select(*self.keys, num_salts.alias("_salts")))

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> HotKeys:
        """Detect hot keys by counting rows per key."""
        return cls(df.groupBy(*keys).count())

    def salted(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Add `_salt`, hashed from the key and `by` columns for hot keys and 0 otherwise."""
        return self._with_salt(
            df, pmod(xxhash64(*self.keys, *by), expr("nvl(_salts, 1)"))
        )

    def copied(self, df: DataFrame) -> DataFrame:
        """Replicate each row once for every `_salt` that `salted` can assign to its key."""
        return self._with_salt(df, expr("explode(sequence(0L, nvl(_salts, 1) - 1))"))

    def join(
        self, left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Run an inner or left join, salting hot keys in `left` and replicating them in `right`."""
        joined = self.salted(left, by).join(
            self.copied(right), [*self.keys, "_salt"], how
        )
        return joined.drop("_salt")

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        return df.join(self._salts, self.keys, "left").select(
            *df.columns, salt.alias("_salt")
        )

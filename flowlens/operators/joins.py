"""Skew-aware joins and shuffles that keep partitions balanced when some keys dominate the data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from flowlens.functions.numbers import hash_to_uniform
from flowlens.functions.sql import literal, quoted, quote_identifiers

MAX_BROADCAST_ROWS = 200_000
ROWS_PER_PART = 50_000

_SAMPLES_PER_SALT_BUCKET = 50
# Keys beyond this limit each hold less than 0.1% of the rows and are left to adaptive query execution.
_MAX_HOT_KEYS = 1_000
_MAX_SALT_BUCKETS = 100_000


@dataclass(frozen=True)
class HotKeys:
    """Salting plan for keys with too many rows for one task. ``parts`` maps key hashes to salt bucket counts.

    The salt is derived from ``spread_by``, a column that varies within a key. Salting does not affect results.
    """

    keys: Sequence[str]
    spread_by: str
    parts: dict[int, int]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], spread_by: str) -> "HotKeys":
        """Detect hot keys by estimating row counts from a small sample of the key and ``spread_by`` columns."""
        uniform_expr = hash_to_uniform(", ".join(quote_identifiers([*keys, spread_by])))
        sample_df = rows.filter(
            f"{uniform_expr} * {ROWS_PER_PART} < {_SAMPLES_PER_SALT_BUCKET}"
        )
        key_counts_df = (
            sample_df.groupBy(xxhash64(*keys))
            .count()
            .filter(f"count > {_SAMPLES_PER_SALT_BUCKET}")
        )
        top_keys = key_counts_df.orderBy(desc("count")).take(_MAX_HOT_KEYS)
        return cls(
            keys,
            spread_by,
            {
                key_hash: min(
                    math.ceil(n / _SAMPLES_PER_SALT_BUCKET), _MAX_SALT_BUCKETS
                )
                for key_hash, n in top_keys
            },
        )

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Perform a salted inner, left, semi or anti join, replicating lookup rows only for hot keys.

        The lookup table can be any size but should have few rows per key.
        """
        if not self.parts:
            return rows.join(lookup_df, list(self.keys), how)
        # Align the join key types so that equal keys hash to the same value on both sides.
        lookup_df = lookup_df.withColumns(
            {key: col(key).try_cast(rows.schema[key].dataType) for key in self.keys}
        )
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), self._n_parts() - 1))
        )
        # Force a sort-merge join: broadcasting the salted side would put all of a hot key's matches
        # in the task that scans its replicated lookup rows.
        salted_df = rows.withColumn("_salt", self._salt()).hint("merge")
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by salted key and sort each partition by key. Hot keys span multiple partitions."""
        return rows.repartition(*self.keys, self._salt()).sortWithinPartitions(
            *self.keys
        )

    def _salt(self) -> Column:
        return pmod(xxhash64(quoted(self.spread_by)), self._n_parts())

    def _n_parts(self) -> Column:
        key_hash = xxhash64(*self.keys)
        bucket_counts = expr(literal(self.parts)).cast("map<bigint, bigint>")
        return when(key_hash.isin(list(self.parts)), bucket_counts[key_hash]).otherwise(
            1
        )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str | None = None,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a narrow lookup table with few rows per key, using an inner, left, semi or anti join.

    ``lookup_df`` is counted first, so it should be checkpointed. If it has at most ``broadcast_rows`` rows, it is
    broadcast to avoid shuffling ``rows``. Otherwise both sides are shuffled and ``HotKeys`` salts skewed keys
    using the ``spread_by`` column. Omit ``spread_by`` only if the join keys in ``rows`` are not skewed.
    """
    if lookup_df.coalesce(1).limit(broadcast_rows + 1).count() <= broadcast_rows:
        return rows.join(broadcast(lookup_df), list(keys), how)
    if spread_by is None:
        return rows.join(lookup_df, list(keys), how)
    return HotKeys.of(rows, keys, spread_by).join(rows, lookup_df, how)

"""Remove, count and estimate duplicate rows.

Null and NaN are treated as the same missing value and compare equal, as do 0.0 and -0.0. All operations use
hash aggregation, so even a very large group of duplicates is reduced to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flowlens.functions.sql import to_aliased_columns, quoted, quote_identifiers
from flowlens.operators.columns import get_float_columns

FINGERPRINT = ("hash_a", "hash_b")

# A HyperLogLog sketch with 2 ** 17 registers has a standard error of 0.3%.
_SKETCH_BITS = 17
_SKETCH_SHARDS = 4


def normalise_missing_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` and ``columns``, replacing NaN with null in ``columns``."""
    float_columns = set(get_float_columns(df))
    select_exprs = [
        (
            f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
            if name in float_columns
            else quoted(name)
        )
        for name in columns
    ]
    return df.selectExpr(*quote_identifiers(keep), *select_exprs)


def fingerprint(columns: Sequence[str], seed: int = 0) -> str:
    """Build a 64-bit hash expression over columns prepared by ``normalise_missing_values``.

    Spark's hash skips nulls, so a null flag for each column is hashed too.
    """
    quoted_columns = quote_identifiers(columns)
    return f"xxhash64({seed}, {', '.join(quoted_columns)}, {', '.join(f'isnull({name})' for name in quoted_columns)})"


def remove_duplicates(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``columns``, returning each group's minimum ``key``, those columns and ``n_copies``."""
    grouped = normalise_missing_values(df, columns, [key]).groupBy(
        *quote_identifiers(columns)
    )
    deduplicated_df = grouped.agg(
        *to_aliased_columns(**{key: f"min({quoted(key)})"}, n_copies="count(1)")
    )
    return deduplicated_df.selectExpr(*quote_identifiers([key, *columns, "n_copies"]))


def with_fingerprints(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and a 128-bit hash of ``columns``, split across the ``FINGERPRINT`` columns.

    Jobs that only count distinct rows shuffle these 16 bytes instead of the full row. Among a trillion distinct
    rows, the probability of any hash collision is about one in 10 ** 15.
    """
    hash_exprs = [
        f"{fingerprint(columns, seed)} AS {name}"
        for seed, name in enumerate(FINGERPRINT)
    ]
    return normalise_missing_values(df, columns, keep).selectExpr(
        *quote_identifiers(keep), *hash_exprs
    )


def estimate_duplicates(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the exact ``n_rows`` and approximate ``n_distinct`` and ``n_duplicates`` for each group.

    Only sketches are shuffled. Each group is sketched in shards, whose union does not depend on row order.
    """
    hashed_df = normalise_missing_values(df, columns, keys).selectExpr(
        *keys, f"{fingerprint(columns)} AS fingerprint"
    )
    sketches_df = hashed_df.groupBy(
        *keys, *to_aliased_columns(shard=f"pmod(fingerprint, {_SKETCH_SHARDS})")
    ).agg(
        *to_aliased_columns(
            n="count(1)", sketch=f"hll_sketch_agg(fingerprint, {_SKETCH_BITS})"
        )
    )
    approx_distinct_expr = (
        "greatest(1, least(sum(n), hll_sketch_estimate(hll_union_agg(sketch))))"
    )
    counts_df = sketches_df.groupBy(*keys).agg(
        *to_aliased_columns(n_rows="sum(n)", n_distinct=approx_distinct_expr)
    )
    return counts_df.selectExpr("*", "n_rows - n_distinct AS n_duplicates")

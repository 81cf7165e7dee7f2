"""Joins that broadcast based on measured table size and handle skewed keys."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, StringType

from heliofit.functions.sql import quoted
from heliofit.session import checkpoint, checkpoint_with_totals

BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_SALT = 500_000
# Any key outside the 10,000 most frequent has under 0.01% of the rows and needs no salting.
MAX_SALTED_KEYS = 10_000
# Maximum number of key range predicates that a lookup pushes down to a scan.
SCAN_RANGES = 32


def size_in_bytes(rows: DataFrame) -> Column:
    """Build an aggregate for the in-memory size of scalars, strings, bytes and numeric arrays."""
    size_exprs = [str(8 * (len(rows.columns) + 1))]
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"8 * coalesce(array_size({quoted(field.name)}), 0)")
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def fits_broadcast(n_bytes: int) -> bool:
    """Return whether a size from :func:`size_in_bytes` is within the broadcast threshold."""
    return n_bytes <= BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Perform a skew-safe inner or left join with a ``lookup`` that has one row per key.

    The lookup is checkpointed and measured. A small lookup is broadcast to avoid a shuffle;
    otherwise both sides are shuffled, with hot keys salted across tasks.

    Args:
        lookup_bytes: an upper bound on the size of an already materialized and measured lookup.
    """
    if lookup_bytes is None:
        lookup, (lookup_bytes,) = checkpoint_with_totals(lookup, size_in_bytes(lookup))
    if fits_broadcast(lookup_bytes):
        return rows.join(broadcast(lookup), list(keys), how)
    return _salted_join(rows, lookup, list(keys), how)


def join_lookup_where(
    rows: DataFrame, condition: Column, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a left :func:`join_lookup` to materialized rows when few need the lookup's columns.

    If the lookup is too large to broadcast, rows that don't match ``condition`` skip the shuffle
    and get nulls.
    """
    lookup, (n_bytes,) = checkpoint_with_totals(lookup, size_in_bytes(lookup))
    if fits_broadcast(n_bytes):
        return join_lookup(rows, lookup, keys, "left", n_bytes)
    joined = join_lookup(rows.filter(condition), lookup, keys, "left", n_bytes)
    return joined.unionByName(
        rows.filter(~condition.eqNullSafe(True)), allowMissingColumns=True
    )


def filter_by_keys(
    table: DataFrame, key_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large Parquet table with a null-safe semi join on the distinct ``key_values``.

    The first key must be an integer. Range predicates skip the largest gaps between its requested
    values, so a few late keys don't force a scan of everything in between. The table is shuffled
    only if ``key_values`` is too large to broadcast.
    """
    first_key = col(keys[0])
    key_values, (n_bytes, min_key, max_key) = checkpoint_with_totals(
        key_values, size_in_bytes(key_values), F.min(first_key), F.max(first_key)
    )
    ranges = (
        []
        if min_key is None
        else _covering_ranges(key_values, first_key, max_key - min_key)
    )
    range_predicates = (first_key.between(*bounds) for bounds in ranges)
    pruned = table.filter(reduce(operator.or_, range_predicates, first_key.isNull()))

    key_values = key_values.select(struct(*keys).alias("_wanted"))
    if fits_broadcast(n_bytes):
        key_values = broadcast(key_values)
    return pruned.join(key_values, struct(*keys) == col("_wanted"), "left_semi")


def _covering_ranges(rows: DataFrame, key: Column, span: int) -> list[tuple[int, int]]:
    """Group keys into a bounded number of buckets, then split into ranges at the largest gaps."""
    bucket = call_function("div", key, lit(span // (32 * SCAN_RANGES) + 1))
    buckets = sorted(
        rows.filter(key.isNotNull())
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    gaps = [(left[2], right[1]) for left, right in pairwise(buckets)]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: SCAN_RANGES - 1]
    bounds = [
        buckets[0][1],
        *(bound for gap in sorted(largest_gaps) for bound in gap),
        buckets[-1][2],
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with one salt per ``ROWS_PER_SALT`` rows of a hot key, replicating its lookup row.

    The salt is a hash of the row's atomic columns and partition id. This distributes duplicate
    rows too, and keeps the salt deterministic across task retries.
    """
    salt_counts = rows.groupBy(keys).agg(
        ceil(count("*") / ROWS_PER_SALT).alias("_salts")
    )
    hot_keys = (
        salt_counts.filter("_salts > 1").orderBy(desc("_salts")).limit(MAX_SALTED_KEYS)
    )
    hot_keys = broadcast(checkpoint(hot_keys))

    n_salts = coalesce("_salts", lit(1))
    atomic_cols = (
        quoted(field.name)
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
    )
    row_salt = pmod(xxhash64(spark_partition_id(), *atomic_cols), n_salts)
    lookup_salts = explode(sequence(lit(0), n_salts - 1))
    rows = (
        rows.join(hot_keys, keys, "left").withColumn("_salt", row_salt).drop("_salts")
    )
    lookup = (
        lookup.join(hot_keys, keys, "left")
        .withColumn("_salt", lookup_salts)
        .drop("_salts")
    )
    return rows.join(lookup.hint("merge"), [*keys, "_salt"], how).drop("_salt")

"""Row numbering, fold assignment, deduplication and sampling within groups of any size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from heliofit.functions.sql import project
from heliofit.operators.joins import join_lookup
from heliofit.session import checkpoint

N_FOLDS = 5
_SAMPLE_BUCKETS = 256
# Approximate row threshold for a hot key. Any key outside the top 1,000 has under 0.1% of the rows.
HOT_KEY_MIN_ROWS = 20_000
_MAX_HOT_KEYS = 1000
_SAMPLE_FRACTION = 0.001
# Above this row count, a few counting scans find the fold boundaries faster than a sort.
MAX_ROWS_TO_SORT = 1_000_000
_BITS_PER_SCAN = 12


def number_rows(
    rows: DataFrame, order: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    A window would sort a whole group in one task. Range partitioning instead spreads large groups
    over many partitions, and the window only processes per-partition row counts. ``order`` must be
    unique within a group, and keys must not be null.
    """
    sort_cols = [*keys, *order]
    sorted_rows = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    runs = sorted_rows.withColumn("_run", spark_partition_id())
    return number_presorted_rows(runs, ["_run"], keys).drop("_run")


def number_presorted_rows(
    rows: DataFrame, run_keys: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Number presorted rows like :func:`number_rows`, without sorting them again.

    Within a group, rows with the same ``run_keys`` must be contiguous in one partition, like the
    lines of a file split. ``run_keys`` also defines the order of these sorted runs.
    """
    indexed = checkpoint(rows.withColumn("_place", monotonically_increasing_id()))
    run_stats = indexed.groupBy(*keys, *run_keys).agg(
        F.min("_place").alias("_first"), count("*").alias("_rows")
    )
    window = Window.partitionBy(*keys)
    n_preceding = F.sum("_rows").over(window.orderBy(*run_keys)) - col("_rows")
    offsets = run_stats.select(
        *keys,
        *run_keys,
        (n_preceding - col("_first")).alias("_shift"),
        F.sum("_rows").over(window).alias("group_size"),
    )
    with_offsets = join_lookup(indexed, offsets, [*keys, *run_keys])
    return project(
        with_offsets, [*rows.columns, "group_size"], {"position": "_place + _shift"}
    )


def ntile_index(n_buckets: int) -> Column:
    """Return a numbered row's zero-based bucket, splitting its group into equal contiguous buckets.

    As with ``ntile``, the first buckets get one extra row each if the split is uneven.
    """
    size = f"(group_size div {n_buckets})"
    remainder = f"pmod(group_size, {n_buckets})"
    return expr(
        f"int(IF(position < {remainder} * ({size} + 1), position div ({size} + 1), "
        f"(position - {remainder}) div {size}))"
    )


def assign_folds(
    rows: DataFrame, n_folds: int = N_FOLDS, keys: Sequence[str] = ()
) -> DataFrame:
    """Number the rows by ``row_id`` and split each group into contiguous folds of equal size."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}")
    return number_rows(rows, ["row_id"], keys).withColumn("fold", ntile_index(n_folds))


def with_folds(rows: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add ``fold`` to materialized rows as in :func:`assign_folds`, sorting only their ids."""
    folds = assign_folds(rows.select("row_id"), n_folds).filter(col("fold") > 0)
    boundaries = folds.groupBy("fold").agg(F.min("row_id").alias("row_id")).collect()
    return rows.withColumn(
        "fold", fold_from_boundaries(row.row_id for row in boundaries)
    )


def assign_folds_by_counting(rows: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add ``fold`` to materialized rows as in :func:`assign_folds`, without sorting large inputs.

    Falls back to a sort when integer ids can't determine the folds, such as when an id is null or
    is duplicated across a fold boundary.
    """
    agg_exprs = count("*"), count("row_id"), F.min("row_id"), F.max("row_id")
    n_rows, n_ids, min_id, max_id = rows.agg(*agg_exprs).first()
    if (
        n_ids == n_rows > MAX_ROWS_TO_SORT
        and 2 <= n_folds <= n_rows
        and isinstance(min_id, int)
    ):
        fold_size, remainder = divmod(n_rows, n_folds)
        positions = [
            fold * fold_size + min(fold, remainder) for fold in range(1, n_folds)
        ]
        boundaries, tie_offsets = zip(
            *_find_ids_at_positions(rows, positions, (max_id - min_id).bit_length())
        )
        if not any(tie_offsets):
            return rows.withColumn("fold", fold_from_boundaries(boundaries))
    return assign_folds(rows, n_folds).drop("position", "group_size")


def _find_ids_at_positions(
    rows: DataFrame, positions: Sequence[int], n_bits: int
) -> list[tuple[int, int]]:
    """Return the id at each sorted position and the number of equal ids that precede it.

    Uses radix selection on ids spanning ``n_bits``. Each scan counts ids by a longer bit prefix,
    within the ranges that contain a target position. It therefore collects at most a few thousand
    counts per position, regardless of the row count.
    """
    row_id = col("row_id").cast("bigint")
    candidates = rows
    targets = [(None, position) for position in positions]
    while True:
        step = min(n_bits, _BITS_PER_SCAN)
        n_bits -= step
        prefix_expr = shiftright(row_id, n_bits)
        counts = sorted(candidates.groupBy(prefix_expr).count().collect())
        for index, (parent_prefix, position) in enumerate(targets):
            for prefix, n_rows in counts:
                if parent_prefix in (None, prefix >> step):
                    if position < n_rows:
                        break
                    position -= n_rows
            targets[index] = prefix, position
        if n_bits == 0:
            return targets
        predicates = (
            row_id.between(prefix << n_bits, ((prefix + 1) << n_bits) - 1)
            for prefix, _ in targets
        )
        candidates = rows.filter(reduce(or_, predicates))


def fold_from_boundaries(boundaries: Iterable[int]) -> Column:
    """Return a row's fold, given the starting ``row_id`` of every fold except the first."""
    return sum(
        ((col("row_id") >= boundary).cast("int") for boundary in boundaries), lit(0)
    )


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record per key by ``order``, aggregating map-side before the shuffle."""
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    latest = rows.groupBy(*keys).agg(
        F.max(struct(*order, *value_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(rows.columns)


def get_latest_records_for_join(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Apply :func:`get_latest_records` so a join on the first key can reuse its shuffle and sort.

    Rows with a null first key are dropped. Hot keys are detected by sampling and deduplicated
    before the shuffle to avoid skew. Sampling does not affect the result.
    """
    join_key = col(keys[0])
    rows = rows.filter(join_key.isNotNull())
    sample_counts = (
        rows.select(join_key).sample(_SAMPLE_FRACTION, seed=0).groupBy(join_key).count()
    )
    hot_keys = sample_counts.filter(col("count") >= HOT_KEY_MIN_ROWS * _SAMPLE_FRACTION)
    is_hot = join_key.isin(
        [row[0] for row in hot_keys.orderBy(desc("count")).take(_MAX_HOT_KEYS)]
    )
    pre_aggregated = rows.filter(~is_hot).union(
        get_latest_records(rows.filter(is_hot), keys, order)
    )
    return get_latest_records(pre_aggregated.repartition(join_key), keys, order)


def sample_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    id_col: str,
    size: int,
    seed: int,
    one_group: bool = False,
) -> DataFrame:
    """Sample ``size`` rows per group without replacement, keeping all rows of smaller groups.

    Rows with the smallest seeded hash are selected, so the sample is independent of the physical
    layout. Rows are ranked within hash buckets first, so no task processes an entire large group.

    Args:
        one_group: all rows have the same keys, so each task can keep its top rows without sorting.
    """
    sampled = rows.withColumn("_ticket", xxhash64(lit(seed), *keys, id_col))
    if one_group:
        return sampled.orderBy("_ticket", id_col).limit(size).drop("_ticket")
    for partition_cols in ([*keys, pmod("_ticket", _SAMPLE_BUCKETS)], keys):
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy("_ticket", id_col)
        )
        sampled = sampled.withColumn("_rank", rank).filter(col("_rank") <= size)
    return sampled.drop("_ticket", "_rank")


def add_rank(
    summary: DataFrame, order: Sequence[Column | str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a one-based rank, ``place``, to a small summary, e.g. one row per model or feature."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return summary.withColumn("place", row_number().over(window))

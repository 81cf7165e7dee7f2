"""Exact text deduplication by sorting on content.

Range boundaries from a small sample split the normalised texts into partitions of roughly equal
byte size. Spark's external sort orders each partition so that duplicates are adjacent, with the
row to keep first. Each text is then compared in full with the previous one, so hash collisions
cannot produce false matches.

A boundary may fall inside a large duplicate group, spreading it over several partitions. These
partial groups are merged by comparing the first text of each.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    first,
    get,
    lag,
    length,
    lit,
    lpad,
    octet_length,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from heliofit.functions.sql import quoted
from heliofit.llm.frames import (
    WHITESPACE,
    constant,
    count_at_most,
    unpack_row,
    text_or_empty,
)
from heliofit.session import checkpoint

RANGE_BYTES = 32 << 20
MAX_RANGES = 200_000
ROWS_PER_SAMPLE = 200
MAX_SAMPLE = 2_000_000
# A range boundary holds this many leading bytes of its text, followed by a hash of the full text.
BOUNDARY_BYTES = 16
_ROW_BYTES = 64


def mark_exact_duplicates(
    docs: DataFrame,
    normalised: Column | None = None,
    merit: Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Exactly one row per duplicate group is marked ``kept``, even if entire rows are identical:
    the one with the highest merit, with ties broken by smallest id (nulls last). Null, empty and
    blank texts are treated as equal. The digest is computed on the normalised text. Texts are
    compared in full regardless of length. Other columns do not affect the comparison, and an
    empty input returns no rows.

    Args:
        normalised: the string to compare; defaults to the full text with whitespace removed.
        merit: the ranking score; defaults to the number of code points in the original text.
        carry: additional columns to return. They are included in the shuffle and sort.
    """
    if normalised is None:
        normalised = regexp_replace(text_or_empty(), f"[{WHITESPACE}]+", "")
    content = coalesce(normalised, lit("")).cast("binary").alias("content")
    merit = (length(text_or_empty()) if merit is None else merit).alias("merit")
    row = struct(*map(quoted, dict.fromkeys(["doc_id", *carry]))).alias("row")

    boundaries = _sample_range_boundaries(docs, content)
    bounds_col = constant(boundaries, "array<string>")
    ranged_df = _with_route(docs.select(row, "doc_id", content, merit)).withColumn(
        "range", count_at_most(bounds_col, len(boundaries), concat("route", "salt"))
    )
    at_boundary = [
        get(bounds_col, col("range") - n).startswith(col("route")) for n in (0, 1)
    ]
    ranged_df = ranged_df.withColumn("may_continue", at_boundary[0] | at_boundary[1])
    runs_df = checkpoint(
        _find_runs(ranged_df.repartitionById(len(boundaries) + 1, "range"))
    )

    marked_df = runs_df.drop("head").join(
        broadcast(_merge_boundary_runs(runs_df)), ["range", "run"], "left"
    )
    return unpack_row(
        marked_df.select(
            "row",
            when(col("whole").isNull(), col("keep_id"))
            .otherwise(col("whole.keep_id"))
            .alias("keep_id"),
            coalesce("whole.group_size", "group_size").alias("group_size"),
            (col("is_first") & coalesce("whole.leads", lit(True))).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, normalised: Column | None = None, merit: Column | None = None
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` marks as kept, unchanged."""
    packed_df = docs.withColumn("original", struct("*"))
    marked_df = mark_exact_duplicates(packed_df, normalised, merit, carry=["original"])
    return marked_df.filter("kept").select("original.*")


def _with_route(rows: DataFrame) -> DataFrame:
    """Add ``route``, a fixed-length partitioning key, and a ``salt`` that orders duplicates."""

    def hex_hash(*cols: Column | str) -> Column:
        return lpad(F.hex(xxhash64(*cols)), 16, "0")

    prefix = rpad(
        F.hex(substring("content", 1, BOUNDARY_BYTES)), 2 * BOUNDARY_BYTES, "0"
    )
    route = concat(prefix, hex_hash("content"))
    salt = hex_hash("doc_id", spark_partition_id())
    return rows.withColumns({"route": route, "salt": salt})


def _sample_range_boundaries(docs: DataFrame, content: Column) -> list[str]:
    """Return sorted, salted keys that split the data into ranges of roughly equal byte size.

    The choice of boundaries does not affect the deduplication result.
    """
    n_rows = docs.count()
    min_ranges = 2 * docs.sparkSession.sparkContext.defaultParallelism
    sample_size = min(max(n_rows / ROWS_PER_SAMPLE, 20 * min_ranges), MAX_SAMPLE)
    fraction = sample_size / max(n_rows, sample_size)
    sample = sorted(
        _with_route(docs.sample(fraction, seed=0).select("doc_id", content))
        .select(concat("route", "salt"), octet_length("content") + _ROW_BYTES)
        .collect()
    )
    offsets = accumulate(size for _, size in sample)
    n_bytes = sum(size for _, size in sample)
    n_ranges = min(max(min_ranges, round(n_bytes / fraction / RANGE_BYTES)), MAX_RANGES)
    end_keys = {
        offset * n_ranges // (n_bytes + 1): key
        for offset, (key, _) in zip(offsets, sample)
    }
    return sorted(set(end_keys.values()))[:-1]


def _dedup_sort_order() -> list[Column]:
    return [col("merit").desc_nulls_last(), col("doc_id").asc_nulls_last()]


def _find_runs(ranged_df: DataFrame) -> DataFrame:
    """Number the runs of equal content in each range, setting ``head`` for runs at a boundary."""
    content_window = Window.partitionBy("range").orderBy(
        "content", *_dedup_sort_order()
    )
    flagged_df = ranged_df.withColumns(
        {
            "is_first": ~col("content").eqNullSafe(lag("content").over(content_window)),
            "place": row_number().over(content_window),
        }
    )
    is_first = col("is_first")
    projected_df = flagged_df.select(
        "row",
        "doc_id",
        "range",
        "place",
        "is_first",
        sha2("content", 256).alias("text_sha256"),
        when(is_first & col("may_continue"), struct("content", "merit")).alias("head"),
    )
    cumulative_window = Window.partitionBy("range").orderBy("place")
    run_window = Window.partitionBy("range", "run")
    return projected_df.withColumn(
        "run", count_if(is_first).over(cumulative_window)
    ).withColumns(
        {
            "keep_id": F.max(when(is_first, col("doc_id"))).over(run_window),
            "group_size": count("*").over(run_window),
        }
    )


def _merge_boundary_runs(runs_df: DataFrame) -> DataFrame:
    """Return the merged duplicate group (``whole``) for each run at a range boundary.

    Each range has two such runs.
    """
    boundary_runs_df = runs_df.filter(col("head").isNotNull()).select("*", "head.*")
    group_window = (
        Window.partitionBy("content")
        .orderBy(*_dedup_sort_order(), "range")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    merged_group = struct(
        first("doc_id").over(group_window).alias("keep_id"),
        F.sum("group_size").over(group_window).alias("group_size"),
        (first("range").over(group_window) == col("range")).alias("leads"),
    )
    return boundary_runs_df.select("range", "run", merged_group.alias("whole"))

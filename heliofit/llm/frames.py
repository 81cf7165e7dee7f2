"""Column expressions and DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    get,
    lit,
    sha2,
    shiftrightunsigned,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from heliofit.session import checkpoint

WHITESPACE = r"\x20\x09-\x0D"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_setting_lock = threading.Lock()


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_digest() -> Column:
    """Return the SHA-256 digest of a document's text, for use as a join key."""
    return unhex(sha2(text_or_empty(), 256))


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame) -> DataFrame:
    """Flatten ``row`` and append the other columns, which replace fields of the same name."""
    added_cols = [name for name in df.columns if name != "row"]
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in fields), *added_cols)


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    return unpack_row(
        docs.select(row_struct(), struct_col.alias("found")).select("row", "found.*")
    )


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and eagerly clean up its upstream shuffle files.

    A DataFrame captures the cleanup setting at creation, so the session config is restored
    immediately afterwards.
    """
    conf = df.sparkSession.conf
    with _setting_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, True)
        try:
            df = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)
    return checkpoint(df)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` for use in higher-order array functions.

    A plain column expression would be inlined and re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def constant(value: list | dict, data_type: str) -> Column:
    """Encode a large list or dict as a single literal, avoiding one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def count_at_most(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""
    steps = [1 << bit for bit in reversed(range(length.bit_length()))]

    def binary_search(target: Column) -> Column:
        def advance(acc: Column, step: Column) -> Column:
            return acc + when(
                get(sorted_array, acc + step - 1) <= target, step
            ).otherwise(0)

        return aggregate(constant(steps, "array<int>"), lit(0), advance)

    return let(value, binary_search)


def uniform(*cols: Column | str) -> Column:
    """Hash columns to a pseudo-random number in (0, 1) that is stable across task retries."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / float(1 << 52)


def sample_per_class(
    examples: DataFrame, class_sizes: Mapping[str, int], size: int
) -> DataFrame:
    """Sample up to ``size`` distinct rows per ``label``, deterministically by content hash.

    Each class is pre-filtered to slightly more than ``size`` rows during the scan, so only the
    sample is shuffled.
    """
    fractions = {label: 1.25 * size / n_rows for label, n_rows in class_sizes.items()}
    fraction = constant(fractions, "map<string, double>")[col("label").cast("string")]
    sample_key = uniform(*examples.columns)
    row_number = F.row_number().over(Window.partitionBy("label").orderBy(sample_key))
    sampled = (
        examples.filter(sample_key < fraction)
        .distinct()
        .withColumn("place", row_number)
    )
    return sampled.filter(col("place") <= size).drop("place")

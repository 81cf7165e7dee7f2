"""Mix sources to target weights using only built-in DataFrame functions.

Each source gets a word budget. All its documents are first repeated for as many full epochs as fit.
The remaining budget is filled by weighted sampling without replacement (Efraimidis and Spirakis,
"Weighted random sampling with a reservoir", 2006): each document gets an exponential sampling key
divided by its quality, and documents are selected in key order until their sizes fill the budget.

No task sorts an entire source. The prefix sum runs over coarse key buckets, then over the fine
buckets within the one that exhausts the budget, then over the documents in that fine bucket. This
yields one cutoff key per source to compare each document's key with, so text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    log2,
    nanvl,
    regexp_extract_all,
    row_number,
    size,
    spark_partition_id,
    struct,
    substr,
    try_divide,
    when,
)

from heliofit.llm.frames import (
    WHITESPACE,
    constant,
    let,
    uniform,
    row_struct,
    text_or_empty,
)
from heliofit.operators.joins import join_lookup, size_in_bytes
from heliofit.operators.ordering import number_presorted_rows
from heliofit.session import checkpoint, checkpoint_with_totals

# Buckets per doubling of the key. The largest fine bucket holds 1/60,000 of its source.
KEY_RESOLUTIONS = (16, 16 * 1024)
MIN_QUALITY = 1e-6


def word_variety(words: Column) -> Column:
    """Return Herdan's log type-token ratio, a quality weight that is low for repetitive text."""
    return log(size(array_distinct(words)) + 1) / log(size(words) + 2)


@dataclass(frozen=True)
class Mixture:
    """The result of :func:`plan_mixture`.

    Attributes:
        sources: one checkpointed row per source, with ``source_size``, ``target``, the number of
            full ``epochs``, and the ``cutoff`` key for the final partial epoch.
    """

    sources: DataFrame
    _drawn: DataFrame
    _stored_draws: DataFrame
    _source_bytes: int
    _splits_a_tie: bool

    def allotments(self) -> DataFrame:
        """Return each document's number of ``copies`` and their total word count, ``taken``."""
        taken = (col("copies") * col("size")).alias("taken")
        df = self._with_copies(self._stored_draws)
        return df.select(
            "doc_id", "size", "source_size", "target", taken, "source", "copies"
        )

    def documents(self) -> DataFrame:
        """Return the sampled documents unchanged, with one row per copy."""
        repeats = explode(array_repeat(lit(0), "copies"))
        return self._with_copies(self._drawn).select("row", repeats).select("row.*")

    def _with_copies(self, doc_keys: DataFrame) -> DataFrame:
        rows = join_lookup(
            doc_keys, self.sources, ["source_key"], lookup_bytes=self._source_bytes
        )
        ranked = rows.withColumn("position", lit(0))
        at_cutoff = (col("key") == col("cutoff")) & (col("size") > 0)
        if self._splits_a_tie:
            tied = rows.filter(at_cutoff).sortWithinPartitions("source_key")
            tied = tied.withColumn("run", spark_partition_id())
            tied = number_presorted_rows(tied, ["run"], ["source_key"]).drop(
                "run", "group_size"
            )
            ranked = ranked.filter(~at_cutoff).unionByName(tied)
        is_sampled = (col("key") < col("cutoff")) | (
            at_cutoff & (col("position") < col("taken_at_cutoff"))
        )
        copies = col("epochs") + is_sampled.cast("int")
        return ranked.withColumn("copies", when(col("size") > 0, copies).otherwise(0))


def plan_mixture(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    total_share: float = 1.0,
    max_epochs: int = 1,
    quality: Callable[[Column], Column] = word_variety,
    seed: int = 0,
) -> Mixture:
    """Compute the number of copies of each document so that each ``source`` meets its word target.

    Documents are never split, so a source misses its target by at most half a document. Null is
    treated as a separate source. Null or empty text has size 0 and is never sampled. Sampling keys
    depend only on seed, id and text, so results are deterministic under any partitioning. Duplicate
    rows share a key, and only as many of those at the cutoff are selected as the budget needs.
    Other columns are ignored regardless of their names, and empty input gives an empty mixture.

    Args:
        weights: a mapping from source to weight, with 0 for unlisted sources; or a sequence that is
            assigned round-robin to the sources in code point order, null last.
        total_share: the sum of all targets, as a fraction of the total word count.
        max_epochs: caps each target at this multiple of its source's size. The excess is
            redistributed to the other sources.
        quality: computes a document's sampling weight from its word array or from any column of
            ``docs``. Documents with a null or non-positive weight are sampled last.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, total_share, max_epochs) < 0:
        raise ValueError(
            "A mix needs weights, and no weight, share or limit may be negative"
        )

    def compute_size_and_key(words: Column) -> Column:
        weight = nanvl(quality(words).cast("double"), lit(0.0))
        weight = least(greatest(weight, lit(MIN_QUALITY)), lit(1 / MIN_QUALITY))
        key = -log(uniform(lit(seed), "doc_id", text_or_empty())) / weight
        return struct(size(words).cast("long").alias("size"), key.alias("key"))

    draw = let(
        regexp_extract_all(text_or_empty(), lit(f"[^{WHITESPACE}]+"), 0),
        compute_size_and_key,
    )
    source_key = coalesce(concat(lit("="), col("source").cast("string")), lit("null"))
    keyed_docs = docs.select(
        row_struct(), "doc_id", source_key.alias("source_key"), draw.alias("draw")
    )
    keyed_docs = keyed_docs.select("row", "doc_id", "source_key", "draw.*")
    doc_keys = checkpoint(keyed_docs.drop("row"))

    sizes = doc_keys.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = _with_targets(
        sizes.withColumn("weight", _source_weight(weights)), total_share, max_epochs
    )
    sources, n_bytes, _ = _materialise_sources(sources)
    for resolution in KEY_RESOLUTIONS:
        cell = floor(log2("key") * resolution)
        sources, n_bytes, _ = _materialise_sources(
            _narrow_key_ranges(sources, n_bytes, doc_keys, cell)
        )
    sources, n_bytes, needs_tiebreak = _materialise_sources(
        _narrow_key_ranges(sources, n_bytes, doc_keys, col("key"))
    )
    sources = sources.select(
        "source_key",
        when(col("source_key") != "null", substr("source_key", lit(2))).alias("source"),
        "source_size",
        "target",
        "epochs",
        col("low").alias("cutoff"),
        _rows_within_budget().alias("taken_at_cutoff"),
    )
    return Mixture(sources, keyed_docs, doc_keys, 2 * n_bytes, needs_tiebreak)


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    """Return each source's weight. Source keys are '=<name>', or 'null', which sorts last."""
    if isinstance(weights, Mapping):
        by_key = {
            "null" if name is None else f"={name}": weight
            for name, weight in weights.items()
        }
        return coalesce(
            constant(by_key, "map<string, double>")[col("source_key")], lit(0.0)
        )
    source_index = row_number().over(Window.orderBy("source_key")) - 1
    return constant(list(weights), "array<double>")[source_index % len(weights)]


def _with_targets(sizes: DataFrame, total_share: float, max_epochs: int) -> DataFrame:
    """Allocate word targets by weighted water-filling, capping each source at its epoch limit.

    Sources are ordered by when they saturate. Assuming all earlier sources are capped, the
    remaining words per unit of remaining weight give a candidate level. The highest candidate is
    the solution. The unpartitioned windows only process one row per source.
    """
    limit = col("source_size") * float(max_epochs)
    weight = col("weight")
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        try_divide(limit, weight).asc_nulls_last(), "source_key"
    )
    total = total_share * F.sum("source_size").over(global_window)
    remaining_words = total - (F.sum(limit).over(saturation_window) - limit)
    remaining_weight = F.sum(weight).over(global_window) - (
        F.sum(weight).over(saturation_window) - weight
    )
    candidates = sizes.withColumn(
        "level", when(weight > 0, try_divide(remaining_words, remaining_weight))
    )
    level = coalesce(F.max("level").over(global_window), lit(0.0))
    targets = candidates.withColumn("target", least(level * weight, limit))

    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    return targets.select(
        "source_key",
        "source_size",
        "target",
        epochs.alias("epochs"),
        greatest(col("target") - epochs * col("source_size"), lit(0.0)).alias("budget"),
        lit(0.0).alias("low"),
        lit(float("inf")).alias("high"),
        col("source_size").alias("words"),
        lit(0).alias("n_rows"),
    )


def _narrow_key_ranges(
    sources: DataFrame, n_bytes: int, doc_keys: DataFrame, cell: Column
) -> DataFrame:
    """Narrow each source's key range to the bucket (``cell``) that exhausts its budget."""
    source_cols = ["source_key", "source_size", "target", "epochs"]
    buckets = (
        join_lookup(doc_keys, sources, ["source_key"], lookup_bytes=n_bytes)
        .filter(col("key").between(col("low"), col("high")))
        .groupBy(*source_cols, "budget", cell.alias("cell"))
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("words"),
            count("*").alias("n_rows"),
        )
    )
    window = Window.partitionBy("source_key").orderBy("cell")
    remaining = col("budget") - (F.sum("words").over(window) - col("words"))
    buckets = buckets.withColumns(
        {"budget": remaining, "is_last": lead("cell").over(window).isNull()}
    )
    is_cutoff = (col("budget") >= 0) & ((col("budget") < col("words")) | col("is_last"))
    return buckets.filter(is_cutoff).drop("cell", "is_last")


def _rows_within_budget() -> Column:
    """Return the number of a bucket's equal-sized rows whose total is closest to the budget."""
    fraction = coalesce(try_divide("budget", "words"), lit(0.0))
    return F.round(fraction * col("n_rows")).cast("long")


def _materialise_sources(sources: DataFrame) -> tuple[DataFrame, int, bool]:
    needs_tiebreak = _rows_within_budget().between(1, col("n_rows") - 1)
    checkpointed, (n_bytes, n_tiebreaks) = checkpoint_with_totals(
        sources, size_in_bytes(sources), count_if(needs_tiebreak)
    )
    return checkpointed, n_bytes, n_tiebreaks > 0

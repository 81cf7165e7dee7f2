"""Remove boilerplate lines shared by many documents, such as menus, footers and cookie notices.

The first pass computes the document frequency of each distinct line hash. Each shard of hashes is
then built into a minimal perfect hash with fingerprint and count arrays. The second pass probes
these arrays and drops the common lines. The line text itself is never shuffled or joined.

If the measured index size is small enough, the index is broadcast to every task. Otherwise the line
hashes are shuffled to their shards, and the line numbers to drop are joined back to the documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
)

from heliofit.llm.batches import (
    as_bytes,
    chunks,
    from_blob,
    hash_spans,
    map_texts,
    lengths_to_offsets,
    owners,
    places,
    to_blob,
)
from heliofit.llm.frames import (
    constant,
    text_digest,
    unpack_row,
    row_struct,
    text_or_empty,
    with_struct_fields,
)
from heliofit.llm.perfect_hash import CountTable
from heliofit.operators.joins import fits_broadcast, join_lookup
from heliofit.session import checkpoint, checkpoint_with_totals

MIN_SHARDS = 4
KEYS_PER_SHARD = 500_000
PROBES_PER_REPLICA = 4_000_000

_CLEANED_SCHEMA = "text string, n_lines bigint, n_dropped bigint"


class LineIndex(NamedTuple):
    """A sharded index of line document frequencies, with its size.

    Attributes:
        shards: checkpointed rows of ``shard`` id and serialised count ``table``.
        replicas: the number of tasks each shard needs to serve the corpus's probes.
    """

    shards: DataFrame
    n_shards: int
    n_bytes: int
    replicas: list[int]


def index_lines(docs: DataFrame) -> LineIndex:
    """Build an index of each line's document frequency, reusable with any threshold.

    Lines are compared after trimming whitespace and ASCII lowercasing. Blank lines are ignored.
    Lines that occur in only one document are not stored, since a lookup miss already means rare.
    """

    def extract_distinct_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch["text"]):
                keys = _line_keys(pc.split_pattern(texts, "\n"))
                grouped = keys.group_by(
                    ["text_no", "hash", "fingerprint"], use_threads=False
                )
                yield from grouped.aggregate([]).select(
                    ["hash", "fingerprint"]
                ).to_batches()

    def build_shard(lines: pa.Table) -> pa.Table:
        hashes, fingerprints, counts, _ = map(np.asarray, lines.columns)
        table = to_blob(CountTable.build(hashes, fingerprints, counts))
        return pa.table(
            {"shard": lines["shard"][:1], "table": [table], "load": [counts.sum()]}
        )

    singletons = Observation()
    counts = (
        docs.select(text_or_empty().alias("text"))
        .mapInArrow(extract_distinct_keys, "hash bigint, fingerprint bigint")
        .groupBy("hash", "fingerprint")
        .count()
        .observe(singletons, count_if(col("count") == 1).alias("n_lines"))
    )
    repeated, (n_keys,) = checkpoint_with_totals(counts.filter("count > 1"), count("*"))
    n_shards = max(MIN_SHARDS, math.ceil(n_keys / KEYS_PER_SHARD))
    shards = checkpoint(
        repeated.withColumn("shard", _shard_id(n_shards))
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(build_shard, "shard int, table binary, load bigint")
    )
    # Lines missing from the index also probe the shards, and usually make up most of the load.
    n_bytes = 0
    replicas = [1] * n_shards
    misses = singletons.get["n_lines"] / n_shards
    for shard, size, load in shards.select(
        "shard", octet_length("table"), "load"
    ).collect():
        n_bytes += size
        replicas[shard] = math.ceil((load + misses) / PROBES_PER_REPLICA)
    return LineIndex(shards.drop("load"), n_shards, n_bytes, replicas)


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, index: LineIndex | None = None
) -> DataFrame:
    """Remove lines that occur in at least ``min_documents`` documents from every ``text``.

    Adds ``n_lines`` (counted before removal) and ``n_dropped``. Text is split on line feeds, and
    the remaining lines keep their content and order. Blank lines are always kept. Null or empty
    text counts as one blank line and is returned empty, as is text whose lines are all removed; no
    rows are dropped. A line counts once per document, and duplicate rows count as separate
    documents. Ids are ignored. Existing columns with an output column's name are overwritten, and
    empty input gives empty output.

    Args:
        index: the line counts to use, possibly from another corpus. Built from ``docs`` by default.
    """
    if min_documents < 2:
        raise ValueError(
            f"A common line is in at least two documents, not {min_documents}"
        )
    index = index or index_lines(docs)
    if fits_broadcast(index.n_bytes):
        return _probe_broadcast_index(docs, index, min_documents)
    return _probe_sharded_index(docs, index, min_documents)


def _probe_broadcast_index(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    tables = {
        row.shard: CountTable(*from_blob(row.table)) for row in index.shards.collect()
    }
    n_shards = index.n_shards

    def find_common_lines(lines: pa.ListArray) -> np.ndarray:
        keys = _line_keys(lines)
        text_no, line_no, hashes, fingerprints = map(np.asarray, keys.columns)
        counts = np.zeros(len(keys), np.int64)
        for shard, table in tables.items():
            in_shard = hashes % n_shards == shard
            counts[in_shard] = table.probe(hashes[in_shard], fingerprints[in_shard])
        return (lines.offsets.to_numpy()[text_no] + line_no)[counts >= min_documents]

    cleaned = map_texts(
        text_or_empty(),
        lambda texts: _remove_lines(texts, find_common_lines),
        _CLEANED_SCHEMA,
    )
    return with_struct_fields(docs, cleaned)


def _probe_sharded_index(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Drop common lines via a shuffle, salting probes across shard replicas to spread hot keys."""

    def build_probes(texts: pa.Array) -> pa.Array:
        keys = _line_keys(pc.split_pattern(texts, "\n"))
        offsets = np.searchsorted(keys["text_no"], np.arange(len(texts) + 1))
        fields = [column.combine_chunks() for column in keys.columns[1:]]
        probes = pa.StructArray.from_arrays(fields, keys.column_names[1:])
        return pa.ListArray.from_arrays(offsets, probes)

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the lines to drop. The first row is the shard replica; the rest are its probes."""
        table = None
        for batch in batches:
            if batch["table"][0].is_valid:
                table = CountTable(*from_blob(batch["table"][0].as_py()))
                batch = batch[1:]
            if table:
                counts = table.probe(
                    batch["hash"].to_numpy(), batch["fingerprint"].to_numpy()
                )
                yield batch.select(["digest", "line_no"]).filter(
                    counts >= min_documents
                )

    def drop_lines(texts: pa.Array, line_nos: pa.Array) -> pa.Array:
        text_no, line_no = map(
            np.asarray, (line_nos.value_parent_indices(), line_nos.flatten())
        )
        return _remove_lines(
            texts, lambda lines: lines.offsets.to_numpy()[text_no] + line_no
        )

    rows = docs.select(
        row_struct(), text_or_empty().alias("text"), text_digest().alias("digest")
    )
    probe_schema = "array<struct<line_no bigint, hash bigint, fingerprint bigint>>"
    probes = rows.select(
        "digest", inline(map_texts(col("text"), build_probes, probe_schema))
    )
    probes = probes.withColumn("shard", _shard_id(index.n_shards))
    n_replicas = get(constant(index.replicas, "array<int>"), "shard")
    first_replica = get(
        constant(lengths_to_offsets(index.replicas).tolist(), "array<int>"), "shard"
    )
    replicas = index.shards.withColumn(
        "salt", explode(sequence(lit(0), n_replicas - 1))
    )
    to_drop = (
        probes.withColumn("salt", pmod(spark_partition_id(), n_replicas))
        .unionByName(replicas, allowMissingColumns=True)
        .repartitionById(sum(index.replicas), first_replica + col("salt"))
        .sortWithinPartitions(col("table").isNull())
        .mapInArrow(probe_partition, "digest binary, line_no bigint")
        .groupBy("digest")
        .agg(collect_set("line_no").alias("listed"))
    )
    cleaned = arrow_udf(drop_lines, _CLEANED_SCHEMA)("text", "listed").alias("cleaned")
    rows = join_lookup(rows, to_drop, ["digest"], "left")
    return unpack_row(rows.select("row", cleaned).select("row", "cleaned.*"))


def _shard_id(n_shards: int) -> Column:
    return pmod("hash", n_shards).cast("int")


def _line_keys(lines: pa.ListArray) -> pa.Table:
    """Return ``text_no``, ``line_no``, ``hash`` and ``fingerprint`` for each non-blank line."""
    data, offsets = as_bytes(pc.ascii_lower(pc.ascii_trim_whitespace(lines.values)))
    non_blank = np.flatnonzero(np.diff(offsets))
    hashes = [
        hash_spans(data, offsets[non_blank], offsets[non_blank + 1], seed)
        for seed in (1, 2)
    ]
    indices = [
        index_fn(lines.offsets.to_numpy())[non_blank] for index_fn in (owners, places)
    ]
    columns = [*indices, *(values.view(np.int64) for values in hashes)]
    return pa.table(columns, ["text_no", "line_no", "hash", "fingerprint"])


def _remove_lines(
    texts: pa.Array, selector: Callable[[pa.ListArray], np.ndarray]
) -> pa.Array:
    """Remove the lines whose indices in the flattened line array are returned by ``selector``."""
    lines = pc.split_pattern(texts, "\n")
    keep_mask = np.ones(len(lines.values), bool)
    keep_mask[selector(lines)] = False
    old_offsets = lines.offsets.to_numpy().astype(np.int64)
    new_offsets = lengths_to_offsets(keep_mask)[old_offsets]
    filtered_lines = pa.ListArray.from_arrays(
        new_offsets, lines.values.filter(keep_mask)
    )
    joined = pc.binary_join(filtered_lines, pa.scalar("\n", texts.type))
    counts = map(pa.array, (np.diff(old_offsets), np.diff(old_offsets - new_offsets)))
    return pa.StructArray.from_arrays(
        [joined, *counts], ["text", "n_lines", "n_dropped"]
    )

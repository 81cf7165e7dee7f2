"""An exact self-join of documents on the Jaccard similarity of their word shingles.

It follows Deng et al., "An efficient partition based method for exact set similarity joins", 2015.
If two sets differ in at most h shingles, and h + 1 *probes* are allocated to their segments, some
segment differs in fewer shingles than it has probes. One probe of a segment finds exact matches in
the inverted index. Two also find segments that differ by one shingle, through the one-deletion
neighbourhoods of either side. Each set allocates its probes to the shortest posting lists.

1. A set with h + 1 unique segments has a zero-cost allocation that yields no candidates. Most texts
   are pruned here, before any neighbourhood is built.
2. The remaining sets are indexed, and their probes are allocated by actual posting list length.
3. Each posting list is assigned to the bucket of its best-connected member. Similar texts share
   many posting lists but few buckets, so they are shuffled and compared only a few times.
4. Candidates are verified on the shingles themselves. The 64-bit hashes only generate candidates.
   A collision can drop the edges of about one text in a billion, in a corpus of ten billion.

Exact duplicates are a single node throughout, and no step enumerates all pairs in a group.
Aggregates are checkpointed before they are joined back to their rows. Both sides are then plain
shuffles, so adaptive query execution can split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bit_or,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    desc,
    inline,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    struct,
    when,
    xxhash64,
)

from heliofit.llm.batches import chunks, map_texts, owners, places
from heliofit.llm.frames import (
    checkpoint_and_free_shuffles,
    text_digest,
    uniform,
    unpack_row,
    row_struct,
    text_or_empty,
)
from heliofit.llm.segments import BandAssignments, Similarity
from heliofit.llm.verification import find_similar_edges, find_similar_components
from heliofit.operators.joins import join_lookup


def find_components(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``copy_of``.

    ``component_id`` is the smallest id in the connected component of similar texts, and ``copy_of``
    the smallest id with identical text. A text that is null, empty or has no words matches nothing,
    not even its duplicates, and gets its own id in both. Repeated rows count as exact duplicates.
    Rows with a null id are included, but a group's id is null only if it has no other. Texts are
    compared in full, and the threshold is inclusive. Existing output columns are overwritten, and
    empty input gives empty output.
    """

    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(similarity.hashed_sets(texts)[1]))

    n_shingles = map_texts(text_or_empty(), count_shingles, "bigint").alias(
        "n_shingles"
    )
    rows = _with_components(docs, similarity, n_shingles)
    id_cols = (
        coalesce(name, "doc_id").alias(name) for name in ("component_id", "copy_of")
    )
    return unpack_row(rows.select("row", "n_shingles", *id_cols))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one row per component: the one with the smallest id, even if it is repeated."""
    rows = _with_components(docs, similarity)
    first_row = min_by("row", struct(col("doc_id").isNull(), "doc_id", "digest")).alias(
        "row"
    )
    deduped = rows.filter(col("root").isNotNull()).groupBy("root").agg(first_row)
    return (
        rows.filter(col("root").isNull()).select("row.*").union(deduped.select("row.*"))
    )


def find_pairs(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``similarity`` for each similar pair of distinct texts.

    A text is identified by its smallest id, the ``copy_of`` of :func:`find_components`. Unlike
    components, this result grows quadratically with the size of a near-duplicate group.
    """
    texts = _find_candidates(docs, similarity)
    edges = find_similar_edges(
        _assign_candidate_buckets(texts, similarity), texts, similarity
    )
    ids = texts.select("node", "copy_of")
    pairs = edges.join(ids, "node").join(ids.toDF("other", "other_id"), "other")
    id_pair = array_sort(array("copy_of", "other_id"))
    return pairs.select(
        id_pair[0].alias("doc_id"), id_pair[1].alias("other_id"), "similarity"
    )


def _with_components(
    docs: DataFrame, similarity: Similarity, *extra_cols: Column
) -> DataFrame:
    """Return row structs with ``root``, ``component_id`` and ``copy_of``, null for pruned texts."""
    texts = _find_candidates(docs, similarity)
    roots = find_similar_components(
        _assign_candidate_buckets(texts, similarity), texts, similarity
    )
    nodes = texts.join(roots, "node", "left")
    nodes = checkpoint_and_free_shuffles(
        nodes.select("digest", "copy_of", coalesce("root", "node").alias("root"))
    )
    component_ids = checkpoint_and_free_shuffles(
        nodes.groupBy("root").agg(F.min("copy_of").alias("component_id"))
    )
    lookup = nodes.join(component_ids, "root").select(
        "digest", "root", "component_id", "copy_of"
    )
    rows = docs.select(
        row_struct(), "doc_id", text_digest().alias("digest"), *extra_cols
    )
    return join_lookup(rows, lookup, ["digest"], "left")


def _iter_band_assignments(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[tuple[dict[str, np.ndarray], BandAssignments]]:
    """Yield each chunk's non-text columns (one value per assignment) and its band assignments."""
    for batch in batches:
        remaining = batch.drop_columns("text")
        for texts in chunks(batch["text"]):
            assignments = similarity.place(texts)
            aligned, remaining = (
                remaining.take(assignments.text_no),
                remaining[len(texts) :],
            )
            yield {
                name: aligned[name].to_numpy() for name in aligned.column_names
            }, assignments


def _find_candidates(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the distinct texts that have exact duplicates or may have near duplicates.

    The result is checkpointed, with a unique ``node`` id per text. ``bands`` is a bitmask: 1 if
    matches are possible in the text's own band, and 2 if they are possible in the band below.
    """

    def emit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit a row per segment, plus one per assignment with its limit on unique segments."""
        for columns, assignments in _iter_band_assignments(batches, similarity):
            owner = columns["key"] << 1 | assignments.is_guest
            segments = assignments.signatures, owner[owners(assignments.offsets)]
            signature, owner_ids = (np.concatenate([part, owner]) for part in segments)
            limit = np.concatenate(
                [np.full(len(assignments.signatures), -1), assignments.to_any]
            )
            yield pa.record_batch(
                [signature, owner_ids, limit], ["signature", "owner", "allowed"]
            )

    key = shiftright(xxhash64(text_or_empty()), 1).alias("key")
    rows = docs.select("doc_id", key, text_or_empty().alias("text"))
    is_assignment = col("allowed") >= 0
    assignment_stats = (
        rows.drop("doc_id")
        .mapInArrow(emit_segments, "signature bigint, owner bigint, allowed bigint")
        .groupBy("signature", "allowed")
        .agg(
            F.min("owner").alias("owner"),
            F.max("owner").alias("last"),
            count("*").alias("n"),
        )
        .filter("owner = last")
        .groupBy("owner")
        .agg(
            F.sum(when(is_assignment, col("n"))).alias("n_copies"),
            (count_if(~is_assignment) <= F.max("allowed")).alias("is_open"),
        )
    )
    band_bit = when(col("is_open"), col("owner").bitwiseAND(1) + 1).otherwise(0)
    candidate_keys = (
        assignment_stats.filter("is_open OR n_copies > 1")
        .groupBy(shiftright("owner", 1).alias("key"))
        .agg(bit_or(band_bit).alias("bands"))
    )
    texts = (
        join_lookup(rows, checkpoint_and_free_shuffles(candidate_keys), ["key"])
        .groupBy("text", "bands")
        .agg(F.min("doc_id").alias("copy_of"))
    )
    nodes = texts.withColumns(
        {"digest": text_digest(), "node": monotonically_increasing_id()}
    )
    return checkpoint_and_free_shuffles(nodes)


def _find_shared_segments(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return shared segments and one-deletion variants, with their posting list lengths."""

    def emit_index_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns, assignments in _iter_band_assignments(batches, similarity):
            n_segments = len(assignments.signatures)
            segment_idx = np.concatenate([np.arange(n_segments), assignments.cells])
            assignment_idx = owners(assignments.offsets)[segment_idx]
            entries = {
                "signature": np.concatenate(
                    [assignments.signatures, assignments.one_deletions()]
                ),
                "segment": places(assignments.offsets)[segment_idx],
                "is_whole": np.arange(len(segment_idx)) < n_segments,
                "node": columns["node"][assignment_idx],
                "is_guest": (assignments.is_guest == 1)[assignment_idx],
                "n_spare": (
                    2 * np.diff(assignments.offsets) - assignments.to_smaller - 1
                )[assignment_idx],
            }
            is_candidate = columns["bands"] & (assignments.is_guest + 1) > 0
            yield pa.record_batch(entries).filter(is_candidate[assignment_idx])

    entries = (
        texts.filter("bands > 0")
        .select("node", "bands", "text")
        .mapInArrow(
            emit_index_entries,
            "signature bigint, segment bigint, is_whole boolean, "
            "node bigint, is_guest boolean, n_spare bigint",
        )
    )
    is_whole = col("is_whole")
    is_indexed = ~col("is_guest")
    list_lengths = entries.groupBy("signature").agg(
        count_if(is_indexed & is_whole).alias("n_whole"),
        count_if(is_indexed & ~is_whole).alias("n_shortened"),
        ((count("*") > 1) & bool_or(is_whole)).alias("is_shared"),
    )
    return entries.join(
        checkpoint_and_free_shuffles(
            list_lengths.filter("is_shared").drop("is_shared")
        ),
        "signature",
    )


def _assign_posting_lists(entries: DataFrame) -> DataFrame:
    """Return each posting ``list`` that a ``node`` probes or is indexed in, with its ``reach``.

    ``reach`` measures a node's connectivity: the total length of its posting lists, plus a
    fractional tie-breaker.
    """
    is_whole = col("is_whole")
    is_guest = col("is_guest")
    segment_key = col("signature")
    deletion_key = bitwise_not("signature")

    def make_op(probe_level: int, key: Column, cost: Column) -> Column:
        return struct(
            lit(probe_level).alias("look"), key.alias("list"), cost.alias("cost")
        )

    insert = make_op(
        0, when(is_whole, segment_key).otherwise(deletion_key), lit(0).cast("long")
    )
    probe_exact = make_op(1, segment_key, col("n_whole") - (~is_guest).cast("int"))
    probe_longer = make_op(2, deletion_key, col("n_shortened"))
    probe_shorter = make_op(2, segment_key, col("n_whole"))
    segment_ops = array(insert, probe_exact, probe_longer)
    deletion_ops = array(insert, probe_shorter)
    index_ops = inline(when(is_whole, segment_ops).otherwise(deletion_ops))
    connectivity = F.sum(when(is_whole, col("n_whole")).otherwise(0)).over(
        Window.partitionBy("node")
    )

    # A set can skip n_spare of its possible probes, so drop the most expensive. The cost of a
    # segment's second probe includes the first, so the second is never selected on its own.
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy("node", "is_guest", "segment").orderBy("look")
    )
    cost_desc_window = Window.partitionBy("node", "is_guest").orderBy(
        desc("price"), desc("look"), "segment"
    )
    return (
        entries.withColumn("reach", connectivity + uniform("node"))
        .select("node", "is_guest", "segment", "n_spare", "reach", index_ops)
        .withColumn("price", cumulative_cost)
        .filter("IF(look = 0, NOT is_guest, price > 0)")
        .withColumn("place", dense_rank().over(cost_desc_window))
        .filter("look = 0 OR place > n_spare AND cost > 0")
        .selectExpr("list", "node", "reach", "look > 0 AS is_probe")
    )


def _assign_candidate_buckets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per candidate bucket (``meeting``) and ``node``.

    Each row holds the bucket's posting lists that the node ``probes`` and is ``listed`` in.
    """
    postings = checkpoint_and_free_shuffles(
        _assign_posting_lists(_find_shared_segments(texts, similarity))
    )
    list_buckets = postings.groupBy("list").agg(
        max_by("node", "reach").alias("meeting"), bool_or("is_probe").alias("is_probed")
    )
    bucket_members = (
        postings.join(
            checkpoint_and_free_shuffles(
                list_buckets.filter("is_probed").drop("is_probed")
            ),
            "list",
        )
        .groupBy("node", "meeting")
        .agg(
            collect_list(when(col("is_probe"), col("list"))).alias("probes"),
            collect_list(when(~col("is_probe"), col("list"))).alias("listed"),
        )
    )
    sizes = texts.select("node", octet_length("text").alias("n_bytes"))
    return checkpoint_and_free_shuffles(bucket_members.join(sizes, "node"))

"""Binned storage for large training sets: one byte per value, in one dataset shared by all fits."""

from __future__ import annotations

import math
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, pmod, xxhash64
from pyspark.sql.types import IntegralType

from heliofit.functions.histograms import (
    BLOCK_SCHEMA,
    CODES_SCHEMA,
    PACKED_ROWS_SCHEMA,
    BinEncoding,
    Residual,
    HistogramSpec,
    iter_blocks,
    to_encoded_rows,
    join_labels,
    accumulator_shape,
    compute_histograms,
    to_blocks,
    pack_by_partition,
    encode_batches,
)
from heliofit.functions.sql import array_of, number, quoted
from heliofit.functions.trees import FlatTree
from heliofit.models.model import ROOT, Model, Tree
from heliofit.models.predict import TreePacker
from heliofit.operators.ordering import fold_from_boundaries
from heliofit.schema import LABEL
from heliofit.session import checkpoint
from heliofit.sources.files import exists, join, write_json_atomic, read_json

# Bin thresholds are estimated from a sample about the size of Spark ML's, then applied to all rows.
THRESHOLD_SAMPLE_ROWS = 10_000
BLOCK_VALUES = 2_000_000
# Limit on the histogram cells (16 bytes each) a task holds during a scan and sends to the driver.
SUMS_PER_SCAN = 3_000_000

# Training inputs are clipped to a finite range. Nulls map to the lower bound, so they go left at
# every split, as they do at prediction time.
_CLIP_LIMIT = 1e300
_METADATA_FILE = "bins.json"


def finite_inputs(columns: Mapping[str, str]) -> list[str]:
    """Return one SQL expression per column that clips it to a finite range for training."""
    return [
        f"least(greatest({quoted(column)}, {number(-_CLIP_LIMIT)}), {number(_CLIP_LIMIT)})"
        for column in columns.values()
    ]


class Binner:
    """Bins rows lazily and caches the result for later fits."""

    def __init__(self, make_copy: Callable[[int], BinnedRows]):
        self._make_copy = make_copy
        self._copies: dict[int, BinnedRows] = {}
        self._lock = threading.Lock()

    def binned(self, n_bins: int) -> BinnedRows:
        """Return the rows binned into at most ``n_bins`` bins per column."""
        with self._lock:
            if n_bins not in self._copies:
                self._copies[n_bins] = self._make_copy(n_bins)
            return self._copies[n_bins]

    def select(self, columns: Mapping[str, str]) -> Binner:
        """Return a binner for a subset of the columns that reuses this binner's cached bins."""
        return Binner(lambda n_bins: self.binned(n_bins).select(columns))


@dataclass(frozen=True)
class PartitionLayout:
    """Hash-partitions training rows by id, adds labels and folds, and sorts each partition."""

    labels: DataFrame
    fold_starts: Sequence[int]
    n_partitions: int

    def rows(self, features: DataFrame) -> DataFrame:
        """Attach the label and ``fold`` to each row by ``row_id``, dropping unlabelled rows."""
        # Use a union and a window, because a join would choose its own partition count.
        unioned = features.drop(LABEL).unionByName(
            self.labels, allowMissingColumns=True
        )
        return (
            unioned.repartition(self.n_partitions, "row_id")
            .withColumn("_label", F.max(LABEL).over(Window.partitionBy("row_id")))
            .filter(isnull(LABEL) & isnotnull("_label"))
            .drop(LABEL)
            .withColumnRenamed("_label", LABEL)
            .sortWithinPartitions("row_id")
            .withColumn("fold", fold_from_boundaries(self.fold_starts))
        )

    def blocks(
        self, features: DataFrame, thresholds: np.ndarray, rows_per_block: int
    ) -> DataFrame:
        """Return :meth:`rows` as binned blocks, from integer ``row_id`` and non-constant ``inputs``.

        Bin codes and labels are shuffled in packed batches to avoid a row-level sort and join.
        """
        encoding = BinEncoding(thresholds)
        fold_starts = self.fold_starts
        partition = pmod(F.hash("row_id"), lit(self.n_partitions)).alias("partition")

        def pack_codes(batches):
            return pack_by_partition(
                (batch, codes.T) for batch, codes in encode_batches(batches, thresholds)
            )

        def pack_labels(batches):
            return pack_by_partition(
                (batch.select([0, 1]), batch[2].to_numpy()) for batch in batches
            )

        def build_blocks(batches):
            return to_blocks(
                join_labels(batches, encoding, fold_starts), rows_per_block
            )

        # Cast to a common id type; ids of different types would hash to different partitions.
        id_type = (
            features.select("row_id")
            .union(self.labels.select("row_id"))
            .schema[0]
            .dataType
        )
        labels, codes = (
            df.withColumn("row_id", col("row_id").cast(id_type))
            .select("row_id", partition, payload)
            .mapInArrow(pack_fn, PACKED_ROWS_SCHEMA)
            .withColumn("has_codes", lit(pack_fn is pack_codes))
            for df, payload, pack_fn in (
                (self.labels, col(LABEL).cast("double"), pack_labels),
                (features, "inputs", pack_codes),
            )
        )
        shuffled = codes.union(labels).repartition(
            self.n_partitions, col("first_id").cast(id_type)
        )
        return shuffled.sortWithinPartitions("has_codes").mapInArrow(
            build_blocks, BLOCK_SCHEMA
        )


def bin_rows(
    features: DataFrame,
    layout: PartitionLayout | None,
    columns: Mapping[str, str],
    n_rows: int,
    n_bins: int,
) -> BinnedRows:
    """Bin features map-side, so that only bin codes are shuffled and stored.

    Args:
        layout: None if ``features`` already has labels and folds and is in training order.
    """
    if n_bins < 2:
        raise ValueError(f"A split needs at least two bins, not {n_bins}")
    inputs_sql = f"{array_of(finite_inputs(columns), 'DOUBLE')} AS inputs"
    in_sample = pmod(xxhash64("row_id"), lit(n_rows)) < max(
        THRESHOLD_SAMPLE_ROWS, n_bins**2
    )
    rows = layout.rows(features) if layout else features
    sample = np.vstack(rows.filter(in_sample).selectExpr(inputs_sql).collect())
    thresholds = np.array([_thresholds(values, n_bins) for values in sample.T])

    encoding = BinEncoding(thresholds)
    names = list(columns.values())
    rows_per_block = _rows_per_block(columns)
    varying_sql = array_of(
        (quoted(names[index]) for index in encoding.varying), "DOUBLE"
    )
    if layout and isinstance(rows.schema["row_id"].dataType, IntegralType):
        inputs = features.selectExpr("row_id", f"{varying_sql} AS inputs")
        blocks = layout.blocks(inputs, thresholds, rows_per_block)
    else:
        blocks = rows.selectExpr(
            "row_id", "fold", LABEL, f"{varying_sql} AS inputs"
        ).mapInArrow(
            lambda batches: to_blocks(
                to_encoded_rows(encode_batches(batches, thresholds)), rows_per_block
            ),
            BLOCK_SCHEMA,
        )
    return BinnedRows(checkpoint(blocks), columns, thresholds)


@dataclass(frozen=True)
class BinnedRows:
    """Binned rows stored in ``blocks``.

    A value's bin index is the number of its column's ``thresholds`` that are below it.
    """

    blocks: DataFrame
    columns: Mapping[str, str]
    thresholds: np.ndarray

    @property
    def n_bins(self) -> int:
        """The number of bins per column. Low-cardinality columns leave some empty."""
        return self.thresholds.shape[1] + 1

    @cached_property
    def coding(self) -> BinEncoding:
        """The encoding used to store bin indices in the blocks."""
        return BinEncoding(self.thresholds)

    def select(self, columns: Mapping[str, str]) -> BinnedRows:
        """Project the blocks onto a subset of the columns without rereading the raw values."""
        index_by_feature = {
            feature: index for index, feature in enumerate(self.columns)
        }
        indices = [index_by_feature[feature] for feature in columns]
        thresholds = self.thresholds[indices]
        rows_per_block = _rows_per_block(columns)
        old_encoding = self.coding
        new_encoding = BinEncoding(thresholds)

        def reencode(batches):
            rows = (
                block.recoded(indices, new_encoding)
                for block in iter_blocks(batches, old_encoding)
            )
            return to_blocks(rows, rows_per_block)

        blocks = self.blocks.mapInArrow(reencode, BLOCK_SCHEMA)
        return BinnedRows(checkpoint(blocks), columns, thresholds)

    def save(self, folder: str) -> None:
        """Write the blocks to a unique subfolder, then commit them by writing the metadata file."""
        metadata = {"blocks": uuid.uuid4().hex, "thresholds": self.thresholds.tolist()}
        writer = self.blocks.write.option("parquet.enable.dictionary", False)
        writer.parquet(join(folder, metadata["blocks"]))
        with suppress(FileExistsError):
            write_json_atomic(
                self.blocks.sparkSession, join(folder, _METADATA_FILE), metadata
            )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, columns: Mapping[str, str]
    ) -> BinnedRows | None:
        """Load the blocks committed by :meth:`save`, if any. Block order is not guaranteed."""
        if not exists(spark, join(folder, _METADATA_FILE)):
            return None
        metadata = read_json(spark, join(folder, _METADATA_FILE))
        blocks = spark.read.schema(BLOCK_SCHEMA).parquet(
            join(folder, metadata["blocks"])
        )
        return cls(blocks, columns, np.array(metadata["thresholds"]))

    def cut_at(self, fold_starts: Sequence[int], n_partitions: int) -> BinnedRows:
        """Rebuild the blocks for new folds, given the starting id of each fold after the first.

        Rows were hash-partitioned by id into ``n_partitions``, so repartitioning on ``first_id``
        returns each block to its original partition.
        """
        encoding = self.coding
        rows_per_block = _rows_per_block(self.columns)

        def reassign_folds(batches):
            rows = (
                block.refolded(fold_starts) for block in iter_blocks(batches, encoding)
            )
            return to_blocks(rows, rows_per_block)

        shuffled = self.blocks.repartition(
            n_partitions, "first_id"
        ).sortWithinPartitions("first_id")
        return replace(
            self, blocks=checkpoint(shuffled.mapInArrow(reassign_folds, BLOCK_SCHEMA))
        )

    def decides(self, model: Model) -> bool:
        """Check that bins suffice to score a model: no linear weights, all splits on bin edges."""
        bin_edges = dict(zip(self.columns, map(set, self.thresholds.tolist())))
        return not model.weights and all(
            feature is None
            or (threshold < math.inf and threshold in bin_edges.get(feature, ()))
            for tree in model.trees.values()
            for feature, threshold, _ in tree.values()
        )

    def predictions(self, models_by_column: Mapping[str, Sequence[Model]]) -> DataFrame:
        """Compute :meth:`TrainingSet.predictions` for models that satisfy :meth:`decides`."""

        def pack_model(model: Model) -> tuple[float, list[FlatTree]]:
            trees = [
                self.pack(tree)[0] for tree in model.trees.values() if ROOT in tree
            ]
            return model.base_score, trees

        encoding = self.coding
        names = ["row_id", "fold", LABEL, *models_by_column]
        packed_models = [
            list(map(pack_model, models)) for models in models_by_column.values()
        ]

        def predict(batches):
            for block in iter_blocks(batches, encoding):
                fold_models = (
                    models[block.fold if len(models) > 1 else 0]
                    for models in packed_models
                )
                predicted = (block.predict(*model) for model in fold_models)
                yield pa.record_batch([*block.labelled_rows(), *predicted], names=names)

        schema = ", ".join(
            ["row_id bigint, fold int", *(f"{name} double" for name in names[2:])]
        )
        return self.blocks.mapInArrow(predict, schema)

    def pack(self, tree: Tree) -> tuple[FlatTree, list[int]]:
        """Return a flattened tree that splits on bin indices, and its terminal node numbers."""
        packer = TreePacker(self.columns)
        flat, terminal_nodes = packer.pack(tree)
        index_by_column = {
            quoted(column): index for index, column in enumerate(self.columns.values())
        }
        input_indices = [index_by_column[column] for column in packer.inputs]
        for split in np.flatnonzero(flat.threshold < np.inf):
            flat.input[split] = column = input_indices[flat.input[split]]
            flat.threshold[split] = self.thresholds[column].searchsorted(
                flat.threshold[split]
            )
        return flat, terminal_nodes

    @contextmanager
    def cached(self) -> Iterator[BinnedRows]:
        """Persist the blocks' codes and labels in executor memory or on disk between scans.

        Partitions lost with an executor are reread from the stored blocks.
        """
        n_tasks = self.blocks.sparkSession.sparkContext.defaultParallelism
        blocks = self.blocks.drop("ids").coalesce(n_tasks).persist()
        try:
            yield replace(self, blocks=blocks)
        finally:
            blocks.unpersist()

    def sums(self, specs: Sequence[HistogramSpec]) -> Iterator[np.ndarray]:
        """Yield each spec's histogram, indexed by column, terminal node and bin.

        Specs are grouped into as few scans as task memory allows.
        """
        group: list[HistogramSpec] = []
        for spec in specs:
            if group and sum(map(self._n_sums, [*group, spec])) > SUMS_PER_SCAN:
                yield from self._scan(group)
                group = []
            group.append(spec)
        yield from self._scan(group)

    def with_residuals(self, residuals: Mapping[str, Residual]) -> BinnedRows:
        """Checkpoint only the blocks' codes and the given residual columns, for later scans."""
        encoding = self.coding
        n_base_columns = len(CODES_SCHEMA.split(","))

        def add_residuals(batches):
            for block in iter_blocks(batches, encoding):
                row = block.row.select(range(n_base_columns))
                for name, values in zip(
                    residuals, block.residuals(list(residuals.values()))
                ):
                    row = row.append_column(name, pa.array([values.tobytes()]))
                yield row

        schema = ", ".join([CODES_SCHEMA, *(f"{name} binary" for name in residuals)])
        return replace(
            self, blocks=checkpoint(self.blocks.mapInArrow(add_residuals, schema))
        )

    def _shape(self, spec: HistogramSpec) -> tuple[int, int, int]:
        n_codes, n_bins = (self.coding.n_codes, self.n_bins) if spec.by_bin else (1, 1)
        return n_codes, len(spec.ends), n_bins

    def _n_sums(self, spec: HistogramSpec) -> int:
        return math.prod(accumulator_shape(spec, self.coding))

    def _scan(self, specs: Sequence[HistogramSpec]) -> Iterator[np.ndarray]:
        encoding = self.coding
        shapes = list(map(self._shape, specs))

        def aggregate_partition(batches):
            partials = [
                sums.tobytes() for sums in compute_histograms(batches, specs, encoding)
            ]
            yield pa.record_batch({"part": np.arange(len(partials)), "sums": partials})

        def merge_partials(partials: pa.Table) -> pa.Table:
            total = sum(
                np.frombuffer(payload.as_buffer(), complex)
                for payload in partials["sums"]
            )
            return pa.table({"part": partials["part"][:1], "sums": [total.tobytes()]})

        n_tasks = self.blocks.sparkSession.sparkContext.defaultParallelism
        residual_columns = dict.fromkeys(spec.residual.column for spec in specs)
        blocks = self.blocks.selectExpr(
            "first_id", "fold", "n_rows", "codes", *residual_columns
        )
        partials = blocks.coalesce(n_tasks).mapInArrow(
            aggregate_partition, "part bigint, sums binary"
        )
        if n_tasks * sum(map(math.prod, shapes)) > SUMS_PER_SCAN:
            partials = partials.repartition(n_tasks, "part")
            partials = partials.groupBy("part").applyInArrow(
                merge_partials, partials.schema
            )
        histograms = [np.zeros(shape, complex) for shape in shapes]
        flat_views = [
            view.reshape(-1) for histogram in histograms for view in histogram
        ]
        for part, payload in partials.collect():
            flat_views[part] += np.frombuffer(payload, complex)
        for spec, histogram in zip(specs, histograms):
            yield encoding.by_column(histogram) if spec.by_bin else histogram


def _rows_per_block(columns: Mapping[str, str]) -> int:
    return math.ceil(BLOCK_VALUES / len(columns))


def _thresholds(values: np.ndarray, n_bins: int) -> list[float]:
    """Return midpoint thresholds for roughly equal-frequency bins, padded with infinity."""
    distinct, counts = np.unique(values, return_counts=True)
    thresholds = ((distinct[:-1] + distinct[1:]) / 2).tolist()
    if len(distinct) > n_bins:
        midpoints, thresholds = thresholds, []
        for midpoint, rank in zip(
            midpoints, (np.cumsum(counts) - counts / 2)[1:].tolist()
        ):
            if rank > (len(thresholds) + 1) * len(values) / n_bins:
                thresholds.append(midpoint)
    return thresholds + [math.inf] * (n_bins - 1 - len(thresholds))

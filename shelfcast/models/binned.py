"""Training data that is binned once and reused for every tree.

The data is a cached RDD of blocks. Each tree level runs as one job, in which every task sums its blocks' histograms.
Only those aggregates leave the executors, and no rows are shuffled.
"""

from __future__ import annotations

import gc
import math
import os
import pickle
import shutil
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import batched, count
from operator import add, itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame

from shelfcast.models.bundles import FeatureBundle, bundle_features
from shelfcast.models.histograms import (
    Targets,
    block_histograms,
    grow_tree,
    tree_scores,
)
from shelfcast.storage.files import generate_unique_name
from shelfcast.storage.staging import mounted_scratch, rolling_stage

# A block holds its rows' current ``scores`` and the sum of their squared ``errors`` after each tree. Its ``bins``,
# ``bundles``, ``labels`` and ``draws`` (row masks) are immutable. An array may be stored as (path, dtype, shape).
# Rows are binned in chunks, and ``pieces`` lists each chunk's ID and row count. ``drawn_ahead`` holds the precomputed
# row mask for the next tree, keyed by seed and sampling fraction.
Block = dict[str, Any]

_BYTES_PER_CHUNK = 2 << 20
_BYTES_PER_BLOCK = 24 << 20
# Below the lower bound, task startup costs more than the aggregation itself.
_ROWS_PER_TASK = (1_000_000, 4_000_000)
# Total across all concurrent fits. Oversubscribing keeps the cores busy while a fit chooses its splits.
_TASKS_PER_CORE = 1.5
_MAX_RESULTS_PER_COLLECT = 64
# Limits the lineage: trees added since the last staging ship with every task and are reapplied after executor loss.
_TREES_PER_STAGING = 25
_DRAWS_PER_COLUMN = 31
_MAX_LINEAR_SEARCH_THRESHOLDS = 127
# TCP delays a short message to a Python worker by 40 ms, longer than it takes to aggregate a tree level. Padded blocks
# fill whole packets, which are sent immediately.
_PADDING_BYTES = 200_000


class PrePickledFunction:
    """A function pickled once for reuse in thousands of jobs, as pickling it by value with its dependencies is slow."""

    def __init__(self, function: Callable) -> None:
        self._function = function
        self._pickled = cloudpickle.dumps(function)

    def __call__(self, *args: Any, **options: Any) -> Any:
        return self._function(*args, **options)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


class BinnedDataset:
    """Binned, labelled rows with the current ensemble's scores. Threshold ``b`` is the upper bound of bin ``b``."""

    def __init__(
        self,
        pieces: RDD,
        thresholds: list[np.ndarray],
        restage: Callable[[RDD], RDD],
        folder: str | None,
    ) -> None:
        self.thresholds = thresholds
        self._restage = restage
        self._folder = folder
        self._unapplied = []
        self._n_unstaged = 0
        self._grow_tree, self._histograms_of, self._update = map(
            PrePickledFunction, (grow_tree, _histograms_of, _apply_trees)
        )
        self._packed_sum = PrePickledFunction(_packed_sum)
        self._next_draws = []
        blocks = _map_short_tasks(restage(pieces), partial(_to_blocks, folder))
        self._n_tasks = blocks.getNumPartitions()
        # Cached versions of the blocks, newest last, each paired with the folder created for its scores.
        self._cached = [(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER), None)]

    @classmethod
    @contextmanager
    def of(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        n_rows: int,
        thresholds: list[np.ndarray],
        draws: Sequence[Column] = (),
        n_fits: int = 1,
    ) -> Iterator[BinnedDataset]:
        """Bin about ``n_rows`` rows, store the row masks in ``draws``, and release everything when the context exits.

        If the shared folder is mounted, the arrays are memory-mapped from it, so rows need not be sent to each task.
        ``n_fits`` is the number of concurrent fits, including this one, that share the cluster's cores.
        """
        spark, (max_tasks, min_tasks) = rows.sparkSession, (
            math.ceil(n_rows / size) for size in _ROWS_PER_TASK
        )
        n_cores = spark.sparkContext.defaultParallelism
        n_tasks = max(
            min(max_tasks, n_cores, math.ceil(_TASKS_PER_CORE * n_cores / n_fits)),
            min_tasks,
            1,
        )

        def save_and_reload(blocks: RDD, path: str) -> RDD:
            blocks.saveAsPickleFile(path, batchSize=1)
            stored = spark.sparkContext.pickleFile(f"{path}/part-*", minPartitions=1)
            return (
                stored.coalesce(n_tasks)
                if stored.getNumPartitions() > n_tasks
                else stored
            )

        vector_cols = {
            field.name for field in rows.schema if isinstance(field.dataType, VectorUDT)
        }
        values = (
            vector_to_array(name) if name in vector_cols else rows[name].cast("double")
            for name in features
        )
        columns = [
            rows["label"].cast("double"),
            *map(_pack_bits, batched(draws, _DRAWS_PER_COLUMN)),
            *values,
        ]
        projected_df = rows.select(
            *(column.alias(f"c{index}") for index, column in enumerate(columns))
        )
        with mounted_scratch(spark) as folder, rolling_stage(
            spark, save_and_reload
        ) as restage:
            chunks_df = projected_df.mapInArrow(
                partial(_to_binned_chunks, thresholds, len(draws)), "piece binary"
            )
            dataset = cls(
                chunks_df.rdd.map(lambda row: pickle.loads(row.piece)),
                thresholds,
                restage,
                folder,
            )
            try:
                yield dataset
            finally:
                dataset._release(keep=0)

    def count(self) -> int:
        """Return the number of rows."""
        return self._sum(_count_rows)

    def add(self, tree: np.ndarray, weight: float) -> None:
        """Lazily add a new tree's weighted predictions to the scores."""
        self._unapplied.append((tree, weight))

    def draw_ahead(self, seed: int, row_share: float) -> None:
        """Precompute a ``seeded_sample`` row mask in the next score update, to avoid resampling at every tree level."""
        self._next_draws = [(seed, row_share)]

    def squared_errors(self) -> list[float]:
        """Return the mean squared error after each tree added so far."""
        sums = self._sum(lambda block: np.array([_count_rows(block), *block["errors"]]))
        return (sums[1:] / sums[0]).tolist()

    def grow(
        self,
        sample: Callable[[Block], tuple[Targets, np.ndarray]],
        subsets: np.ndarray,
        depth: int,
        min_leaf_rows: int,
        with_squares: bool = False,
    ) -> np.ndarray:
        """Fit one tree. ``sample`` returns a block's targets and the mask of its sampled rows."""
        n_bins = max(map(len, self.thresholds)) + 1
        tree_params = {
            "depth": depth,
            "min_leaf_rows": min_leaf_rows,
            "subsets": subsets,
        }
        grow = partial(self._grow_tree, **tree_params, with_squares=with_squares)
        make_histogram_fn = partial(self._histograms_of, sample, n_bins, with_squares)
        if self._n_tasks > 1:
            return grow(
                lambda tree, leaves: self._sum(
                    lambda block: make_histogram_fn(block)(tree, leaves)
                )
            )

        # A single partition needs no cross-partition aggregation, so one task can grow every level.
        def grow_in_partition(blocks: Iterable[Block]) -> list[np.ndarray]:
            histogram_fns = list(
                map(make_histogram_fn, sorted(blocks, key=itemgetter("pieces")))
            )
            return [
                grow(
                    lambda *args: sum(
                        histogram_fn(*args) for histogram_fn in histogram_fns
                    )
                )
            ]

        (tree,) = _map_short_tasks(self._present(), grow_in_partition).collect()
        self._release(keep=1)
        return tree

    def _sum(self, measure: Callable[[Block], Any]) -> Any:
        if self._n_tasks > _MAX_RESULTS_PER_COLLECT:
            total = _map_short_tasks(self._present(), partial(map, measure)).treeReduce(
                add
            )
        else:
            partial_sums = _map_short_tasks(
                self._present(), partial(self._packed_sum, measure)
            ).collect()
            total = reduce(add, map(_deserialize, partial_sums))
        self._release(keep=1)
        return total

    def _present(self) -> RDD:
        if self._unapplied:
            blocks = self._cached[-1][0]
            trees = self._unapplied
            folder = None
            self._n_unstaged += len(trees)
            if self._n_unstaged >= _TREES_PER_STAGING:
                # Staged blocks store their scores inline, as later versions are recomputed from them after a failure.
                blocks = self._restage(
                    _map_short_tasks(
                        blocks, partial(map, partial(self._update, trees, [], None))
                    )
                )
                trees, self._n_unstaged = [], 0
            if self._folder:
                os.mkdir(folder := f"{self._folder}/{generate_unique_name('scores')}")
            blocks = _map_short_tasks(
                blocks,
                partial(map, partial(self._update, trees, self._next_draws, folder)),
            )
            self._cached.append(
                (blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER), folder)
            )
            self._unapplied = []
        self._next_draws = []
        return self._cached[-1][0]

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            blocks, scores_folder = self._cached.pop(0)
            # A cached block must not outlive the file that it references.
            blocks.unpersist(blocking=bool(scores_folder))
            if scores_folder:
                shutil.rmtree(scores_folder, ignore_errors=True)


def noted_sample(
    draw: int, centre: float, factor: float, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residuals, scaled by ``factor`` around ``centre``, and the stored row mask at index ``draw``."""
    targets = centre + factor * (
        _read(block["labels"]) - _read(block["scores"]) - centre
    )
    return targets, np.unpackbits(_read(block["draws"])[draw], count=len(targets)).view(
        bool
    )


def seeded_sample(
    seed: int, row_share: float, block: Block
) -> tuple[Targets, np.ndarray]:
    """Return the residuals and a row sampling mask that is deterministic across tree levels and task retries.

    Levels below the root aggregate few rows, so the residuals are returned as a function that computes only those.
    """
    labels = _read(block["labels"])
    scores = _read(block["scores"])
    packed = block["drawn_ahead"].get((seed, row_share))
    packed = (
        _sample_row_mask(seed, row_share, block) if packed is None else _read(packed)
    )
    return (lambda select: select(labels) - select(scores)), np.unpackbits(
        packed, count=_count_rows(block)
    ).view(bool)


def _sample_row_mask(seed: int, row_share: float, block: Block) -> np.ndarray:
    cutoff = math.ceil(row_share * 2**32) - 1
    masks = []
    for chunk_id, n_rows in block["pieces"]:
        bit_generator = np.random.PCG64(
            np.random.SeedSequence(seed % 2**64, spawn_key=chunk_id)
        )
        masks.append(
            bit_generator.random_raw(n_rows // 2 + 1).view(np.uint32)[:n_rows] <= cutoff
        )
    return np.packbits(np.concatenate(masks))


def _packed_sum(
    measure: Callable[[Block], Any], blocks: Iterable[Block]
) -> Iterator[tuple[bytes, int]]:
    """Yield the compressed sum of ``measure`` over the blocks and its uncompressed size, or nothing if there are none.

    Histograms are mostly zeros. The rest compresses poorly and every tree level waits for it, so use a fast codec.
    """
    results = map(measure, blocks)
    if (first := next(results, None)) is not None:
        serialized = pickle.dumps(reduce(add, results, first))
        yield pa.compress(serialized, "lz4", asbytes=True), len(serialized)


def _deserialize(packed: tuple[bytes, int]) -> Any:
    return pickle.loads(pa.decompress(*packed, codec="lz4"))


def _count_rows(block: Block) -> int:
    return sum(n_rows for _, n_rows in block["pieces"])


def _histograms_of(
    sample: Callable, n_bins: int, with_squares: bool, block: Block
) -> Callable:
    """Return a function that computes histograms of a block's sampled rows for the given leaves of a tree."""
    bundles = [
        FeatureBundle(first, *map(_read, arrays)) for first, *arrays in block["bundles"]
    ]
    inputs = _read(block["bins"]), n_bins, *sample(block), with_squares, bundles
    return lambda tree, leaves: block_histograms(tree, leaves, *inputs)


def _map_short_tasks(blocks: RDD, work: Callable[[Iterable[Block]], Iterable]) -> RDD:
    """Apply ``work`` to each partition, in workers tuned once for thousands of millisecond-scale tasks."""
    return blocks.mapPartitions(partial(_run_in_prepared_worker, work))


@PrePickledFunction
def _run_in_prepared_worker(
    work: Callable[[Iterable[Block]], Iterable], partition: Iterable[Block]
) -> Iterable:
    if not gc.get_freeze_count():
        # Keep the garbage collection that follows every task from rescanning all imported modules.
        gc.freeze()
        # After freeing a large array, the allocator keeps the pages of smaller ones rather than return them to the OS.
        np.empty(_BYTES_PER_BLOCK, np.uint8)
    return work(partition)


def _pack_bits(flags: Sequence[Column]) -> Column:
    return reduce(
        add, (flag.cast("int") * (1 << bit) for bit, flag in enumerate(flags))
    )


def _to_binned_chunks(
    thresholds: list[np.ndarray], n_draws: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bin_dtype = np.min_scalar_type(max(map(len, thresholds)))
    n_mask_cols = math.ceil(n_draws / _DRAWS_PER_COLUMN)

    def bin_batch(batch: pa.RecordBatch) -> Block:
        labels, *columns = (
            values for column in batch.columns for values in _to_feature_matrix(column)
        )
        if not all(np.isfinite(values).all() for values in (labels, *columns)):
            raise ValueError(
                "features and labels must be finite numbers; drop or fill the missing ones first"
            )
        masks = [
            columns[n // _DRAWS_PER_COLUMN] & (1 << n % _DRAWS_PER_COLUMN)
            for n in range(n_draws)
        ]
        bins = np.array(
            list(map(_bin_values, thresholds, columns[n_mask_cols:])), bin_dtype
        )
        return {
            "bins": bins,
            "labels": labels.copy(),
            "draws": np.array(masks, bool).reshape(n_draws, len(batch)),
        }

    for index, parts in enumerate(
        _group_by_size(map(bin_batch, filter(len, batches)), _BYTES_PER_CHUNK)
    ):
        chunk = {name: _concat_field(parts, name) for name in parts[0]}
        chunk |= {
            "id": (TaskContext.get().partitionId(), index),
            "draws": np.packbits(chunk["draws"], axis=1),
        }
        yield pa.record_batch({"piece": [pickle.dumps(chunk)]})


def _bin_values(thresholds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's bin: the number of thresholds below it. With few, a linear scan beats binary search."""
    if len(thresholds) > _MAX_LINEAR_SEARCH_THRESHOLDS:
        return np.searchsorted(thresholds, values)
    return (
        (np.ascontiguousarray(values) > thresholds[:, None])
        .view(np.uint8)
        .sum(axis=0, dtype=np.uint8)
    )


def _to_blocks(folder: str | None, pieces: Iterable[Block]) -> Iterator[Block]:
    for chunks in _group_by_size(pieces, _BYTES_PER_BLOCK):
        chunks.sort(key=itemgetter("id"))
        bins, labels = _concat_field(chunks, "bins"), _concat_field(chunks, "labels")
        masks = np.hstack(
            [
                np.unpackbits(chunk["draws"], axis=1, count=len(chunk["labels"]))
                for chunk in chunks
            ]
        )
        arrays = {
            "bins": bins,
            "labels": labels,
            "draws": np.packbits(masks, axis=1),
            "scores": np.zeros(len(labels)),
        }
        bundles = [
            (first, *(_write_array(array, folder) for array in rest))
            for first, *rest in bundle_features(bins)
        ]
        block = {
            "pieces": [(chunk["id"], len(chunk["labels"])) for chunk in chunks],
            "bundles": bundles,
            "errors": [],
        }
        block |= {name: _write_array(values, folder) for name, values in arrays.items()}
        yield block | {"drawn_ahead": {}, "padding": bytes(_PADDING_BYTES)}


def _group_by_size(parts: Iterable[Block], n_bytes: int) -> Iterator[list[Block]]:
    """Group consecutive parts, starting a new group once their bins reach ``n_bytes``."""
    group = []
    for part in parts:
        group.append(part)
        if sum(member["bins"].nbytes for member in group) >= n_bytes:
            yield group
            group = []
    if group:
        yield group


def _concat_field(parts: Sequence[Block], name: str) -> np.ndarray:
    return np.concatenate([part[name] for part in parts], axis=-1)


def _to_feature_matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten() if pa.types.is_list(column.type) else column
    return values.to_numpy(zero_copy_only=False).reshape(len(column), -1).T


def _write_array(values: np.ndarray, folder: str | None) -> np.ndarray | tuple:
    if not folder or not values.size:
        return values
    values.tofile(path := f"{folder}/{generate_unique_name('array')}")
    return path, values.dtype.str, values.shape


def _read(stored: np.ndarray | tuple) -> np.ndarray:
    if isinstance(stored, np.ndarray):
        return stored
    path, dtype, shape = stored
    return np.frombuffer(pa.memory_map(path).read_buffer(), dtype).reshape(shape)


def _apply_trees(
    trees: Sequence[tuple[np.ndarray, float]],
    draws: Sequence[tuple[int, float]],
    folder: str | None,
    block: Block,
) -> Block:
    bins, labels, scores = (_read(block[name]) for name in ("bins", "labels", "scores"))
    errors = list(block["errors"])
    for tree, weight in trees:
        scores = tree_scores(tree, weight, bins) + scores
        residuals = labels - scores
        errors.append(float(np.square(residuals, out=residuals).sum()))
    if folder:
        # When a version is recomputed after a failure, its folder may already have been deleted.
        os.makedirs(folder, exist_ok=True)
    precomputed_masks = {
        draw: _write_array(_sample_row_mask(*draw, block), folder) for draw in draws
    }
    return block | {
        "scores": _write_array(scores, folder),
        "errors": errors,
        "drawn_ahead": precomputed_masks,
    }

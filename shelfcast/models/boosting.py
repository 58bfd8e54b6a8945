"""Gradient-boosted regression trees with early stopping, as MLlib models."""

from __future__ import annotations

import json
import math
import threading
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any, Literal

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from shelfcast.functions.numbers import TOLERANCE
from shelfcast.models.binned import BinnedDataset, noted_sample
from shelfcast.models.draws import (
    find_thresholds,
    initial_row_masks,
    initial_feature_subsets,
)
from shelfcast.models.ensembles import (
    TreeParams,
    WeightedTree,
    to_mllib_trees,
    build_ensemble,
    tree_grower,
)
from shelfcast.models.learner import TrainingSet
from shelfcast.operators.features import assemble_features
from shelfcast.session import create_summary_df
from shelfcast.sources.tables import require_columns
from shelfcast.storage.files import Folder
from shelfcast.storage.staging import stage, staging_scope

_TREES_FOLDER = "trees"
_CURVE_FILE = "learning_curve.json"

# Each fit caches its own data, so this limit is application-wide, regardless of how jobs are nested.
MAX_CONCURRENT_FITS = 6
_FIT_SEMAPHORE = threading.BoundedSemaphore(MAX_CONCURRENT_FITS)
# Bin thresholds and the initial trees' rows are sampled per task, so changing this value changes the model.
_MIN_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class LearningCurve:
    """The RMSE after each boosting round, and the reason training stopped. Rounds are 1-based."""

    train_rmse: list[float]
    valid_rmse: list[float]
    best_round: int
    stopped_by: Literal["patience", "round_limit"]


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble truncated at its best boosting round."""

    ensemble: GBTRegressionModel
    features: tuple[str, ...]
    curve: LearningCurve

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the prediction as a ``score`` column. Scoring runs in the JVM and needs no shuffle."""
        scored_df = self.ensemble.transform(assemble_features(rows, self.features))
        return scored_df.select(*rows.columns, col("prediction").alias("score"))

    def save(self, path: str) -> None:
        """Write the trees in MLlib's format and the learning curve as JSON."""
        writer = self.ensemble.write()
        writer.save(f"{path}/{_TREES_FOLDER}")
        Folder(writer.sparkSession, path).write_text(
            _CURVE_FILE, json.dumps(asdict(self.curve))
        )

    def notes(self) -> dict[str, Any]:
        """Return the number of rounds trained, the number of trees kept and the reason training stopped."""
        curve = self.curve
        return {
            "rounds": len(curve.valid_rmse),
            "trees_kept": curve.best_round,
            "stopped_by": curve.stopped_by,
        }

    def gains(self) -> dict[str, float]:
        """Return each feature's normalized gain importance, or 0 for an unused feature."""
        importances = self.ensemble.featureImportances.toArray().tolist()
        return dict.fromkeys(self.features, 0.0) | dict(zip(self.features, importances))


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient boosting with squared-error loss, fitting one global model for all series.

    Attributes:
        depth: Maximum tree depth.
        rate: Learning rate: the fraction of the residual that each tree corrects.
        max_rounds: Maximum number of trees. This is a safeguard; early stopping should normally end training.
        patience: Stop after this many consecutive rounds without improvement in the monitored error.
        min_leaf_rows: Minimum number of rows per leaf.
        row_share: Fraction of rows sampled for each tree.
        feature_share: Fraction of features considered at each split.
        max_bins: Maximum number of candidate split thresholds per feature.
        watch: The error monitored for early stopping: ``valid`` or ``train``.
        head_start: Number of initial trees, which match MLlib's own boosting. The first corrects the full residual
            instead of ``rate`` of it. That suits shallow trees; use 0 for deep ones, which would overfit.
            Initial trees also sample rows and features differently from later ones, so this value affects the model.
    """

    depth: int = 5
    rate: float = 0.4
    max_rounds: int = 1000
    patience: int = 3
    min_leaf_rows: int = 3
    row_share: float = 0.9
    feature_share: float = 0.7
    max_bins: int = 32
    watch: Literal["valid", "train"] = "valid"
    head_start: int = 30
    seed: int = 1

    def __post_init__(self) -> None:
        if self.watch not in ("valid", "train"):
            raise ValueError("watch must be 'valid' or 'train'")
        if self.max_rounds < 1 or self.patience < 1:
            raise ValueError("max_rounds and patience must be 1 or more")
        if not 0 < self.rate <= 1 or self.head_start < 0:
            raise ValueError(
                "rate must be above 0 and at most 1, and head_start 0 or more"
            )
        if (
            not (0 < self.row_share <= 1 and 0 < self.feature_share <= 1)
            or self.min_leaf_rows < 1
            or self.depth < 0
        ):
            raise ValueError(
                "shares must be above 0 and at most 1, min_leaf_rows 1 or more, and depth 0 or more"
            )

    def settings(self) -> dict[str, Any]:
        """Return all parameters that affect training."""
        return {"learner": "boosted_trees", **asdict(self)}

    def fit(self, training: TrainingSet) -> TreeModel:
        """Train with early stopping and keep the trees up to the best round.

        Each tree is fitted to the residuals of all previous trees, on data that is binned once. The training and
        validation splits are stored separately: fitting reads only the former, and validation only the latter.
        """
        training.require_rows()
        require_columns(training.rows, training.features)
        spark = training.rows.sparkSession
        features = training.features
        n_initial = self._n_opening
        splits = {
            "train": training.fit_rows,
            "valid": training.valid_rows if training.n_valid else training.fit_rows,
        }
        splits = {
            split: df.select(*dict.fromkeys([*features, "label"]))
            for split, df in splits.items()
        }

        with _FIT_SEMAPHORE, staging_scope(spark):
            train_df = stage(splits["train"]).coalesce(
                training.n_rows // _MIN_ROWS_PER_TASK + 1
            )
            n_tasks = train_df.rdd.getNumPartitions()
            thresholds = find_thresholds(train_df, features, self.max_bins, self.seed)
            mean = 0.0 if self.head_start else train_df.agg(avg("label")).first()[0]
            masks = initial_row_masks(n_initial, self.row_share, self.seed)
            with (
                BinnedDataset.of(
                    train_df,
                    features,
                    training.n_fit,
                    thresholds,
                    masks,
                    training.n_side_by_side,
                ) as train,
                BinnedDataset.of(
                    splits["valid"],
                    features,
                    training.n_valid or training.n_fit,
                    thresholds,
                ) as valid,
            ):
                trees, curves = self._boost(
                    spark, {"train": train, "valid": valid}, mean
                )

        best_round, last_round = find_early_stopping_rounds(
            curves[self.watch], self.patience
        )
        trees = to_mllib_trees(spark, trees[: max(best_round, n_initial)], thresholds)
        # These errors are already known from the binned data. Re-evaluating makes them match MLlib to the last digit,
        # which is only worth a scan for a single task: with several, that digit depends on task completion order.
        if n_tasks == 1:
            (split,) = splits.keys() - {self.watch}
            initial_model = build_ensemble(spark, trees[:n_initial])
            curves[split][:n_initial] = learning_curve(
                initial_model, _assemble_labelled_vectors(splits[split], features)
            )
        stopped_by = (
            "patience" if last_round - best_round == self.patience else "round_limit"
        )
        curve = LearningCurve(curves["train"], curves["valid"], best_round, stopped_by)
        return TreeModel(build_ensemble(spark, trees[:best_round]), features, curve)

    def load(
        self, spark: SparkSession, path: str, features: Sequence[str]
    ) -> TreeModel:
        """Load a saved ensemble and its learning curve."""
        curve = LearningCurve(**json.loads(Folder(spark, path).read_text(_CURVE_FILE)))
        ensemble = (
            GBTRegressionModel.read().session(spark).load(f"{path}/{_TREES_FOLDER}")
        )
        return TreeModel(ensemble, tuple(features), curve)

    @property
    def _n_opening(self) -> int:
        return min(max(1, self.head_start), self.max_rounds)

    def _boost(
        self, spark: SparkSession, sides: dict[str, BinnedDataset], mean: float
    ) -> tuple[list[WeightedTree], dict[str, list[float]]]:
        """Run the boosting loop, returning all fitted trees and each dataset's RMSE after every round."""
        grow = tree_grower(
            TreeParams(
                self.depth, self.min_leaf_rows, self.row_share, self.feature_share
            )
        )
        trees, errors, earliest_stop = [], [], 1
        while rounds := range(len(trees), earliest_stop):
            for round_index in rounds:
                if round_index < self._n_opening:
                    trees.append(self._open(spark, sides["train"], round_index, mean))
                else:
                    trees.append(
                        WeightedTree(
                            grow(sides["train"], self.seed + round_index), self.rate
                        )
                    )
                for dataset in sides.values():
                    dataset.add(*trees[-1])
            errors += learning_curve(trees[len(errors) :], sides[self.watch])
            # Training cannot stop before this round, so defer evaluation until then.
            earliest_stop = min(
                find_early_stopping_rounds(errors, self.patience)[0] + self.patience,
                self.max_rounds,
            )
        other_curves = {
            split: _to_rmse(rows.squared_errors())
            for split, rows in sides.items()
            if split != self.watch
        }
        return trees, {self.watch: errors, **other_curves}

    def _open(
        self, spark: SparkSession, rows: BinnedDataset, number: int, mean: float
    ) -> WeightedTree:
        """Fit an initial tree. With ``head_start=0`` there is only one, whose targets are shrunk towards the mean.

        The shrinkage factor is ``rate``. Trees after the first fit the squared-error gradient, or twice the residual.
        """
        factor, weight = (
            (2.0, self.rate / 2)
            if number
            else (1.0 if self.head_start else self.rate, 1.0)
        )
        n_features = len(rows.thresholds)
        seed = self.seed + number
        subsets = initial_feature_subsets(
            spark.sparkContext, n_features, self.feature_share, self.depth, seed
        )
        sample = partial(noted_sample, number, mean, factor)
        return WeightedTree(
            rows.grow(
                sample, subsets, self.depth, self.min_leaf_rows, with_squares=True
            ),
            weight,
        )


PRESETS = {
    "quick": BoostedTrees(),
    "standard": BoostedTrees(
        depth=6, rate=0.2, max_rounds=2000, patience=20, max_bins=64
    ),
    "full": BoostedTrees(
        depth=10,
        rate=0.007,
        max_rounds=8000,
        patience=100,
        min_leaf_rows=3,
        row_share=0.9,
        feature_share=0.7,
        max_bins=64,
        head_start=0,
    ),
}
QUICK = PRESETS["quick"]


def learning_curve(
    trees: GBTRegressionModel | Sequence[WeightedTree], rows: DataFrame | BinnedDataset
) -> list[float]:
    """Return per-round RMSE in one pass, for a model on assembled rows or for a binned dataset's latest trees."""
    if isinstance(rows, BinnedDataset):
        return _to_rmse(rows.squared_errors()[-len(trees) :])
    return _to_rmse(trees.evaluateEachIteration(rows, "squared"))


def find_early_stopping_rounds(
    errors: Sequence[float], patience: int
) -> tuple[int, int]:
    """Return the best boosting round (the earliest on ties) and the round at which training stops."""
    best_round = 1
    for current_round, error in enumerate(errors, start=1):
        if error < errors[best_round - 1]:
            best_round = current_round
        elif current_round - best_round == patience:
            return best_round, current_round
    return best_round, len(errors)


def load_tree_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Load the nodes of a saved ensemble as a DataFrame. ``node`` is the preorder index within each ``tree``.

    ``value`` is what a node would add to the score as a leaf. Split nodes have a ``feature`` index and ``left`` and
    ``right`` children; for leaves all three are -1.
    """
    nodes_df, trees_df = (
        spark.read.parquet(f"{path}/{_TREES_FOLDER}/{name}")
        for name in ("data", "treesMetadata")
    )
    weights_df = trees_df.toDF("treeID", "metadata", "weight").drop("metadata")
    return nodes_df.join(weights_df, "treeID").selectExpr(
        "treeID AS tree",
        "nodeData.id AS node",
        "weight * nodeData.prediction AS value",
        "nodeData.split.featureIndex AS feature",
        "nodeData.leftChild AS `left`",
        "nodeData.rightChild AS `right`",
    )


def feature_importance(
    spark: SparkSession, path: str, features: Sequence[str]
) -> DataFrame:
    """Count the splits per feature in a saved ensemble. Unused features are omitted.

    ``fscore`` is a feature's fraction of all splits. ``ascending_rank`` starts at the least used; ties share a rank.
    """
    counts = dict(
        load_tree_nodes(spark, path)
        .where(col("left") >= 0)
        .groupBy("feature")
        .count()
        .collect()
    )
    sorted_counts = sorted(counts.values())
    return create_summary_df(
        spark,
        [
            (features[index], n, n / sum(sorted_counts), sorted_counts.index(n) + 1)
            for index, n in counts.items()
        ],
        "feature string, n_splits bigint, fscore double, ascending_rank int",
    )


def _to_rmse(mse_values: Iterable[float]) -> list[float]:
    """Convert MSE to RMSE, treating floating-point noise as 0 so that a perfect fit does not seem to keep improving."""
    return [rmse if rmse > TOLERANCE else 0.0 for rmse in map(math.sqrt, mse_values)]


def _assemble_labelled_vectors(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return assemble_features(rows, features).select("features", "label")

"""Tests for the shuffle cost of explaining model scores."""

from pyspark.sql.functions import col, lit

from shelfcast.models.boosting import load_tree_nodes
from shelfcast.models.explaining import explain_scores
from shelfcast.models.learner import TrainingSet
from shelfcast.session import temporary_settings
from tests.support import SMALL_TREES, get_physical_plan


def test_leaf_assignments_are_joined_without_shuffle(spark, tmp_path):
    columns = {
        "x": col("id") % 5,
        "label": col("id") % 15 / 2,
        "split_name": lit("fit"),
    }
    df = spark.range(100, numPartitions=2).withColumns(columns)
    model = SMALL_TREES.fit(TrainingSet(0, df, ("x",), n_rows=100))
    model.save(str(tmp_path))

    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            explain_scores(model, load_tree_nodes(spark, tmp_path), df, ["id"])
        )
    assert "BroadcastHashJoin [tree" in plan and "hashpartitioning(tree" not in plan

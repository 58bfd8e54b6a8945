"""Tests for versioned job outputs and staging in the shared directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from shelfcast.errors import MissingTableError, MissingSharedDirError
from shelfcast.session import run_concurrently
from shelfcast.storage.outputs import Outputs
from shelfcast.storage.staging import (
    rolling_stage,
    get_shared_folder,
    stage,
    stage_large_rows,
    staging_scope,
)
from tests.datasets import day
from tests.support import collect_sorted_rows

SCHEMA = "name string, amount int"


def test_rerun_overwrites_table_and_failed_write_preserves_it(spark, tmp_path):
    outputs = Outputs(spark, tmp_path)
    with pytest.raises(MissingTableError):
        outputs.read("numbers")

    outputs.write("numbers", spark.range(5))
    outputs.write("numbers", spark.range(2))
    with pytest.raises(PySparkException, match="lost"):
        outputs.write(
            "numbers",
            spark.range(1).select(raise_error("lost").cast("bigint").alias("id")),
        )
    assert collect_sorted_rows(outputs.read("numbers")) == [(0,), (1,)]


def test_write_preserves_unrelated_files_in_output_dir(spark, tmp_path):
    notes_path = tmp_path / "numbers" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep me")
    for _ in range(2):
        Outputs(spark, tmp_path).write("numbers", spark.range(2))
    assert notes_path.read_text() == "keep me"


def test_staging_scope_cleans_up_only_its_own_files(spark):
    def get_input_files(*dfs):
        return [Path(urlparse(file).path) for df in dfs for file in df.inputFiles()]

    unscoped_files = get_input_files(stage(spark.range(3)))
    with staging_scope(spark):
        scoped_files = get_input_files(
            stage(spark.range(3)),
            *run_concurrently(spark, lambda: stage(spark.range(3)))
        )
    with rolling_stage(spark) as restage:
        first_df = restage(spark.range(3))
        second_df = restage(first_df)
        assert second_df.count() == 3 and not any(
            file.exists() for file in get_input_files(first_df)
        )
    assert all(file.exists() for file in unscoped_files) and not any(
        file.exists() for file in scoped_files + get_input_files(second_df)
    )


def test_stage_writes_to_configured_checkpoint_dir(spark):
    staged_df = stage(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in staged_df.inputFiles()
    )
    assert staged_df.count() == 3


def test_stage_large_rows_limits_row_group_size_for_compressible_data(spark):
    staged_df = stage_large_rows(
        spark.range(0, 40, 1, 1).selectExpr(
            "repeat(string(id % 2), 4000000) AS content"
        )
    )
    (footer,) = (
        pq.read_metadata(urlparse(file).path) for file in staged_df.inputFiles()
    )
    row_counts = [footer.row_group(i).num_rows for i in range(footer.num_row_groups)]
    assert sum(row_counts) == 40 and max(row_counts) <= 7


def test_cluster_does_not_fall_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingSharedDirError):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))

"""Test helpers for comparing results and injecting job failures."""

import math
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa

from shelfcast.models.boosting import BoostedTrees
from shelfcast.session import temporary_settings
from shelfcast.storage.files import Folder, generate_unique_name
from tests.datasets import SCHEMAS

SMALL_TREES = BoostedTrees(depth=4, max_rounds=2, patience=1)


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_before_commit(path_part):
    """Fail writes to paths containing ``path_part`` after the data files are written but before the commit marker."""
    original_write_text = Folder.write_text

    def write_or_fail(folder, name, text):
        if f"/{path_part}" in folder.child(name):
            raise Stopped(path_part)
        original_write_text(folder, name, text)

    with patch.object(Folder, "write_text", write_or_fail):
        yield


@contextmanager
def no_training():
    """Fail if ``BoostedTrees.fit`` is called."""
    with patch.object(
        BoostedTrees,
        "fit",
        side_effect=AssertionError("trained although a saved model exists"),
    ):
        yield


def override_file_split_size(spark, n_bytes):
    """Temporarily limit each file scan partition to ``n_bytes``."""
    return temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(n_bytes)}
    )


def run_sql(sql, data_dir):
    """Run DuckDB SQL over a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def assert_same_table(actual, expected, label=""):
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected), label
    assert len(actual) == len(expected), label
    for got, wanted in zip(_to_sorted_rows(actual), _to_sorted_rows(expected)):
        assert got == wanted or _is_close(got, wanted), f"{label} {got} != {wanted}"


def compute_relative_rmsle(result_pdf, forecast_col="pre_sales"):
    """Return the RMSLE of the forecasts in a pandas DataFrame, divided by that of the best constant forecast."""
    assert (
        np.isfinite(result_pdf[forecast_col]).all()
        and (result_pdf[forecast_col] >= 0).all()
    )
    labelled_pdf = result_pdf.dropna(subset=["sales"])
    log_sales = np.log1p(labelled_pdf["sales"])
    return np.sqrt(
        ((np.log1p(labelled_pdf[forecast_col]) - log_sales) ** 2).mean()
    ) / log_sales.std(ddof=0)


def list_rewritten_partitions(table_path, batch_id):
    """Return the names of the keyed table partitions written by a batch."""
    (commit_marker,) = table_path.glob(f"v{batch_id:010d}-*/_COMMITTED")
    return {partition_dir.name for partition_dir in commit_marker.parent.glob("part=*")}


def corrupt_files(files):
    """Overwrite Parquet files with invalid bytes so that any read fails."""
    files = list(files)
    assert files
    for file in files:
        file.write_bytes(b"not parquet")


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _get_column_types(table):
    return [
        (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def _to_sorted_rows(table):
    def is_inexact(index):
        return pa.types.is_floating(table.schema[index].type) or pa.types.is_list(
            table.schema[index].type
        )

    column_order = sorted(range(table.num_columns), key=is_inexact)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [(row[index] is None, row[index]) for index in column_order],
    )


def _is_close(got, wanted):
    if isinstance(got, (list, tuple)) and wanted is not None:
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def measure_bytes_written(spark, action):
    """Run an action and return the total shuffle write, disk spill and output bytes of its stages."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    attempts = [
        status_store.lastStageAttempt(stage.stageId)
        for stage in capture_stages(spark, action)
        if stage
    ]
    return sum(
        attempt.shuffleWriteBytes() + attempt.diskBytesSpilled() + attempt.outputBytes()
        for attempt in attempts
    )


def capture_stages(spark, action):
    """Run an action and return the Spark stages it triggered, ordered by stage ID."""
    sc = spark.sparkContext
    job_group = generate_unique_name("group")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return [tracker.getStageInfo(stage_id) for stage_id in sorted(stage_ids)]

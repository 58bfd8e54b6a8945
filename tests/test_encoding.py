"""Tests for fitted feature transformations: indexing, imputation and standard scaling."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import desc
from shelfcast.operators.imputing import fit_fill_values, impute
from shelfcast.operators.numbering import add_row_numbers
from shelfcast.operators.scaling import feature_moments, standard_scale
from shelfcast.session import create_summary_df, temporary_settings
from shelfcast.storage.outputs import Outputs
from tests.support import collect_sorted_rows

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_rows_are_numbered_across_partitions(spark):
    with temporary_settings(spark, NO_COALESCE_SETTINGS):
        numbered_df = add_row_numbers(
            spark.range(1_000).repartition(7).orderBy(desc("id")), "place"
        )
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_rows(numbered_df) == [(n, 999 - n) for n in range(1_000)]


def test_imputation_strategy_depends_on_column_type(spark):
    monday = date(2018, 8, 27)
    df = create_summary_df(
        spark,
        [
            (1, "b", math.inf, None, monday),
            (2, "a", 3.0, None, monday),
            (None, None, math.nan, None, None),
        ],
        "whole int, text string, real double, blank string, day date",
    )
    imputed_df = impute(df, fit_fill_values(df, df.columns))
    assert collect_sorted_rows(imputed_df) == [
        (1, "b", math.inf, None, monday, 0),
        (1.5, "a", 3, None, monday, 4),
        (2, "a", 3, None, monday, 0),
    ]


def test_saved_fill_values_apply_to_another_table(spark, tmp_path):
    outputs = Outputs(spark, tmp_path)
    outputs.write(
        "fills",
        fit_fill_values(
            create_summary_df(spark, [("",), ("",), ("a",)], "text string"), ["text"]
        ),
    )
    imputed_df = impute(
        create_summary_df(spark, [("z",), (None,)], "text string"),
        outputs.read("fills"),
    )
    assert collect_sorted_rows(imputed_df) == [("", 1), ("z", 0)]


def test_scaling_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = create_summary_df(spark, [(1, 0.1), (3, 0.1)], "x int, constant double")
    scaled_df = standard_scale(df, feature_moments(df, df.columns), df.columns)
    assert collect_sorted_rows(scaled_df) == [
        (pytest.approx(-1), 0),
        (pytest.approx(1), 0),
    ]

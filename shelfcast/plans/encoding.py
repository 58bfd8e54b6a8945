"""Jobs that fit column transformations, save the fitted state, and apply them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.models.chains import load_pipeline, save_pipeline
from shelfcast.operators.cleaning import clean_lines, latest_sale_date
from shelfcast.operators.encoding import (
    IndicatorEncoder,
    category_vocabulary,
    indicator_vocabulary,
    label_encode,
    one_hot,
)
from shelfcast.operators.features import split_features_by_type
from shelfcast.operators.history import period_start_date
from shelfcast.operators.imputing import MixedImputer
from shelfcast.operators.scaling import ZScaler, feature_moments, standard_scale
from shelfcast.operators.splits import temporal_split, truncate_at_origin
from shelfcast.plans.common import load_shop_history
from shelfcast.sources.tables import DESCRIPTIVE_COLUMNS, read_table
from shelfcast.storage.outputs import Outputs
from shelfcast.storage.staging import stage


def impute_missing_values(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    identifiers: Sequence[str] = ("calendar_date", "material_id"),
) -> DataFrame:
    """Impute missing values with the mode for text columns and the mean for numeric columns.

    Columns in ``identifiers`` are left unchanged. The fitted pipeline is saved as ``imputer`` and can be loaded with
    ``load_pipeline`` to impute another table.
    """
    lines = read_table(spark, data_dir, "shop_sales")
    imputer = MixedImputer(
        inputCols=[name for name in lines.columns if name not in identifiers]
    )
    pipeline_model = Pipeline(stages=[imputer]).fit(lines)
    save_pipeline(spark, pipeline_model, Outputs(spark, out_dir).path("imputer"))
    return pipeline_model.transform(lines)


def apply_saved_preprocessing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    saved_chain: str | None = None,
    text_columns: Sequence[str] = ("business", "category", "shop_name", "sfs_name"),
) -> DataFrame:
    """Impute, scale and one-hot encode the sales feed with a saved pipeline fitted on historical sales.

    If ``saved_chain`` gives the path of a saved pipeline, nothing is fitted and the extract is not read. Otherwise, a
    pipeline is first fitted on the extract's ``text_columns`` and quantity, and saved as ``preprocessing`` in the
    output directory.
    """
    if not saved_chain:
        saved_chain = Outputs(spark, out_dir).path("preprocessing")
        save_pipeline(
            spark,
            line_preprocessing(text_columns).fit(
                read_table(spark, data_dir, "shop_sales")
            ),
            saved_chain,
        )
    pipeline_model = load_pipeline(spark, saved_chain)
    lines = (
        read_table(spark, data_dir, "sales_feed")
        .select("line_id", *pipeline_model.stages[0].getInputCols())
        .distinct()
    )
    preprocessed = pipeline_model.transform(lines)
    return preprocessed.select(
        *lines.columns, "quantity_z", "n_imputed", "n_indicators", "hot_indices"
    )


def line_preprocessing(text_columns: Sequence[str]) -> Pipeline:
    """Build the pipeline that transforms raw sales lines into the model inputs ``quantity_z`` and ``indicators``."""
    return Pipeline(
        stages=[
            MixedImputer(inputCols=[*text_columns, "quantity"], fillInfinite=True),
            ZScaler(inputCols=["quantity"], outputCols=["quantity_z"]),
            IndicatorEncoder(inputCols=list(text_columns), outputCol="indicators"),
        ]
    )


def label_encode_text_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    columns: Sequence[str] = DESCRIPTIVE_COLUMNS,
) -> DataFrame:
    """Write the label-encoded training and scoring lines, and return their shared vocabulary."""
    outputs = Outputs(spark, out_dir)
    lines = _load_split_lines(spark, data_dir, config)
    vocabulary = outputs.write("label_vocabulary", category_vocabulary(lines, columns))
    outputs.write(
        "label_encoded_lines",
        label_encode(lines, vocabulary, {name: name for name in columns}),
    )
    return vocabulary.drop("n_rows")


def one_hot_encode_text_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    columns: Sequence[str] = ("business", "category", "sfs_name"),
) -> DataFrame:
    """One-hot encode each line using the values seen in training, and save the indicator vocabulary."""
    lines = _load_split_lines(spark, data_dir, config)
    vocabulary = indicator_vocabulary(lines.where(col("frame") == "train"), columns)
    encoded = one_hot(
        lines,
        Outputs(spark, out_dir).write("indicator_vocabulary", vocabulary),
        columns,
    )
    return encoded.select(
        "frame",
        "material_id",
        "calendar_date",
        "quantity",
        "n_indicators",
        "hot_indices",
    )


def standard_scale_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Standardize the numeric features to z-scores, fitting on the training and scoring frames together.

    ``material_id`` is still needed as a key, so its z-score is stored in ``material_z``.
    """
    history = load_shop_history(spark, data_dir, config)
    frames = temporal_split(history.features(), history.forecast_origin).withColumn(
        "material_z", col("material_id")
    )
    frames = stage(
        frames.select(
            *config.keys,
            "calendar_date",
            "frame",
            "material_z",
            *config.feature_columns,
        )
    )

    numeric_features, _ = split_features_by_type(frames, config)
    columns_to_scale = [
        "material_z" if name == "material_id" else name for name in numeric_features
    ]
    moments = Outputs(spark, out_dir).write(
        "feature_moments", feature_moments(frames, columns_to_scale)
    )
    return standard_scale(frames, moments, columns_to_scale)


def _load_split_lines(
    spark: SparkSession, data_dir: str, config: ForecastConfig
) -> DataFrame:
    """Load the cleaned sales lines, tagged with ``frame``, up to the origin derived from the latest sale date."""
    lines = read_table(spark, data_dir, "shop_sales")
    origin = period_start_date(
        latest_sale_date(lines, formats=config.date_formats), config.forecast_days
    )
    return truncate_at_origin(clean_lines(lines, formats=config.date_formats), origin)

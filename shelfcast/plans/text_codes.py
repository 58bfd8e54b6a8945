"""Jobs for the outlet chain, whose string material codes must be numerically encoded for the learner.

Each job reads the ``outlet_sales`` table, or the CSV exports in ``sales_folder`` if given.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import filterfalse

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.models.alternatives import ridge_regression
from shelfcast.models.boosting import QUICK
from shelfcast.models.chains import PreprocessedLearner
from shelfcast.models.learner import Learner
from shelfcast.operators.encoding import IndicatorEncoder
from shelfcast.operators.features import split_features_by_type
from shelfcast.operators.history import SalesHistory
from shelfcast.operators.materials import index_material_codes
from shelfcast.operators.scaling import ZScaler
from shelfcast.operators.splits import temporal_split, explode_examples
from shelfcast.plans.common import evaluate, create_forecaster, write_evaluation
from shelfcast.session import map_concurrently, run_concurrently
from shelfcast.sources.sales_exports import read_sales_csv
from shelfcast.sources.tables import read_table
from shelfcast.storage.outputs import Outputs
from shelfcast.storage.staging import stage


def text_code_frames(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    sales_folder: str | None = None,
) -> DataFrame:
    """Write the outlets' training and scoring frames, and the mapping from each code to its ``material_index``."""
    outputs = Outputs(spark, out_dir)
    history = _load_outlet_history(spark, data_dir, config, sales_folder)
    mapping_df = outputs.write("outlet/material_index", index_material_codes(history))
    splits_df = temporal_split(history.features(), history.forecast_origin).join(
        mapping_df, "material_code"
    )
    columns = [
        "material_code",
        "calendar_date",
        "frame",
        "material_index",
        "sales",
        *config.feature_columns,
    ]
    return outputs.write("outlet/frames", splits_df, ["frame"]).select(*columns)


def text_code_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    learner: Learner = QUICK,
    sales_folder: str | None = None,
) -> DataFrame:
    """Run the direct forecast for the outlets and return it keyed by the original material codes.

    The trees treat the index as a numeric rather than a categorical feature, so there is no cardinality limit. A
    model is only valid with the index mapping it was trained on, so the mapping is saved in each model's folder.
    """
    outputs = Outputs(spark, out_dir)
    history = _load_outlet_history(spark, data_dir, config, sales_folder)
    mapping_df = stage(index_material_codes(history))
    examples_df = explode_examples(
        stage(history.features_with_targets().join(mapping_df, "material_code"))
    )
    forecaster = create_forecaster(outputs, history.config, learner, "outlet/models")
    evaluation = evaluate(
        outputs, "outlet/forecast", forecaster, examples_df, history.forecast_origin
    )
    mapping_tables = (
        f"outlet/models/{model.name}/material_index" for model in evaluation.models
    )
    map_concurrently(
        spark,
        lambda table: outputs.write(table, mapping_df),
        filterfalse(outputs.has, mapping_tables),
    )
    return evaluation.comparison


def one_hot_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    penalty: float = 1e-5,
    sales_folder: str | None = None,
) -> DataFrame:
    """Forecast outlet sales from standardized numeric features and one-hot encoded codes, which imply no ordering.

    Uses ridge regression, whose cost scales with the nonzero indicators rather than the total number of indicators.
    ``penalty`` shrinks rare codes towards the shared baseline, which is also used for codes unseen in training. Each
    model is saved with its fitted scaler and encoder, so it can score raw feature rows.

    Returns all forecasts with their ``scaled`` features, ``hot_indices`` and actual sales where available.
    """
    outputs = Outputs(spark, out_dir)
    history = _load_outlet_history(spark, data_dir, config, sales_folder)
    config = replace(
        history.config,
        excluded_features=(*config.excluded_features, history.config.id_feature),
    )
    features_df = stage(history.features_with_targets())
    origin = history.forecast_origin
    splits_df = temporal_split(features_df, origin)

    numeric_cols, flag_cols = split_features_by_type(splits_df, config)
    encoder = IndicatorEncoder(
        inputCols=["material_code", *flag_cols], outputCol="indicators"
    )
    stages = run_concurrently(
        spark,
        lambda: ZScaler(inputCols=numeric_cols).fit(splits_df),
        lambda: encoder.fit(splits_df.where(col("frame") == "train")),
    )
    learner = PreprocessedLearner(
        PipelineModel(stages), (*numeric_cols, "indicators"), ridge_regression(penalty)
    )
    forecaster = create_forecaster(outputs, config, learner, "outlet/one_hot/models")
    examples_df = explode_examples(features_df)
    models = forecaster.train(examples_df, origin)

    forecasts_df = learner.chain.transform(
        forecaster.forecast(models, examples_df, origin)
    )
    input_cols = array(*numeric_cols).alias("scaled"), "n_indicators", "hot_indices"
    comparison_df = forecasts_df.select(
        "horizon", "material_code", "calendar_date", *input_cols, "pre_sales", "sales"
    )
    return write_evaluation(outputs, "outlet/one_hot", models, comparison_df).comparison


def _load_outlet_history(
    spark: SparkSession, data_dir: str, config: ForecastConfig, sales_folder: str | None
) -> SalesHistory:
    if sales_folder:
        sales_df = read_sales_csv(spark, sales_folder, text_codes=True)
    else:
        sales_df = read_table(spark, data_dir, "outlet_sales")
    return SalesHistory.from_lines(
        sales_df, replace(config, keys=("material_code",), id_feature="material_index")
    )

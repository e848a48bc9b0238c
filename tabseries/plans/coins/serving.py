"""Save the best forecast model and serve predictions from its model directory alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, when

from tabseries.calendars.flags import FLAG_COLUMNS
from tabseries.ml.metrics import REGRESSION_MEASURES
from tabseries.ml.serving import ServedModel
from tabseries.plans.coins.features import TARGET
from tabseries.plans.coins.forecast import (
    TREES,
    after_training,
    coin_price_forecast,
    feature_rows,
)
from tabseries.plans.coins.series import read_prices
from tabseries.sources.snapshots import DAY_KEY
from tabseries.workspace import RunFolder


def train_best_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    trees: int = TREES,
    output_dir: str | None = None,
) -> DataFrame:
    """Train the four models, save the best with its scaler, and return every model's metrics."""
    leaderboard = coin_price_forecast(
        spark, data_dir, trees=trees, model_dir=model_dir, output_dir=output_dir
    )
    return leaderboard.select("model", *REGRESSION_MEASURES)


def forecast_with_saved_model(
    daily: DataFrame, model_dir: str, version: int | None = None
) -> DataFrame:
    """Predict next prices from stored rows using the latest saved model or an earlier `version`.

    Nothing is refitted. `role` is 'test' for rows after the training period with a known next
    price, and 'next' for each coin's latest row. Rows with missing features are dropped.
    """
    model = ServedModel.load(daily.sparkSession, model_dir, version)
    uses_holidays = not set(FLAG_COLUMNS.values()).isdisjoint(model.features)
    features_df = feature_rows(daily, uses_holidays).dropna(subset=model.features)
    is_last = isnull(TARGET)
    metadata_types = {"model": "string", "train_rows": "long", "test_mape": "double"}
    return model.predict(
        features_df.filter(is_last | after_training(model.metadata))
    ).select(
        *DAY_KEY,
        when(is_last, "next").otherwise("test").alias("role"),
        TARGET,
        "prediction",
        *(
            lit(model.metadata[key]).cast(dtype).alias(key)
            for key, dtype in metadata_types.items()
        ),
    )


def coin_best_model_serving(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_version: int | None = None,
    trees: int = TREES,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the saved best model and forecast the held-out days and each coin's next price.

    If `model_dir` is not set, the best of four models is trained and saved first. Training writes
    these side outputs: `model`, every model's `test_metrics`, and those of `coin_price_forecast`.
    `model_version` rolls back to an earlier model in `model_dir`, e.g. after a poor retraining run.
    """
    if model_dir is None:
        if model_version is not None:
            raise ValueError("model_version needs a model_dir")
        run = RunFolder(spark, "best-model", output_dir)
        model_dir = run.path("model")
        run.save(
            test_metrics=train_best_model(spark, data_dir, model_dir, trees, run.root)
        )
    return forecast_with_saved_model(
        read_prices(spark, data_dir), model_dir, model_version
    )


JOBS = (coin_best_model_serving,)

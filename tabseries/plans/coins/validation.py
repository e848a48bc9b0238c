"""Forecast validation: walk-forward backtesting and post-deployment drift monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide, unix_date

from tabseries.concurrency import map_concurrently
from tabseries.frames import union_by_name
from tabseries.ml.metrics import REGRESSION_MEASURES, regression_metrics
from tabseries.ml.regression import FOREST_PARTS, Regressor
from tabseries.ml.splits import expanding_window_splits
from tabseries.ml.training import max_concurrent_fits, with_feature_vector
from tabseries.plans.coins.features import TARGET
from tabseries.plans.coins.forecast import (
    FEATURES,
    TREES,
    ForecastDataset,
    after_training,
    feature_rows,
    save_baseline_model,
    scorable_rows,
    study_estimators,
)
from tabseries.plans.coins.series import read_prices
from tabseries.sources.snapshots import DAY_KEY
from tabseries.workspace import RunFolder, materialize, release_shuffle_files

BACKTESTED_MODELS = ("linear", "random_forest")
WINDOW_DAYS = 30
ALERT_PERCENT = 15.0


def monitor_saved_model(
    rows: DataFrame,
    model_dir: str,
    days: int = WINDOW_DAYS,
    threshold: float = ALERT_PERCENT,
) -> DataFrame:
    """Compute a saved model's rolling MAPE on labeled rows after its training period.

    The window is partitioned by coin and covers the current and previous `days` - 1 calendar days.
    A target of 0 yields a null error. `alert` is true when the MAPE exceeds `threshold`.
    """
    if days < 1:
        raise ValueError(f"the window must hold at least one day, not {days}")
    model = Regressor.load(rows.sparkSession, model_dir)
    post_training_df = rows.filter(after_training(model.metadata))
    predictions = model.predict(
        post_training_df.dropna(subset=[*model.features, TARGET])
    )
    abs_pct_error = 100 * F.abs(try_divide(col("prediction") - col(TARGET), TARGET))
    coin_window = Window.partitionBy("coin_id").orderBy(unix_date("price_date"))
    rolling_window = coin_window.rangeBetween(1 - days, 0)
    rolling_mape = avg(abs_pct_error).over(rolling_window)
    return predictions.select(
        *DAY_KEY,
        TARGET,
        "prediction",
        count(abs_pct_error).over(rolling_window).cast("int").alias("scored_rows"),
        rolling_mape.alias(f"mape_{days}d"),
        coalesce(rolling_mape > threshold, lit(False)).alias("alert"),
    )


def coin_walk_forward_backtest(
    spark: SparkSession, data_dir: str, *, folds: int = 5, trees: int = TREES
) -> DataFrame:
    """Backtest the linear baseline and the random forest with expanding-window splits.

    The scaler and models are refitted on each fold's training set. Concurrency is limited to the
    number of folds the executors can cache, and each fold releases its shuffle files after scoring.
    """
    features_df = feature_rows(read_prices(spark, data_dir)).select(
        *DAY_KEY, TARGET, *FEATURES
    )
    complete_df = materialize(features_df.dropna(), "complete-rows")
    splits = dict(
        enumerate(
            expanding_window_splits(complete_df, "price_date", ["coin_id"], folds),
            start=1,
        )
    )

    def evaluate_fold(fold: int) -> DataFrame:
        dataset = ForecastDataset.from_split(splits[fold], FEATURES)
        estimators = {name: study_estimators(trees)[name] for name in BACKTESTED_MODELS}
        predictions = dataset.test_predictions(dataset.fit(estimators))
        release_shuffle_files(spark)
        return regression_metrics(predictions, TARGET, BACKTESTED_MODELS).select(
            lit(fold).alias("fold"),
            "model",
            *dataset.split.size_columns(),
            predictions.agg(F.min("price_date")).scalar().alias("test_start"),
            predictions.agg(F.max("price_date")).scalar().alias("test_end"),
            *REGRESSION_MEASURES,
        )

    max_fits = max_concurrent_fits(
        with_feature_vector(complete_df, FEATURES), splits[folds].train_rows
    )
    metrics = map_concurrently(
        spark, evaluate_fold, splits, at_once=max(max_fits // FOREST_PARTS, 1)
    )
    return union_by_name(metrics.values())


def coin_forecast_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    days: int = WINDOW_DAYS,
    threshold: float = ALERT_PERCENT,
) -> DataFrame:
    """Monitor a saved model for drift, returning each coin's rolling MAPE and an alert flag.

    If `model_dir` is not set, the baseline model is first trained and saved to a scratch directory.
    """
    features_df = scorable_rows(spark, data_dir)
    if model_dir is None:
        model_dir = RunFolder(spark, "saved-model").path("linear")
        save_baseline_model(features_df, model_dir)
    return monitor_saved_model(features_df, model_dir, days, threshold)


JOBS = (coin_walk_forward_backtest, coin_forecast_monitor)

"""Reports on stored prices: monthly aggregates, rebounds, risk and data quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from tabseries.concurrency import run_concurrently
from tabseries.frames import aggregate_rows, alias_columns
from tabseries.functions.aggregates import null_count
from tabseries.functions.dates import DateLike, month_start
from tabseries.operators.drawdowns import (
    HIGH_RISK,
    LOW_RISK,
    MEDIUM_RISK,
    RiskThresholds,
    monthly_risk,
    rebounds,
)
from tabseries.operators.frequencies import pivot_table
from tabseries.operators.ordering import keep_last
from tabseries.operators.quantiles import bounded_group_aggregates
from tabseries.operators.upsert import upsert
from tabseries.plans.coins.features import trend_features, with_features
from tabseries.plans.coins.loading import open_store, read_snapshots
from tabseries.plans.coins.series import (
    COIN_SERIES,
    MARKET_CAP,
    PRICE,
    VOLUME,
    to_series,
    filled_series,
    priced_series,
    read_prices,
)
from tabseries.sources.snapshots import DAY_KEY, filter_valid_snapshots, with_amounts
from tabseries.store.prices import PriceStore, snapshots_to_daily_rows
from tabseries.workspace import RunFolder, materialize, repartition_if_small

FALLS = 3


def monthly_report(daily: DataFrame) -> DataFrame:
    """Compute the mean, minimum, maximum and count of non-null prices per coin and month."""
    return (
        daily.filter(col(PRICE).isNotNull())
        .groupBy("coin_id", month_start("price_date").alias("month_start"))
        .agg(
            (F.sum(PRICE).cast("double") / count("*")).alias("avg_price"),
            F.min(PRICE).alias("min_price"),
            F.max(PRICE).alias("max_price"),
            count("*").alias("num_days"),
        )
    )


def rebound_events(daily: DataFrame, falls: int = FALLS) -> DataFrame:
    return rebounds(daily.select(*DAY_KEY, PRICE), COIN_SERIES, PRICE, falls)


def rebound_report(daily: DataFrame, events: DataFrame) -> DataFrame:
    """Summarize `rebound_events` per coin: mean increase, event count and latest market cap.

    The market cap comes from the coin's latest row, even if its price is null. Only that row's
    payload is parsed.
    """
    avg_increase_pct = try_divide(100 * F.sum("rise"), count("rise"))
    rebound_stats = events.groupBy("coin_id").agg(
        avg_increase_pct.cast("decimal(30,2)").alias("avg_increase_pct"),
        count("*").alias("num_recovery_events"),
    )
    latest_rows = keep_last(
        daily.select(*DAY_KEY, "raw_json"), ["coin_id"], ["price_date"]
    )
    market_caps = with_amounts(latest_rows, "raw_json", MARKET_CAP).select(
        "coin_id", col(MARKET_CAP).alias("current_market_cap_usd")
    )
    return rebound_stats.join(market_caps, "coin_id")


def summarize_store(
    spark: SparkSession,
    store_dir: str,
    coins: Sequence[str] | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Summarize a price store per coin and month: mean price, latest features and rebound count.

    Months without a price are excluded, and the store is not modified. Null filling, windows and
    streaks span month boundaries within the selected date range.
    Side outputs: `monthly_report`, `features` and `rebound_report`.
    """
    store = PriceStore(spark, store_dir)
    if not store.daily.exists():
        raise FileNotFoundError(f"there is no price store in {store_dir}")
    daily = store.days(coins, start, end)
    run_folder = RunFolder(spark, "store-study", output_dir)

    def find_rebounds() -> DataFrame:
        events = materialize(rebound_events(daily), "rebounds")
        run_folder.save(rebound_report=rebound_report(daily, events))
        return events

    monthly_stats, features, events = run_concurrently(
        spark,
        lambda: run_folder.save_and_reload("monthly_report", monthly_report(daily)),
        lambda: run_folder.save_and_reload(
            "features", with_features(filled_series(daily))
        ),
        find_rebounds,
    )
    join_keys = ["coin_id", "month_start"]
    month = month_start("price_date").alias("month_start")
    feature_cols = [
        "risk_type",
        "price_trend_7d",
        "price_var_7d",
        "volume_7d_avg",
        MARKET_CAP,
    ]
    daily_features = features.select(
        "coin_id", month, col("price_date").alias("last_date"), *feature_cols
    )
    event_counts = events.groupBy("coin_id", month).agg(
        count("*").alias("num_recovery_events")
    )
    return (
        monthly_stats.select(*join_keys, "avg_price", "num_days")
        .join(keep_last(daily_features, join_keys, ["last_date"]), join_keys)
        .join(event_counts, join_keys, "left")
        .fillna({"num_recovery_events": 0})
    )


def coin_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean, minimum and maximum price for each coin-month with a non-null price."""
    return monthly_report(read_prices(spark, data_dir))


def coin_drop_recovery(
    spark: SparkSession, data_dir: str, *, falls: int = FALLS
) -> DataFrame:
    """Report each coin's mean rebound and latest market cap.

    A rebound follows at least `falls` consecutive price drops. Coins without one are excluded.
    """
    daily = read_prices(spark, data_dir)
    return rebound_report(daily, rebound_events(daily, falls))


def coin_loaded_store_study(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest the snapshots into a price store, then summarize the store per coin and month.

    Side outputs: `store`, plus those of `summarize_store`.
    """
    run_folder = RunFolder(spark, "store-study", output_dir)
    store = open_store(spark, data_dir, run_folder.path("store"))
    store.ingest(read_snapshots(spark, data_dir))
    return summarize_store(spark, store.root, output_dir=run_folder.root)


def coin_monthly_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    high: float = RiskThresholds.high,
    medium: float = RiskThresholds.medium,
) -> DataFrame:
    """Label each coin-month's risk by its worst compounded two-day drop and worst one-day drop."""
    prices = priced_series(read_prices(spark, data_dir))
    return monthly_risk(prices, COIN_SERIES, PRICE, RiskThresholds(high, medium))


def coin_risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each coin's days in high-, medium- and low-risk months."""
    pivot_cols = {
        "high_risk_days": HIGH_RISK,
        "medium_risk_days": MEDIUM_RISK,
        "low_risk_days": LOW_RISK,
    }
    risk_by_month = coin_monthly_risk(spark, data_dir)
    return pivot_table(
        risk_by_month, ["coin_id"], "risk_type", pivot_cols, value="days"
    )


def coin_ingest_risk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the coin-months whose risk label would be added, changed or removed by ingestion.

    A correction can affect later months, so all labels are recomputed for each coin with a valid
    snapshot.
    """
    snapshots = filter_valid_snapshots(read_snapshots(spark, data_dir))
    updates = materialize(
        snapshots_to_daily_rows(snapshots).select(*DAY_KEY, PRICE), "delivered"
    )
    stored_prices = read_prices(spark, data_dir).select(*DAY_KEY, PRICE)
    prices_before = stored_prices.join(
        updates.select("coin_id").distinct(), "coin_id", "semi"
    )

    def compute_risk_labels(daily: DataFrame, output_col: str) -> DataFrame:
        risk_by_month = monthly_risk(priced_series(daily), COIN_SERIES, PRICE)
        return risk_by_month.select(
            "coin_id", "month_start", col("risk_type").alias(output_col)
        )

    prices_after = upsert(prices_before, updates, DAY_KEY)
    return (
        compute_risk_labels(prices_before, "risk_before")
        .join(
            compute_risk_labels(prices_after, "risk_after"),
            ["coin_id", "month_start"],
            "full",
        )
        .filter(~col("risk_before").eqNullSafe(col("risk_after")))
    )


def coin_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each coin's stored rows: date range, null counts and price distribution."""
    return (
        to_series(repartition_if_small(read_prices(spark, data_dir), "coin_id"))
        .groupBy("coin_id")
        .agg(
            count("*").alias("records"),
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
            null_count(PRICE).alias("null_prices"),
            null_count(VOLUME).alias("null_volumes"),
            null_count(MARKET_CAP).alias("null_market_caps"),
            *alias_columns(bounded_group_aggregates(PRICE)),
        )
    )


def coin_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each coin's rolling price trend and price variance."""
    measures = trend_features()
    aggs_by_measure = {
        name: {"n": count(name), **bounded_group_aggregates(name)} for name in measures
    }
    daily = repartition_if_small(read_prices(spark, data_dir), "coin_id")
    features = priced_series(daily).withColumns(measures)
    return aggregate_rows(features, "measure", aggs_by_measure, by=["coin_id"])


JOBS = (
    coin_monthly_report,
    coin_drop_recovery,
    coin_loaded_store_study,
    coin_monthly_risk,
    coin_risk_distribution,
    coin_ingest_risk_changes,
    coin_quality_summary,
    coin_trend_summary,
)

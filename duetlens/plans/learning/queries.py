"""Queries that fit models to the tables in an input directory and log evaluation metrics where available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duetlens.plans.catalog import releases
from duetlens.plans.learning import (
    comment_lead,
    day_effects,
    forecast,
    hits,
    imputation,
    launch_shapes,
    rate_intervals,
    recommendation,
)
from duetlens.plans.models import gains, interest
from duetlens.plans.models.queries import daily_gains, video_daily_gains
from duetlens.sources.inputs import Inputs


def market_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market-wide day effects, controlling for which pairings were polled on each day."""
    return day_effects.market_day_effects(daily_gains(spark, data_dir))


def comment_lead_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test, per label, whether lagged comments predict view gains beyond lagged views alone."""
    return comment_lead.compare_models(daily_gains(spark, data_dir))


def label_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each label's engagement rate with a 95% confidence interval."""
    return rate_intervals.bootstrap(
        gains.get_latest_videos(Inputs(spark, data_dir).engagement)
    )


def view_gain_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one-step-ahead forecasts of each pairing's view gains over the last two weeks."""
    return forecast.backtest(daily_gains(spark, data_dir)).reported()


def hit_video_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent launch's probability of 250,000 views after two weeks, from its first three days."""
    bronze = Inputs(spark, data_dir).engagement
    today = gains.filter_valid_video_rows(bronze).agg(F.max("snapshot_date")).first()[0]
    return hits.predict(gains.launch_days(bronze), today).reported()


def launch_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster new videos into four launch shapes, from front-loaded to gradual."""
    return launch_shapes.cluster(
        gains.launch_days(Inputs(spark, data_dir).engagement)
    ).reported()


def interest_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute search interest for days without a score, and evaluate on held-out scores."""
    return imputation.impute(
        interest.get_daily_scores(Inputs(spark, data_dir).interest)
    ).reported()


def release_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each active pairing a release date in the next two weeks, and flag the recommended releases."""
    inputs = Inputs(spark, data_dir)
    scores = interest.get_daily_scores(inputs.interest)
    launches = gains.find_launches(inputs.engagement)
    gain_series = daily_gains(spark, data_dir), video_daily_gains(spark, data_dir)
    return recommendation.recommend(
        *gain_series,
        scores,
        launches,
        releases.get_active_releases(inputs.announcements),
        inputs.pairings,
    )

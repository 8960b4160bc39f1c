"""Named report queries over the tables in an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duetlens.plans.catalog import releases
from duetlens.plans.ingest import searches
from duetlens.plans.models import gains, gold, interest, silver
from duetlens.plans.models.queries import (
    daily_gains,
    daily_totals,
    latest_snapshot,
    video_daily_gains,
)
from duetlens.plans.reports import (
    attribution,
    comparison,
    conversion,
    estimates,
    launches,
    lead_lag,
    momentum,
    rankings,
    stitching,
)
from duetlens.sources.inputs import Inputs


def overview_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the latest pairing totals by label and genre, by label, and overall."""
    return rankings.build_overview(_load_latest_pairing_days(spark, data_dir))


def top_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's four most viewed pairings as candidates for tracking."""
    return rankings.get_top_pairings(_load_latest_pairing_days(spark, data_dir))


def weekly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each label's pairings by weekly view gain and include their previous rank."""
    return rankings.weekly_leaderboard(
        gains.aggregate_pairing_days(daily_totals(spark, data_dir))
    )


def label_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily reach and engagement rate by label in the focus genre, counting shared videos once."""
    return comparison.compare_by_label(latest_snapshot(spark, data_dir))


def mascot_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily reach and engagement rate between labels with and without a mascot program."""
    return comparison.compare_by_mascot_program(
        latest_snapshot(spark, data_dir), Inputs(spark, data_dir).labels
    )


def country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which countries show search interest in each pairing, and how consistently."""
    return comparison.compute_country_reach(
        interest.get_country_scores(Inputs(spark, data_dir).interest)
    )


def market_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each label's monthly share of view gains per genre, including genres where it has no presence."""
    return comparison.compute_market_whitespace(
        video_daily_gains(spark, data_dir), Inputs(spark, data_dir).labels
    )


def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-of-week seasonality of each label's view gains."""
    return momentum.compute_weekday_seasonality(daily_gains(spark, data_dir))


def rolling_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pairing's momentum as the ratio of its 7-day to its 28-day mean gain."""
    return momentum.rolling_momentum(daily_gains(spark, data_dir))


def comment_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a pairing's comment gain spikes above its baseline."""
    return momentum.comment_spikes(daily_gains(spark, data_dir))


def spike_view_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each label's median daily view lift in the week after a comment spike."""
    return momentum.spike_view_response(daily_gains(spark, data_dir))


def lead_lag_by_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate comment gain with view gain per pairing, at lags of up to a week in either direction."""
    return lead_lag.correlate_comments_by_pairing(daily_gains(spark, data_dir))


def lead_lag_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate comment gain with view gain per label, at lags of up to a week in either direction."""
    return lead_lag.correlate_comments_by_label(daily_gains(spark, data_dir))


def release_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lag in days at which comment gain correlates most strongly with view gain, per label."""
    return lead_lag.select_best_lag(lead_lag_by_label(spark, data_dir))


def video_release_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each label's best comment-to-view lag within videos, controlling for video size and trend."""
    return lead_lag.select_best_lag(
        lead_lag.correlate_comments_within_videos(video_daily_gains(spark, data_dir))
    )


def music_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each label's time from a pairing's trailer to its music video and compare their first weeks."""
    inputs = Inputs(spark, data_dir)
    videos = releases.build_video_dimension(
        inputs.publications, inputs.pairings, video_daily_gains(spark, data_dir)
    )
    return conversion.music_conversion(videos)


def interest_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate search interest with view gain per pairing, at lags of up to a week in either direction."""
    scores = interest.get_daily_scores(Inputs(spark, data_dir).interest)
    return lead_lag.correlate_searches_by_pairing(scores, daily_gains(spark, data_dir))


def interest_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of view gain with respect to search interest, per label and lag."""
    scores = interest.get_daily_scores(Inputs(spark, data_dir).interest)
    return lead_lag.estimate_search_elasticity(scores, daily_gains(spark, data_dir))


def interest_series_stitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch each keyword's overlapping monthly search series into one series on a common scale."""
    inputs = Inputs(spark, data_dir)
    return stitching.stitch(
        searches.get_trailing_month_scores(inputs.attempts, inputs.points)
    )


def views_delta_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each change in a pairing's views into organic growth, added videos and removed videos."""
    return attribution.decompose_view_deltas(
        silver.get_view_snapshots(Inputs(spark, data_dir).engagement)
    )


def shared_video_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute views to each pairing, splitting shared videos to avoid double counting."""
    return attribution.attribute_shared_views(
        silver.get_view_snapshots(Inputs(spark, data_dir).engagement)
    )


def release_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the view lift on a pairing's older videos in the week after a new release."""
    return attribution.release_lift(
        silver.get_view_snapshots(Inputs(spark, data_dir).engagement)
    )


def launch_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each label's view curve for new videos over their first 28 days."""
    return launches.compute_view_curves(
        gains.launch_days(Inputs(spark, data_dir).engagement)
    )


def milestone_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time for each label's new videos to reach 100,000 views, accounting for right censoring."""
    return launches.milestone_speed(
        gains.launch_days(Inputs(spark, data_dir).engagement)
    )


def video_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power-law decay to each new video's daily views to help time the next release."""
    return launches.fit_power_law_decay(
        gains.launch_days(Inputs(spark, data_dir).engagement)
    )


def approx_gain_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of videos' daily view gains per label and genre."""
    return estimates.estimate_gain_quantiles(video_daily_gains(spark, data_dir))


def _load_latest_pairing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return gains.get_latest_pairing_days(
        gold.compute_latest_totals(Inputs(spark, data_dir).engagement)
    )

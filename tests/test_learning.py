"""Tests for estimates and fitted models against brute-force references, held-out rows and synthetic effects."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from duetlens import plain_sql, tables
from duetlens.plans.catalog import releases
from duetlens.plans.learning import (
    comment_lead,
    day_effects,
    forecast,
    hits,
    imputation,
    rate_intervals,
    recommendation,
)
from duetlens.plans.models import gains, gold, interest
from duetlens.plans.reports import estimates, lead_lag
from duetlens.registry import QUERIES
from duetlens.sources.inputs import Inputs
from tests.comparison import run_sql
from tests.support import (
    collect_multiset,
    day,
    make_catalog_entry,
    make_df,
    make_timestamp,
    score,
    make_snapshot,
)

GAINS_SCHEMA = """snapshot_date date, pairing_id string, label_id string, genre string, gap_days int, view_gain double,
    comment_gain double"""


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(name, data_dir) -> pd.DataFrame:
    return run_sql(plain_sql.build_statement(name), data_dir).to_pandas(
        date_as_object=False
    )


def run_spark_query(spark, name, data_dir) -> pd.DataFrame:
    return QUERIES[name](spark, data_dir).toArrow().to_pandas(date_as_object=False)


def index_by_key(df, *columns) -> dict:
    """Collect the last column into a dict keyed by a tuple of the preceding columns."""
    return {row[:-1]: row[-1] for row in df.select(*columns).collect()}


def make_gain_series(
    pairing, views, comments=None, label="la", first_day=1
) -> list[tuple]:
    pairs = zip(views, comments or [0] * len(views), strict=True)
    return [
        (day(first_day + n), pairing, label, "GL", 1, float(v), float(c))
        for n, (v, c) in enumerate(pairs)
    ]


def r_squared(predictors, target) -> tuple[float, np.ndarray]:
    design = np.column_stack([predictors, np.ones(len(target))])
    weights = np.linalg.lstsq(design, target)[0]
    return 1 - np.var(target - design @ weights) / np.var(target), weights[:-1]


class TestLeadLag:
    @pytest.fixture
    def planted(self, spark):
        comments = Random(1).choices(range(1, 99), k=60)
        rows = make_gain_series(
            "echo", [9, 9] + [10 * c + 9 for c in comments[:-2]], comments
        )
        rows += make_gain_series("flat", [0.1] * 60, comments, label="flat")
        return make_df(
            spark, GAINS_SCHEMA, rows + make_gain_series("mute", comments, label="mute")
        )

    def test_detects_known_lag_and_excludes_constant_series(self, planted):
        [best_lag] = lead_lag.select_best_lag(
            lead_lag.correlate_comments_by_label(planted)
        ).collect()
        assert (best_lag.label_id, best_lag.best_lag_days, best_lag.correlation) == (
            "la",
            2,
            pytest.approx(1),
        )

    def test_per_video_correlation_detects_lag_masked_by_missing_snapshots(self, spark):
        comments = Random(2).choices(range(1, 99), k=62)
        totals = zip(
            np.cumsum(comments[:-2]).tolist(),
            np.cumsum(comments[2:]).tolist(),
            strict=True,
        )
        rows = [
            make_snapshot(n, "p", "steady", 10 * views, 0, comment_count)
            for n, (views, comment_count) in enumerate(totals, start=1)
        ]
        rows += [
            make_snapshot(n, "p", "flickering", 10**6, 0, 10**4)
            for n in range(1, 61)
            if n % 11
        ]
        bronze_df = make_df(spark, tables.BRONZE_ENGAGEMENT, rows)
        aggregate_df = lead_lag.correlate_comments_by_label(
            gains.daily_gains(gold.compute_daily_totals(bronze_df))
        )
        per_video_df = lead_lag.correlate_comments_within_videos(
            gains.compute_video_gains(bronze_df)
        )
        assert [
            lead_lag.select_best_lag(df).first().best_lag_days
            for df in (aggregate_df, per_video_df)
        ] == [0, 2]

    def test_regression_detects_known_lag_and_handles_constant_series(self, planted):
        fits = {
            row.label_id: row for row in comment_lead.compare_models(planted).collect()
        }
        assert (fits["la"].strongest_lag_days, fits["la"].r2_with_comments) == (
            2,
            pytest.approx(1),
        )
        assert (fits["flat"].r2_views, fits["flat"].r2_with_comments) == (None, None)
        assert fits["mute"].r2_with_comments == pytest.approx(fits["mute"].r2_views)

    def test_regression_matches_numpy_least_squares(self, spark, data_dir):
        daily_gains = run_reference_sql("daily_gains", data_dir).set_index(
            ["pairing_id", "snapshot_date"], drop=False
        )

        def get_lagged_values(column, lag):
            keys = zip(
                daily_gains["pairing_id"],
                daily_gains["snapshot_date"] - pd.Timedelta(days=lag),
                strict=True,
            )
            return daily_gains[column].reindex(list(keys)).to_numpy()

        comment_lags = (get_lagged_values("comment_gain", lag) for lag in range(1, 8))
        values = np.column_stack(
            [
                get_lagged_values("view_gain", 0),
                get_lagged_values("view_gain", 1),
                *comment_lags,
            ]
        )
        is_valid = (values >= 0).all(axis=1) & (daily_gains["genre"] == "GL").to_numpy()
        sample_sizes = daily_gains["label_id"][is_valid].value_counts()
        result = run_spark_query(spark, "comment_lead_model", data_dir).set_index(
            "label_id"
        )
        assert (
            result["observations"].to_dict()
            == sample_sizes[sample_sizes >= 30].to_dict()
            != {}
        )
        for label, fit in result.iterrows():
            log_values = np.log1p(
                values[is_valid & (daily_gains["label_id"] == label).to_numpy()]
            )
            full_r2, weights = r_squared(log_values[:, 1:], log_values[:, 0])
            assert fit["r2_views"] == pytest.approx(
                r_squared(log_values[:, 1], log_values[:, 0])[0]
            )
            assert fit["r2_with_comments"] == pytest.approx(full_r2)
            assert fit["strongest_lag_days"] == 1 + weights[1:].argmax()


class TestDayEffects:
    def test_matches_dummy_variable_regression(self, spark, data_dir):
        valid_gains = run_reference_sql("daily_gains", data_dir).query(
            "gap_days == 1 and view_gain > 0"
        )
        day_dummies = pd.get_dummies(valid_gains["snapshot_date"])
        design = np.hstack(
            [day_dummies, pd.get_dummies(valid_gains["pairing_id"])]
        ).astype(float)
        effects = np.linalg.lstsq(design, np.log(valid_gains["view_gain"]))[0][
            : day_dummies.shape[1]
        ]
        result = run_spark_query(spark, "market_day_effects", data_dir).sort_values(
            "snapshot_date"
        )
        assert result["pairing_count"].tolist() == day_dummies.sum().tolist()
        assert result["day_factor"].to_numpy() == pytest.approx(
            np.exp(effects - effects.mean())
        )

    def test_centres_each_connected_component_separately(self, spark):
        rows = make_gain_series("a", [10, 20]) + make_gain_series(
            "b", [500, 1000], first_day=2
        )
        rows += make_gain_series("c", [7, 63, -5], first_day=10) + make_gain_series(
            "d", [3], first_day=20
        )
        effects_df = day_effects.market_day_effects(make_df(spark, GAINS_SCHEMA, rows))
        factors_by_day = {
            row.snapshot_date.day: row.day_factor for row in effects_df.collect()
        }
        assert factors_by_day == pytest.approx(
            {1: 0.5, 2: 1, 3: 2, 10: 1 / 3, 11: 3, 20: 1}
        )


class TestForecast:
    def test_covers_last_two_weeks_and_beats_naive_baseline(self, spark, data_dir):
        valid_gains = (
            run_reference_sql("daily_gains", data_dir)
            .dropna(subset="view_gain")
            .sort_values(["pairing_id", "snapshot_date"])
        )
        valid_gains["naive_gain"] = valid_gains.groupby("pairing_id")[
            "view_gain"
        ].shift()
        is_recent = valid_gains["snapshot_date"] > valid_gains[
            "snapshot_date"
        ].max() - pd.Timedelta(days=14)
        holdout = valid_gains[is_recent].dropna(subset="naive_gain")
        result = run_spark_query(spark, "view_gain_forecast", data_dir).sort_values(
            ["pairing_id", "snapshot_date"]
        )
        assert (
            result.iloc[:, :4].values.tolist()
            == holdout[result.columns[:4]].values.tolist()
        )

        actual, naive, predicted = (
            np.log1p(result.iloc[:, 2:].clip(lower=0)).to_numpy().T
        )
        assert np.isfinite(predicted).all() and (result["predicted_gain"] >= 0).all()
        assert np.linalg.norm(predicted - actual) <= 0.9 * np.linalg.norm(
            naive - actual
        )

    def test_beats_naive_baseline_without_training_data(self, spark, sample_dir):
        bronze_df = Inputs(spark, sample_dir).engagement
        latest_date = bronze_df.agg(F.max("snapshot_date")).first()[0]
        recent_df = bronze_df.where(
            F.datediff(F.lit(latest_date), "snapshot_date") < 16
        )
        summary = forecast.backtest(
            gains.daily_gains(gold.compute_daily_totals(recent_df))
        ).summary.first()
        assert summary.rows >= 1000 and summary.model_error <= 0.9 * summary.naive_error

    def test_has_no_lookahead_leakage(self, spark, odd_dir):
        original_df = QUERIES["daily_gains"](spark, odd_dir)
        factor = F.when(F.col("snapshot_date") >= "2025-12-31", 1000).otherwise(1)
        perturbed_df = original_df.withColumns(
            {column: F.col(column) * factor for column in ("view_gain", "comment_gain")}
        )
        expected, actual = (
            index_by_key(
                forecast.backtest(df).rows.where("snapshot_date = '2025-12-31'"),
                "pairing_id",
                "predicted_gain",
            )
            for df in (original_df, perturbed_df)
        )
        assert expected and expected == pytest.approx(actual)


class TestImputation:
    def test_imputes_exactly_the_missing_and_held_out_days(self, spark, data_dir):
        expected = {}
        for pairing, group in run_reference_sql(
            "fact_search_interest", data_dir
        ).groupby("pairing_id"):
            scores = group.set_index("snapshot_date")["interest_score"]
            train_scores = scores[scores.index.day % 7 != 0]
            if train_scores.empty:
                continue
            for missing_date in pd.date_range(
                scores.index.min(), scores.index.max()
            ).difference(train_scores.index):
                expected[missing_date, pairing] = (
                    scores.get(missing_date, -1),
                    round(train_scores.mean(), 9),
                )
        result = run_spark_query(spark, "interest_imputation", data_dir).fillna(
            {"held_out_score": -1}
        )
        assert (
            len(result) == len(expected)
            and result["estimated_score"].between(0, 100).all()
        )
        assert {
            row[:2]: (row[2], round(row[3], 9))
            for row in result.itertuples(index=False)
        } == expected

    def test_beats_mean_baseline_and_reports_mae(self, spark, sample_dir):
        fitted = imputation.impute(
            interest.get_daily_scores(Inputs(spark, sample_dir).interest)
        )
        holdout = fitted.rows.toPandas().dropna()
        model_mae, baseline_mae = (
            holdout[["estimated_score", "baseline_score"]]
            .sub(holdout["held_out_score"], axis=0)
            .abs()
            .mean()
        )
        assert model_mae <= 0.85 * baseline_mae
        assert tuple(fitted.summary.first()) == pytest.approx(
            (len(holdout), model_mae, baseline_mae)
        )

    def test_held_out_scores_do_not_leak_into_estimates(self, spark, odd_dir):
        original_df = interest.get_daily_scores(Inputs(spark, odd_dir).interest)
        perturbed_df = original_df.withColumn(
            "interest_score",
            F.expr("if(day(snapshot_date) % 7 = 0, 100, interest_score)"),
        )
        expected, actual = (
            index_by_key(
                imputation.impute(df).rows,
                "snapshot_date",
                "pairing_id",
                "estimated_score",
            )
            for df in (original_df, perturbed_df)
        )
        assert expected == pytest.approx(actual)


class TestHits:
    def test_returns_recent_launches_with_outcomes(self, spark, data_dir):
        launches = run_reference_sql("launch_days", data_dir).sort_values("age_days")
        latest_date = run_reference_sql("video_daily_gains", data_dir)[
            "snapshot_date"
        ].max()
        recent = launches[launches["first_date"] > latest_date - pd.Timedelta(days=42)]
        outcomes = (
            recent[recent["age_days"] >= 14]
            .groupby("video_id")["view_count"]
            .first()
            .dropna()
            >= 250_000
        )
        result = run_spark_query(spark, "hit_video_prediction", data_dir).set_index(
            "video_id", verify_integrity=True
        )
        assert result["is_hit"].to_dict() == {
            video: outcomes.get(video) for video in recent["video_id"]
        }
        assert result["hit_probability"].between(0, 1).all()

    def test_ranks_hits_higher_using_only_early_data(self, spark, sample_dir):
        original_df = gains.launch_days(Inputs(spark, sample_dir).engagement)
        as_of_date = original_df.agg(F.max("snapshot_date")).first()[0]
        fitted = hits.predict(original_df, as_of_date)
        labelled = fitted.rows.toPandas().dropna().astype({"is_hit": bool})
        probs = labelled["hit_probability"].to_numpy()
        is_hit = labelled["is_hit"].to_numpy()
        roc_auc = np.mean(probs[is_hit, None] > probs[~is_hit])
        brier = np.mean((probs - is_hit) ** 2)
        assert roc_auc >= 0.75 and brier < is_hit.var()
        assert fitted.summary.first()[2:] == pytest.approx((roc_auc, brier), abs=1e-3)

        is_held_out = (F.datediff(F.lit(as_of_date), "first_date") < 42) & (
            F.col("age_days") > 2
        )
        perturbed_df = original_df.withColumn(
            "view_count", F.when(is_held_out, 10**9).otherwise(F.col("view_count"))
        )
        expected, actual = (
            index_by_key(f.rows, "video_id", "hit_probability")
            for f in (fitted, hits.predict(perturbed_df, as_of_date))
        )
        assert expected == pytest.approx(actual)


def test_launch_shapes_match_reference_and_form_compact_clusters(spark, data_dir):
    launches = run_reference_sql("launch_days", data_dir).sort_values("age_days")

    def get_views_at_age(age):
        return (
            launches.query(f"age_days <= {age} and view_count > 0")
            .groupby("video_id")["view_count"]
            .last()
        )

    shares = (
        pd.DataFrame(
            {age: get_views_at_age(age) / get_views_at_age(28) for age in (1, 3, 7, 14)}
        )
        .clip(upper=1)
        .dropna()
    )
    shares = shares[
        shares.index.isin(launches.loc[launches["age_days"] >= 28, "video_id"])
    ]
    result = (
        run_spark_query(spark, "launch_shape_clusters", data_dir)
        .set_index("video_id")
        .sort_index()
    )
    points = result.iloc[:, :4].to_numpy()
    clusters = result["cluster_id"]
    assert result.index.tolist() == shares.index.tolist() and points == pytest.approx(
        shares.to_numpy()
    )

    centroids = result.groupby("cluster_id").mean()
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert set(clusters) == {0, 1, 2, 3}
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.98
    assert ((points - centroids.loc[clusters].to_numpy()) ** 2).sum() <= 0.32 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


class TestRateIntervals:
    @staticmethod
    def assert_close_to_a_long_bootstrap(interval, reactions, views):
        sample_indices = np.random.default_rng(0).integers(
            len(views), size=(20_000, len(views))
        )
        low, high = np.quantile(
            reactions[sample_indices].sum(axis=1) / views[sample_indices].sum(axis=1),
            [0.025, 0.975],
        )
        assert (interval["rate_low"], interval["rate_high"]) == pytest.approx(
            (low, high), abs=0.1 * (high - low)
        )

    def test_rates_and_intervals_match_reference(self, spark, data_dir):
        latest_snapshots = (
            run_reference_sql("video_daily_gains", data_dir)
            .sort_values("snapshot_date")
            .groupby("video_id")
            .tail(1)
        )
        label_groups = latest_snapshots.query(
            "genre == 'GL' and view_count > 0"
        ).groupby("label_id")
        result = run_spark_query(spark, "label_rate_intervals", data_dir).set_index(
            "label_id"
        )
        assert result["video_count"].to_dict() == label_groups.size().to_dict()
        for label, videos in label_groups:
            reactions = videos[["like_count", "comment_count"]].sum(axis=1).to_numpy()
            views = videos["view_count"].to_numpy()
            assert result.loc[label, "engagement_rate"] == pytest.approx(
                reactions.sum() / views.sum()
            )
            if len(videos) >= 30:
                self.assert_close_to_a_long_bootstrap(
                    result.loc[label], reactions, views
                )
            else:
                assert result.loc[label, ["rate_low", "rate_high"]].isna().all()

    def test_interval_is_independent_of_row_order(self, spark):
        rng = np.random.default_rng(1)
        views = rng.lognormal(9, 2, 900).astype(int) + 1
        likes = (views * rng.uniform(0, 0.1, 900)).astype(int)
        rows = [
            make_snapshot(1, "p", f"v{n}", int(views[n]), int(likes[n]), None)
            for n in range(900)
        ]
        forward_interval, reversed_interval = (
            rate_intervals.bootstrap(
                make_df(spark, tables.BRONZE_ENGAGEMENT, ordered_rows)
            ).first()
            for ordered_rows in (rows, rows[::-1])
        )
        assert forward_interval == reversed_interval
        self.assert_close_to_a_long_bootstrap(forward_interval, likes, views)


class TestSketches:
    def test_small_counts_are_exact(self, spark, data_dir):
        exact_sql = """
            SELECT label_id, date_trunc('week', snapshot_date)::DATE AS week_start, count(*), count(DISTINCT video_id)
            FROM bronze_engagement
            WHERE snapshot_date IS NOT NULL AND label_id IS NOT NULL AND video_id IS NOT NULL
            GROUP BY ROLLUP (label_id, week_start)
        """
        expected = Counter(
            tuple(row.values()) for row in run_sql(exact_sql, data_dir).to_pylist()
        )
        assert (
            collect_multiset(QUERIES["approx_tracked_videos"](spark, data_dir))
            == expected
        )

    def test_large_sketches_are_accurate_bounded_in_size_and_ignore_duplicates(
        self, spark
    ):
        snapshots_df = spark.range(200_000).selectExpr(
            "date_add(DATE'2026-07-06', int(id % 2)) AS snapshot_date",
            "'la' AS label_id",
            "string(id) AS video_id",
        )
        sketches_df = estimates.build_daily_video_sketches(snapshots_df)
        approx_counts = collect_multiset(
            estimates.estimate_distinct_videos(sketches_df), "approx_videos"
        )
        assert all(
            estimate == pytest.approx(200_000, rel=0.03)
            for (estimate,) in approx_counts
        )
        assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 300_000
        replayed_sketches_df = estimates.build_daily_video_sketches(
            snapshots_df.union(snapshots_df).repartition(3)
        )
        assert (
            collect_multiset(
                estimates.estimate_distinct_videos(replayed_sketches_df),
                "approx_videos",
            )
            == approx_counts
        )

    def test_gain_quantiles_are_within_rank_error_tolerance(self, spark, data_dir):
        null_placeholders = {"label_id": "(null)", "genre": "(null)"}
        groups = (
            run_reference_sql("video_daily_gains", data_dir)
            .dropna(subset="view_gain")
            .fillna(null_placeholders)
            .groupby(list(null_placeholders))
        )
        result = (
            run_spark_query(spark, "approx_gain_quantiles", data_dir)
            .fillna(null_placeholders)
            .set_index(list(null_placeholders))
        )
        assert result["observations"].to_dict() == groups.size().to_dict()
        for key, group in groups:
            values = np.sort(group["view_gain"])
            row = result.loc[key]
            assert (row["min_gain"], row["max_gain"]) == (values[0], values[-1])
            for percentile in (50, 90, 99):
                ranks = 1 + np.flatnonzero(values == row[f"p{percentile}_gain"])
                assert (
                    np.abs(ranks - percentile / 100 * len(values)).min()
                    <= 0.001 * len(values) + 1
                )


class TestRecommendation:
    @staticmethod
    def history(pairing, label, gain_fn) -> list[tuple]:
        totals = np.cumsum([gain_fn(day_num) for day_num in range(1, 57)]).tolist()
        return [
            make_snapshot(n, pairing, pairing, 100 * total, 0, total, label)
            for n, total in enumerate(totals, start=1)
        ]

    @staticmethod
    def recommend(bronze_df, interest_df, pairings_df, announcements_df=None):
        if announcements_df is None:
            announcements_df = make_df(
                bronze_df.sparkSession, tables.RELEASE_ANNOUNCEMENTS, []
            )
        gain_dfs = gains.daily_gains(
            gold.compute_daily_totals(bronze_df)
        ), gains.compute_video_gains(bronze_df)
        context_dfs = (
            interest.get_daily_scores(interest_df),
            gains.find_launches(bronze_df),
            releases.get_active_releases(announcements_df),
        )
        return recommendation.recommend(*gain_dfs, *context_dfs, pairings_df)

    def test_spreads_label_releases_and_avoids_high_competition_date(self, spark):
        pairings = [f"p{i}" for i in range(28)]
        busy_date = day(58)
        rows = [
            row
            for pairing in pairings
            for row in self.history(pairing, "la", lambda n: 20 if n > 49 else 10)
        ]
        announcements = [
            (i, i, make_timestamp(1), "lb", "rival", "GL", busy_date)
            for i in range(200)
        ]
        recommendations_df = self.recommend(
            make_df(spark, tables.BRONZE_ENGAGEMENT, rows),
            make_df(spark, tables.BRONZE_SEARCH_INTEREST, []),
            make_df(
                spark,
                tables.PAIRINGS,
                [make_catalog_entry(i, pairing) for i, pairing in enumerate(pairings)],
            ),
            make_df(spark, tables.RELEASE_ANNOUNCEMENTS, announcements),
        )
        releases_per_day = collect_multiset(
            recommendations_df.where("is_recommended"), "release_date"
        )
        assert (
            releases_per_day.total() == 28
            and len(releases_per_day) >= 10
            and max(releases_per_day.values()) <= 7
        )
        assert (busy_date,) not in releases_per_day

    def test_accounts_for_momentum_weekly_seasonality_and_competition(self, spark):
        def get_seasonal_gain(day_num):
            return 30 if day(day_num).weekday() >= 5 else 10

        rows = self.history(
            "rising", "la", lambda n: get_seasonal_gain(n) * (2 if n > 49 else 1)
        )
        rows += self.history(
            "fading", "la", lambda n: get_seasonal_gain(n) * (1 if n > 49 else 2)
        )
        rows += (
            self.history("searched", "la", get_seasonal_gain)
            + self.history("silent", "la", get_seasonal_gain)[:30]
        )
        rows += self.history("unlisted", "la", get_seasonal_gain)
        saturday = 18
        rows += [
            make_snapshot(saturday, "rival", f"launch-{i}", 1, label="lb")
            for i in range(20)
        ]
        scores = [
            score(day_num, "searched", 60 if day_num > 49 else 40)
            for day_num in range(1, 57)
        ]
        catalog = [
            make_catalog_entry(n, pairing)
            for n, pairing in enumerate(
                ["rising", "fading", "searched", "silent", None]
            )
        ]

        bronze_df = make_df(spark, tables.BRONZE_ENGAGEMENT, rows)
        interest_df = make_df(spark, tables.BRONZE_SEARCH_INTEREST, scores)
        recommendations_df = self.recommend(
            bronze_df, interest_df, make_df(spark, tables.PAIRINGS, catalog)
        )
        ranked_rows = recommendations_df.orderBy("label_rank").collect()
        decisions = [(row.pairing_id, row.is_recommended) for row in ranked_rows]
        assert decisions == [("rising", True), ("searched", True), ("fading", False)]
        assert {row.release_date.strftime("%a") for row in ranked_rows} == {"Sun"}
        assert all(day(56) < row.release_date <= day(70) for row in ranked_rows)

    def test_scores_correlate_with_relative_gains_in_two_week_holdout(
        self, spark, sample_dir
    ):
        actual = run_reference_sql("daily_gains", sample_dir).query("view_gain > 0")
        inputs = Inputs(spark, sample_dir)
        cutoff = actual["snapshot_date"].max() - pd.Timedelta(days=14)
        is_train = F.col("snapshot_date") <= cutoff.date()
        announcements_df = inputs.announcements.where(
            F.to_date("announced_at") <= cutoff.date()
        )
        recommendations_df = self.recommend(
            inputs.engagement.where(is_train),
            inputs.interest.where(is_train),
            inputs.pairings,
            announcements_df,
        ).withColumnRenamed("release_date", "snapshot_date")

        last_month = actual[
            actual["snapshot_date"].between(cutoff - pd.Timedelta(days=27), cutoff)
        ]
        holdout = (
            recommendations_df.toArrow()
            .to_pandas(date_as_object=False)
            .merge(actual, on=["pairing_id", "snapshot_date"])
        )
        relative_gain = holdout["view_gain"] / holdout["pairing_id"].map(
            last_month.groupby("pairing_id")["view_gain"].median()
        )
        # The rank correlation must be more than two standard errors above that of a random ordering.
        assert holdout["score"].rank().corr(relative_gain.rank()) > 2 / np.sqrt(
            len(holdout)
        )

    def test_edge_case_data_yields_one_complete_recommendation_per_pairing(
        self, spark, odd_dir
    ):
        result = run_spark_query(spark, "release_recommendation", odd_dir)
        assert (
            len(result)
            and result["pairing_id"].is_unique
            and result.drop(columns="genre").notna().all(axis=None)
        )
        factors = result[["buzz", "weekday_index", "rival_factor"]]
        assert result["score"].to_numpy() == pytest.approx(factors.prod(axis=1))

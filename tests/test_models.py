"""Test the models for holdout accuracy, data leakage and cold-start behavior."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from rewardlens.functions.clock import timestamp_literal
from rewardlens.functions.parsing import parse_time
from rewardlens.models import outcomes
from rewardlens.models.anomalies import referrer_anomaly_scores
from rewardlens.models.effects import TRAINING_END
from rewardlens.models.forecast import (
    FORECAST_START,
    club_volume_forecast,
    forecast_volumes,
)
from rewardlens.models.segments import referrer_segments
from rewardlens.sources.schemas import REFERRALS
from rewardlens.sources.tables import open_tables
from tests.support.compare import run_sql, assert_same_rows, collect_rows
from tests.support.session import create_df
from tests.support.tables import STATUS_ROWS, write_tables

DELAYS_SQL = """
    SELECT referral_id, referral_at >= '2024-03-01' AS recent,
           (SELECT min(epoch_us(paid_at) - epoch_us(referral_at)) / 3600e6 FROM paid_rows p
            WHERE p.transaction_id = r.transaction_id AND paid_at >= referral_at) AS hours
    FROM current_referrals r
    WHERE referral_at IS NOT NULL
"""


def test_conversion_model_beats_base_rate_and_is_saved(spark, sample, tmp_path):
    scored_df = outcomes.conversion_model(spark, sample, str(tmp_path))
    [(base_rate,)] = run_sql(
        sample,
        """
        SELECT avg((description = 'Berhasil')::INTEGER)
        FROM current_referrals
        JOIN (SELECT DISTINCT * FROM statuses) ON id = user_referral_status_id
        WHERE description IN ('Berhasil', 'Tidak Berhasil') AND referral_at < '2024-03-01'
        """,
    )
    scores = scored_df.toPandas()
    assert scores.success_probability.between(0, 1).all()
    labeled = scores.dropna()
    assert len(labeled) >= 500
    brier_score = ((labeled.label - labeled.success_probability) ** 2).mean()
    assert brier_score <= 0.98 * ((labeled.label - base_rate) ** 2).mean()

    # Scoring requires only the saved model and does not depend on a referral's outcome columns.
    tables = open_tables(spark, sample)
    masked_df = tables[REFERRALS].withColumns(
        dict.fromkeys(
            ["user_referral_status_id", "referral_reward_id", "transaction_id"],
            lit("null"),
        )
    )
    examples_df = outcomes.build_conversion_examples(
        tables.replacing({REFERRALS.name: masked_df})
    )
    rescored_df = outcomes.score_conversions(
        examples_df.where(col("referral_at") >= timestamp_literal(TRAINING_END)),
        str(tmp_path),
    )
    assert_same_rows(rescored_df.drop("label"), scored_df.drop("label"))


def test_payment_delay_model_beats_median_baseline(spark, sample):
    predictions_df = outcomes.payment_delay_model(spark, sample)
    delays = run_sql(sample, DELAYS_SQL)
    assert_same_rows(
        predictions_df.drop("predicted_hours"),
        [(key, hours) for key, recent, hours in delays if recent],
    )

    median = np.median(
        [hours for _, recent, hours in delays if not recent and hours is not None]
    )
    predictions = predictions_df.toPandas()
    assert (
        np.isfinite(predictions.predicted_hours).all()
        and (predictions.predicted_hours >= 0).all()
    )
    log_delays = np.log1p(predictions.dropna().set_index("referral_id"))
    assert len(log_delays) >= 200
    mae = (log_delays.actual_hours - log_delays.predicted_hours).abs().mean()
    assert mae <= 0.8 * (log_delays.actual_hours - np.log1p(median)).abs().mean()


def test_holdout_outcomes_do_not_leak_into_training(spark, mess):
    tables = open_tables(spark, mess)
    is_holdout = parse_time(col("referral_at")) >= timestamp_literal(TRAINING_END)
    masked_df = tables[REFERRALS].withColumn(
        "transaction_id", when(~is_holdout, col("transaction_id"))
    )
    original_predictions, masked_predictions = (
        dict(outcomes.payment_delay_model(spark, source).drop("actual_hours").collect())
        for source in (tables, tables.replacing({REFERRALS.name: masked_df}))
    )
    assert original_predictions == pytest.approx(masked_predictions, rel=1e-4)


def test_models_handle_cold_start(spark, tmp_path):
    referral = {"referral_id": "r1", "referral_at": "2024-05-10", "referrer_id": "u1"}
    input_dir = write_tables(
        tmp_path, user_referrals=[referral], user_referral_statuses=STATUS_ROWS
    )
    assert collect_rows(outcomes.conversion_model(spark, input_dir)) == [
        ("r1", None, pytest.approx(0.5))
    ]
    assert collect_rows(referrer_segments(spark, input_dir)) == [("u1", 1, 0.0, 22, 0)]
    assert club_volume_forecast(spark, input_dir).isEmpty()


def test_segments_are_compact_and_non_empty(spark, sample):
    segments_df = referrer_segments(spark, sample)
    assert_same_rows(
        segments_df.drop("segment"),
        run_sql(
            sample,
            """
            SELECT referrer_id, count(*),
                   count(*) FILTER (user_referral_status_id IN (FROM successful_ids)) / count(*),
                   greatest(DATE '2024-06-01' - max(referral_day), 0)
            FROM current_referrals
            WHERE referrer_id IS NOT NULL AND referral_at IS NOT NULL
            GROUP BY referrer_id
            """,
        ),
    )
    referrers = segments_df.toPandas()
    features = np.c_[
        np.log1p(referrers.referrals),
        referrers.success_rate,
        np.log1p(referrers.idle_days),
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(referrers.segment) == set(range(5))
    centroids = np.array(
        [features[referrers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == referrers.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(features)), referrers.segment].sum()
        <= 0.4 * (features**2).sum()
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    counts = {
        (club, day): count
        for club, day, count in run_sql(
            sample,
            """
            SELECT homeclub, referral_day, count(*)
            FROM current_referrals JOIN current_members ON user_id = referrer_id
            WHERE homeclub IS NOT NULL AND referral_day IS NOT NULL
            GROUP BY ALL
            """,
        )
    }
    rows = club_volume_forecast(spark, sample).collect()
    clubs = {club for club, day in counts if day < FORECAST_START}
    days = [FORECAST_START + timedelta(offset) for offset in range(28)]
    assert_same_rows(
        [row[:3] for row in rows],
        [(c, day, counts.get((c, day), 0)) for c in clubs for day in days],
    )

    def predict_seasonal_naive(club, day):
        last_observed_weekday = FORECAST_START + timedelta(
            (day - FORECAST_START).days % 7 - 7
        )
        return counts.get((club, last_observed_weekday), 0)

    squared_error = sum((actual - forecast) ** 2 for _, _, actual, forecast in rows)
    assert squared_error <= 0.8 * sum(
        (actual - predict_seasonal_naive(club, day)) ** 2
        for club, day, actual, _ in rows
    )


def test_forecast_captures_trend_and_weekly_seasonality_without_leakage(spark):
    def expected_volume(offset: int) -> int:
        return (2_000 + 3 * offset) * (2 if offset % 7 == 3 else 1)

    history = [
        (
            "club",
            FORECAST_START + timedelta(offset),
            expected_volume(offset) if offset < 0 else 10**6,
        )
        for offset in range(-400, 14)
    ]
    forecast_df = forecast_volumes(
        create_df(spark, history, "homeclub string, day date, referrals long"),
        FORECAST_START,
        14,
    )
    values = [value for *_, value in sorted(collect_rows(forecast_df))]
    assert values == pytest.approx(list(map(expected_volume, range(14))), rel=0.03)


def test_injected_fraudsters_rank_highest(spark, tmp_path):
    # Synthetic data: 100 normal members, plus three that each show a different fraud pattern.
    rng = random.Random(6)

    def make_referral(referrer_id: str, **overrides) -> dict:
        random_id = str(rng.randrange(10**12))
        defaults = {
            "referral_id": random_id,
            "referrer_id": referrer_id,
            "referee_phone": random_id,
            "transaction_id": random_id,
            "referral_at": f"2024-04-{rng.randint(1, 30):02} {rng.randint(1, 14):02}:00:00",
        }
        return defaults | overrides

    referrals = [
        make_referral(f"member {i}")
        for i in range(100)
        for _ in range(rng.randint(1, 12))
    ]
    fraud_patterns = {
        "in_bursts": {"referral_at": "2024-04-10 08:15:00"},
        "shared_payments": {"transaction_id": "one payment"},
        "self_referrals": {"referee_id": "self_referrals"},
    }
    referrals += [
        make_referral(name, **overrides)
        for name, overrides in fraud_patterns.items()
        for _ in range(8)
    ]
    scores_df = referrer_anomaly_scores(
        spark, write_tables(tmp_path, user_referrals=referrals)
    )
    ranked = scores_df.orderBy("place").collect()
    assert [row.place for row in ranked] == list(range(1, 104))
    reasons = {row.referrer_id: row.main_reason for row in ranked[:3]}
    assert reasons == {name: name for name in fraud_patterns}

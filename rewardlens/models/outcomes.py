"""Predict conversion probability and time to payment for new referrals.

Predictions use only the features available when a referral is created. Its status, reward and
payment appear in the output for evaluation only.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expm1, greatest, isnotnull, lit, log1p, when

from rewardlens.functions.clock import MICROS_PER_HOUR, timestamp_literal
from rewardlens.models.effects import (
    ENTRY_FACTORS,
    TRAINING_END,
    EffectsModel,
    with_entry_factors,
)
from rewardlens.plans.cleaned import clean_table
from rewardlens.plans.enrichment import with_lead
from rewardlens.plans.entities import (
    STATUS_ID,
    current_referrals,
    with_payment_delay,
    with_status_flag,
)
from rewardlens.programme import FAILED, SUCCESSFUL
from rewardlens.sources.schemas import LEADS
from rewardlens.sources.scratch import ScratchTable, new_scratch_path
from rewardlens.sources.tables import Source, Tables, open_tables

CONVERSION_MODEL = EffectsModel(
    (*ENTRY_FACTORS, "lead_source_category"), "label", binary=True
)
PAYMENT_DELAY_MODEL = EffectsModel(ENTRY_FACTORS, "log_hours", binary=False)

_ENTRY_COLUMNS = ("referral_at", "referral_source", "referrer_id")


def build_conversion_examples(tables: Tables) -> DataFrame:
    """Return timestamped referrals with their factors and a ``label`` (1 success, 0 failure)."""
    label = when(col("succeeded"), 1).when(col("failed"), 0)
    return (
        current_referrals(tables, *_ENTRY_COLUMNS, "referee_id", STATUS_ID)
        .filter(isnotnull("referral_at"))
        .transform(with_status_flag, tables, SUCCESSFUL, "succeeded")
        .transform(with_status_flag, tables, FAILED, "failed")
        .transform(with_lead, clean_table(tables[LEADS], LEADS))
        .transform(with_entry_factors, tables)
        .select(
            "referral_id",
            "referral_at",
            "referrer_id",
            *CONVERSION_MODEL.factors,
            label.alias("label")
        )
    )


def conversion_model(
    spark: SparkSession,
    source: Source,
    model_path: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train and save the conversion model, then score referrals from ``training_end`` onwards."""
    model_path = model_path or new_scratch_path(spark, "conversion-model")
    train_df, test_df = _split(
        build_conversion_examples(open_tables(spark, source)), training_end
    )
    CONVERSION_MODEL.fit(train_df, model_path)
    return score_conversions(test_df, model_path)


def score_conversions(examples_df: DataFrame, model_path: str) -> DataFrame:
    """Score the output of ``build_conversion_examples`` with a saved model."""
    scored_df = CONVERSION_MODEL.predict(examples_df, model_path, "success_probability")
    return scored_df.select("referral_id", "label", "success_probability")


def payment_delay_model(
    spark: SparkSession,
    source: Source,
    model_path: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train a model of hours to payment, then score referrals from ``training_end`` onwards.

    Delays are modelled on a log scale, so the prediction is a typical delay rather than a mean
    dominated by a few very late payments.
    """
    tables = open_tables(spark, source)
    model_path = model_path or new_scratch_path(spark, "delay-model")
    delay_hours = col("delay_micros") / MICROS_PER_HOUR
    examples_df = (
        current_referrals(tables, *_ENTRY_COLUMNS, "transaction_id")
        .filter(isnotnull("referral_at"))
        .transform(with_payment_delay, tables)
        .transform(with_entry_factors, tables)
        .withColumns({"actual_hours": delay_hours, "log_hours": log1p(delay_hours)})
    )
    train_df, test_df = _split(examples_df, training_end)
    PAYMENT_DELAY_MODEL.fit(train_df, model_path)
    return PAYMENT_DELAY_MODEL.predict(test_df, model_path, "expected").select(
        "referral_id",
        "actual_hours",
        greatest(expm1("expected"), lit(0.0)).alias("predicted_hours"),
    )


def _split(examples_df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    materialized_df = ScratchTable(examples_df).rows
    is_before_cutoff = col("referral_at") < timestamp_literal(cutoff)
    return materialized_df.filter(is_before_cutoff), materialized_df.filter(
        ~is_before_cutoff
    )

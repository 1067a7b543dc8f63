"""Rank referrers by anomaly score for fraud review.

Each referral is checked for several anomaly signals. A referrer's count of each signal is compared
with the count expected at the programme-wide rate for the same number of referrals, so one flagged
referral out of one is weak evidence while twenty out of forty is strong evidence.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    hour,
    isnotnull,
    lit,
    log,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from rewardlens.functions.clock import to_local_time, truncate_to_hour
from rewardlens.functions.logic import is_true
from rewardlens.operators.joins import flag_matches
from rewardlens.operators.ordered import with_running_aggregates
from rewardlens.plans.audit import prune_to_rule_inputs, weighted_verdicts
from rewardlens.plans.entities import current_referrals
from rewardlens.plans.fraud import with_self_referral_flags
from rewardlens.programme import PERIOD_CLOSE
from rewardlens.sources.schemas import VERDICT
from rewardlens.sources.scratch import ScratchTable
from rewardlens.sources.tables import Source, Tables, open_tables

NIGHT_ENDS_AT_HOUR = 5
BURST_REFERRALS_PER_HOUR = 5

# Signals raised when enough referrals share a key: name -> (grouping columns, minimum group size).
_GROUP_SIGNALS = {
    "in_bursts": (["referrer_id", "hour"], BURST_REFERRALS_PER_HOUR),
    "repeated_phones": (["digits"], 2),
    "shared_payments": (["transaction_id"], 2),
}
ANOMALY_SIGNALS = ("at_night", "self_referrals", *_GROUP_SIGNALS, "invalid_rewards")


def count_anomaly_signals(tables: Tables, as_of: date | None) -> DataFrame:
    """Count each referrer's total ``referrals`` and the number flagged by each anomaly signal."""
    columns = (
        "referral_at",
        "referrer_id",
        "referee_id",
        "referee_phone",
        "transaction_id",
    )
    referrals_df = ScratchTable(
        current_referrals(tables, *columns)
        .transform(with_self_referral_flags, tables)
        .select(
            "referral_id",
            "referrer_id",
            "transaction_id",
            "digits",
            truncate_to_hour("referral_at").alias("hour"),
            is_true(hour(to_local_time("referral_at")) < NIGHT_ENDS_AT_HOUR).alias(
                "at_night"
            ),
            (col("same_id") | col("same_phone")).alias("self_referrals"),
        )
    ).rows
    rejected_df = weighted_verdicts(prune_to_rule_inputs(tables), as_of).filter(
        ~col(VERDICT)
    )
    flagged_df = flag_matches(
        referrals_df, rejected_df, ["referral_id"], "invalid_rewards"
    )
    for signal, (keys, min_count) in _GROUP_SIGNALS.items():
        frequent_keys_df = (
            referrals_df.groupBy(*keys).count().filter(col("count") >= min_count)
        )
        flagged_df = flag_matches(
            flagged_df, frequent_keys_df, keys, signal, spread_by=["referral_id"]
        )
    return (
        flagged_df.filter(isnotnull("referrer_id"))
        .groupBy("referrer_id")
        .agg(
            count("*").alias("referrals"),
            *[count_if(signal).alias(signal) for signal in ANOMALY_SIGNALS],
        )
    )


def _log_likelihood_ratio(hits: Column, trials: Column, base_rate: float) -> Column:
    """Return the binomial log-likelihood ratio, or 0 unless hits exceed the expected count."""

    def log_ratio_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    llr = log_ratio_term(hits, trials * base_rate) + log_ratio_term(
        trials - hits, trials * (1 - base_rate)
    )
    return when(hits > trials * base_rate, llr).otherwise(0.0)


def referrer_anomaly_scores(
    spark: SparkSession, source: Source, as_of: date | None = PERIOD_CLOSE
) -> DataFrame:
    """Rank all referrers by descending anomaly score, with signal counts and the top contributor.

    The score is a sum of log-likelihood ratios: one per signal, and one for referral volume
    against a log-normal distribution fitted to all referrers.
    """
    referral_count = col("referrals")
    log_volume = log("referrals")
    counts_table = ScratchTable(
        count_anomaly_signals(open_tables(spark, source), as_of),
        usual_volume=zeroifnull(avg(log_volume)),
        volume_variance=zeroifnull(var_pop(log_volume)),
        **{
            signal: (zeroifnull(F.sum(signal)) + 0.5)
            / (zeroifnull(F.sum(referral_count)) + 1)
            for signal in ANOMALY_SIGNALS
        },
    )
    baseline = counts_table.seen
    excess_log_volume = greatest(log_volume - baseline["usual_volume"], lit(0.0))
    score_terms = {
        signal: _log_likelihood_ratio(col(signal), referral_count, baseline[signal])
        for signal in ANOMALY_SIGNALS
    }
    score_terms["volume"] = excess_log_volume**2 / (
        2 * max(baseline["volume_variance"], 0.01)
    )

    top_contributor = greatest(
        *[
            struct(weight.alias("weight"), lit(name).alias("name"))
            for name, weight in score_terms.items()
        ]
    )
    # Round so that the ranking does not depend on how the sums above were partitioned.
    score = F.round(sum(score_terms.values()), 6)
    scored_df = counts_table.rows.withColumns(
        {
            "anomaly_score": score,
            "main_reason": when(score > 0, top_contributor["name"]),
            "worst_first": -score,
        }
    )
    ranked_df = with_running_aggregates(
        scored_df, [], ["worst_first", "referrer_id"], sums={"ahead": lit(1)}
    )
    return ranked_df.select(
        "referrer_id",
        (col("ahead") + 1).alias("place"),
        "anomaly_score",
        "main_reason",
        "referrals",
        *ANOMALY_SIGNALS,
    )

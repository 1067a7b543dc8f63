"""Reward validation rules, defined as named conditions on the enriched referral view.

Conditions follow SQL's three-valued logic: a comparison with null evaluates to null, and a null
rule neither accepts nor rejects. Timestamps are compared in local time, using the payment's own
time zone for payments and the home time zone for referrals.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, month, when

from rewardlens import programme
from rewardlens.functions.logic import all_of, any_of, is_true, sum_where


class RewardRules:
    """Reward rules for a given audit date, which defaults to today.

    ``conditions`` holds the ten requirements for an earned reward. ``accepting`` and ``rejecting``
    hold the rules built from them. All three map names to boolean columns.

    For what-if analysis, pass a different local timestamp as ``paid_at`` or override conditions
    by name.
    """

    def __init__(
        self,
        as_of: date | None = None,
        paid_at: Column | None = None,
        **overrides: Column
    ):
        reward_days = col("reward_value")
        status = col("referral_status")
        paid_at = col("transaction_at_local") if paid_at is None else paid_at
        referred_at = col("referral_at_local")

        conditions = self.conditions = {
            "positive_days": reward_days > 0,
            "successful": status == programme.SUCCESSFUL,
            # Checks only the referral's transaction id, whether or not a matching payment exists.
            "has_transaction": col("transaction_id").isNotNull(),
            "paid": col("transaction_status") == programme.PAID,
            "new": col("transaction_type") == programme.NEW_MEMBERSHIP,
            "after_referral": paid_at > referred_at,
            # The programme compares month numbers only, so May 2025 matches May 2024.
            "same_month": month(paid_at) == month(referred_at),
            "membership_active": col("membership_expired_date")
            > programme.resolve_audit_date(as_of),
            "not_deleted": ~col("is_deleted"),
            "granted": col("is_reward_granted"),
        } | overrides
        has_reward = conditions["positive_days"]
        no_reward = reward_days.isNull()
        paid_after_referral = (
            conditions["has_transaction"]
            & conditions["paid"]
            & conditions["after_referral"]
        )

        self.accepting = {
            "earned": all_of(conditions.values()),
            "no_reward_due": no_reward
            & status.isin(programme.PENDING, programme.FAILED),
        }
        self.rejecting = {
            "reward_without_success": has_reward & ~conditions["successful"],
            "reward_without_transaction": has_reward & ~conditions["has_transaction"],
            "paid_without_reward": no_reward & paid_after_referral,
            "success_without_reward": conditions["successful"]
            & (no_reward | (reward_days == 0)),
            "payment_before_referral": paid_at < referred_at,
            "reward_not_granted": has_reward & ~is_true(conditions["granted"]),
        }

    def flags(self) -> dict[str, Column]:
        """Return all rules by name, accepting rules first, with null treated as false."""
        return {
            name: is_true(rule)
            for name, rule in (self.accepting | self.rejecting).items()
        }

    def verdict(self) -> Column:
        """Return true (valid) if any rule accepts, else false (invalid) if any rejects, else null."""
        accepted = any_of(self.accepting.values())
        rejected = any_of(self.rejecting.values())
        return when(accepted, True).when(rejected, False)


def source_category(source: Column, lead_category: Column) -> Column:
    """Map a source to its category, using ``lead_category`` for leads; null for unmapped sources."""
    category = when(source == programme.LEAD_SOURCE, lead_category)
    for source_name, category_name in programme.SOURCE_CATEGORIES.items():
        category = category.when(source == source_name, category_name)
    return category


def granted_time() -> Column:
    """Return the local time of the latest log row if that row grants the reward, else null."""
    return when(col("is_reward_granted"), col("reward_granted_at_local"))


def verdict_counts(verdict: Column, weight: Column | None = None) -> list[Column]:
    """Build aggregates that count valid, invalid and undecided rows, optionally weighted."""
    conditions = {
        "valid_rows": verdict,
        "invalid_rows": ~verdict,
        "undecided_rows": verdict.isNull(),
    }
    weight = lit(1) if weight is None else weight
    return [
        sum_where(condition, weight).alias(name)
        for name, condition in conditions.items()
    ]

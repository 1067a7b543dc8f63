"""Synthetic row factories that default to a referral with an earned reward; tests override them."""

from rewardlens.sources.schemas import SPECS
from tests.support.session import create_raw_df
from tests.support.tables import STATUS_ROWS

REWARD_ROWS = [
    {"id": "1", "reward_value": "10 days"},
    {"id": "2", "reward_value": "30 days"},
]


def tables(spark, **table_rows) -> dict:
    table_rows = {
        "user_referral_statuses": STATUS_ROWS,
        "referral_rewards": REWARD_ROWS,
    } | table_rows
    return {
        name: create_raw_df(spark, name, table_rows.get(name, [])) for name in SPECS
    }


def referral(key: str, at: str = "2024-05-01", **changes) -> dict:
    """Build a successful 10-day referral with ``key`` as its referral, referrer and payment ID."""
    ids = dict.fromkeys(["referral_id", "referrer_id", "transaction_id"], key)
    lookup_ids = {"user_referral_status_id": "2", "referral_reward_id": "1"}
    return ids | lookup_ids | {"referral_at": at, "updated_at": at} | changes


def member(key: str, expires: str = "2030-01-01", club: str = "north") -> dict:
    return {
        "user_id": key,
        "membership_expired_date": expires,
        "is_deleted": "f",
        "homeclub": club,
    }


def payment(key: str, at: str = "2024-05-02", status: str = "PAID", **changes) -> dict:
    defaults = {"transaction_type": "NEW", "timezone_transaction": "Asia/Jakarta"}
    return (
        defaults
        | {"transaction_id": key, "transaction_status": status, "transaction_at": at}
        | changes
    )


def log(key: str, at: str = "2024-05-03", granted: str = "t") -> dict:
    return {"user_referral_id": key, "created_at": at, "is_reward_granted": granted}


def build_earned_reward_tables(spark, keys: str, **changes) -> dict:
    """Build tables with one earned reward per character of ``keys``; ``changes`` replaces tables."""
    row_factories = {
        "user_referrals": referral,
        "user_logs": member,
        "paid_transactions": payment,
        "user_referral_logs": log,
    }
    return tables(
        spark,
        **{name: list(map(factory, keys)) for name, factory in row_factories.items()}
        | changes
    )

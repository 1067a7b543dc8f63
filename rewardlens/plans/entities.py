"""Entity views shared by the reports other than the audit.

The audit keeps every referral state and every member version. Most other reports need only the
current record for each referral or member.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    desc,
    desc_nulls_last,
    isnotnull,
    lower,
    timestamp_micros,
    unix_micros,
    when,
)

from rewardlens.functions.clock import micros_between
from rewardlens.functions.logic import is_true
from rewardlens.functions.parsing import parse_reward_days
from rewardlens.operators.cleaning import clean_values
from rewardlens.operators.dedup import first_per_key
from rewardlens.operators.joins import flag_matches, lookup
from rewardlens.operators.ordered import as_of_join
from rewardlens.plans.cleaned import with_uppercase_club
from rewardlens.programme import PAID
from rewardlens.sources.schemas import (
    GRANT_LOGS,
    LOG_ID,
    MEMBERS,
    PAYMENTS,
    REFERRALS,
    REWARDS,
    STATUSES,
    TableSpec,
)
from rewardlens.sources.scratch import CompressedTable
from rewardlens.sources.tables import Tables

STATUS_ID = "user_referral_status_id"
PROFILE_COLUMNS = (
    "name",
    "phone_number",
    "homeclub",
    "membership_expired_date",
    "is_deleted",
)


def select_cleaned(raw_df: DataFrame, spec: TableSpec, *columns: str) -> DataFrame:
    """Select and clean the given columns (all declared ones by default), keeping duplicates."""
    return clean_values(raw_df.select(*(columns or spec.columns)), spec.types)


def latest_state_order(columns: list[str]) -> list[Column]:
    """Return the sort order for referral states: latest update, then the columns, nulls last."""
    tiebreakers = [
        name for name in columns if name not in (REFERRALS.key, "updated_at")
    ]
    return [desc_nulls_last("updated_at"), *map(asc_nulls_last, tiebreakers)]


def current_referrals(tables: Tables, *columns: str) -> DataFrame:
    """Return the id and the given columns from each referral's latest state.

    Ties are broken by the columns in schema order. Columns after the last requested one cannot
    affect the result, so they are neither read nor shuffled.
    """
    if tables.newest_states is not None:
        return tables.newest_states.select(REFERRALS.key, *columns)
    schema_columns = list(REFERRALS.columns)
    required_columns = schema_columns[
        : 1 + max(map(schema_columns.index, ("updated_at", *columns)))
    ]
    states_df = select_cleaned(tables[REFERRALS], REFERRALS, *required_columns).filter(
        isnotnull(REFERRALS.key)
    )
    latest_df = first_per_key(
        states_df, [REFERRALS.key], latest_state_order(required_columns)
    )
    return latest_df.select(REFERRALS.key, *columns)


def with_materialized_states(tables: Tables) -> Tables:
    """Copy the tables and eagerly materialise ``current_referrals`` for reuse across reports."""
    tables_copy = tables.replacing({})
    tables_copy.newest_states = CompressedTable(
        current_referrals(tables, *list(REFERRALS.columns)[1:])
    ).rows
    return tables_copy


def clean_member_log(raw_df: DataFrame) -> DataFrame:
    """Clean the member profile log, dropping null member ids but keeping duplicates."""
    return with_uppercase_club(select_cleaned(raw_df, MEMBERS)).filter(
        isnotnull(MEMBERS.key)
    )


def current_members(tables: Tables, *columns: str) -> DataFrame:
    """Return the id and the given columns from each member's latest profile, even if deleted."""
    member_log_df = clean_member_log(tables[MEMBERS]).select(
        MEMBERS.key, LOG_ID, *columns
    )
    return first_per_key(member_log_df, [MEMBERS.key], [desc(LOG_ID)]).drop(LOG_ID)


def with_current_profile(
    referrals: DataFrame, tables: Tables, *columns: str
) -> DataFrame:
    """Add the given columns from the referrer's current profile."""
    profiles_df = current_members(tables, *columns).withColumnRenamed(
        MEMBERS.key, "referrer_id"
    )
    return lookup(referrals, profiles_df, ["referrer_id"], spread_by=referrals.columns)


def get_reward_days(tables: Tables) -> DataFrame:
    """Return the maximum ``reward_days`` for each reward id, keeping only positive values."""
    return (
        select_cleaned(tables[REWARDS], REWARDS)
        .groupBy(col("id").alias("referral_reward_id"))
        .agg(F.max(parse_reward_days(col("reward_value"))).alias("reward_days"))
        .filter("reward_days > 0")
    )


def get_status_ids(raw_statuses_df: DataFrame, description: str) -> DataFrame:
    """Return the status ids with this description. An id may also have other descriptions."""
    statuses_df = select_cleaned(raw_statuses_df, STATUSES).filter(
        col("description") == description
    )
    return statuses_df.select(col("id").alias(STATUS_ID))


def with_status_flag(
    referrals: DataFrame, tables: Tables, description: str, flag: str
) -> DataFrame:
    """Add a flag indicating whether the referral's status has the given description."""
    status_ids_df = get_status_ids(tables[STATUSES], description)
    return flag_matches(
        referrals, status_ids_df, [STATUS_ID], flag, spread_by=[REFERRALS.key]
    )


def time_with_status(status: str) -> Column:
    """Return a cleaned payment's timestamp if its status matches (ignoring case), else null."""
    return when(lower("transaction_status") == status.lower(), col("transaction_at"))


def get_payment_events(raw_df: DataFrame) -> DataFrame:
    """Return each payment row's ``transaction_id`` and ``paid_at`` (null if unpaid or undated)."""
    payments_df = select_cleaned(
        raw_df, PAYMENTS, "transaction_id", "transaction_status", "transaction_at"
    )
    return payments_df.select("transaction_id", time_with_status(PAID).alias("paid_at"))


def with_next_payment(
    claims_df: DataFrame, payments_df: DataFrame, *, strictly: bool = False
) -> DataFrame:
    """Add ``paid_at``: the claimed transaction's first paid timestamp at or after ``referral_at``.

    With ``strictly``, a payment at exactly ``referral_at`` is excluded.
    """
    # The as-of join searches backwards, so negate the timestamps to search forwards.
    probes_df = claims_df.withColumn(
        "_until", -unix_micros("referral_at") - int(strictly)
    )
    events_df = payments_df.withColumn("_until", -unix_micros("paid_at"))
    joined_df = as_of_join(
        probes_df,
        events_df,
        "transaction_id",
        "_until",
        maxima={"_next": col("_until")},
    )
    return joined_df.select(
        *claims_df.columns, timestamp_micros(-col("_next")).alias("paid_at")
    )


def with_payment_delay(referrals: DataFrame, tables: Tables) -> DataFrame:
    """Add ``delay_micros`` from the referral to its next payment, or null if there is none."""
    joined_df = with_next_payment(referrals, get_payment_events(tables[PAYMENTS]))
    return joined_df.withColumn(
        "delay_micros", micros_between("referral_at", "paid_at")
    ).drop("paid_at")


def get_grant_events(raw_df: DataFrame) -> DataFrame:
    """Return the grant log as ``referral_id``, ``logged_at`` and ``granted``, keeping duplicates."""
    logs_df = select_cleaned(
        raw_df, GRANT_LOGS, "user_referral_id", "created_at", "is_reward_granted"
    )
    return logs_df.toDF("referral_id", "logged_at", "granted")


def summarize_grants(events_df: DataFrame) -> DataFrame:
    """Aggregate batch or streaming grant events into each referral's current grant state.

    A referral's latest rows are those at ``last_logged_at``, or all its rows if none has a
    timestamp. A null flag is treated as not granted.
    """
    is_granted = is_true(col("granted"))
    logged_at = col("logged_at")

    def any_latest_row_matches(condition: Column) -> Column:
        last_matched_at = F.max(when(condition, logged_at))
        return bool_or(condition) & last_matched_at.eqNullSafe(F.max(logged_at))

    return (
        events_df.filter(isnotnull("referral_id"))
        .groupBy("referral_id")
        .agg(
            F.max(logged_at).alias("last_logged_at"),
            any_latest_row_matches(is_granted).alias("any_granted"),
            (~any_latest_row_matches(~is_granted)).alias("all_granted"),
            F.min(when(is_granted, logged_at)).alias("first_granted_at"),
            bool_or(is_granted).alias("ever_granted"),
        )
    )

"""Individual cleaning steps, each applied to a relevant raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim

from rewardlens.functions.text import BLANK, NULL_TOKEN, null_if_in
from rewardlens.operators.cleaning import cast_columns, map_string_columns
from rewardlens.operators.dedup import latest_per_key
from rewardlens.operators.stacking import count_table_rows
from rewardlens.plans.cleaned import (
    clean_table,
    clean_tables,
    deduplicate_raw,
    get_first_log_records,
    register_views,
)
from rewardlens.plans.entities import select_cleaned
from rewardlens.sources.schemas import (
    GRANT_LOGS,
    LEADS,
    MEMBERS,
    PAYMENTS,
    REFERRALS,
    TableSpec,
)
from rewardlens.sources.tables import Source, open_tables


def _load_raw(spark: SparkSession, source: Source, spec: TableSpec) -> DataFrame:
    return open_tables(spark, source)[spec]


def _load_with_casts(
    spark: SparkSession, source: Source, spec: TableSpec, data_type: str
) -> DataFrame:
    casts = {
        name: column_type
        for name, column_type in spec.types.items()
        if column_type == data_type
    }
    return cast_columns(_load_raw(spark, source, spec), casts)


def trimmed_referrals(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw referrals with leading and trailing spaces trimmed. Tabs are preserved."""
    return map_string_columns(_load_raw(spark, source, REFERRALS), trim)


def referrals_without_blanks(spark: SparkSession, source: Source) -> DataFrame:
    """Return trimmed referrals with empty strings replaced by null."""
    return map_string_columns(
        trimmed_referrals(spark, source), lambda value: null_if_in(value, BLANK)
    )


def referrals_without_null_tokens(spark: SparkSession, source: Source) -> DataFrame:
    """Return trimmed referrals with the literal string ``null`` replaced by null."""
    return map_string_columns(
        trimmed_referrals(spark, source), lambda value: null_if_in(value, NULL_TOKEN)
    )


def referrals_with_integers(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw referrals with the status and reward IDs cast to integers."""
    return _load_with_casts(spark, source, REFERRALS, "int")


def referrals_with_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw referrals with ``referral_at`` and ``updated_at`` cast to timestamps."""
    return _load_with_casts(spark, source, REFERRALS, "timestamp")


def grant_logs_with_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw grant log with ``is_reward_granted`` cast to boolean."""
    return _load_with_casts(spark, source, GRANT_LOGS, "boolean")


def granting_log_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Filter the cleaned grant log on ``is_reward_granted``, then drop that column."""
    logs = select_cleaned(_load_raw(spark, source, GRANT_LOGS), GRANT_LOGS)
    return logs.filter("is_reward_granted").drop("is_reward_granted")


def distinct_raw_referrals(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw referrals with exact duplicates removed."""
    return deduplicate_raw(_load_raw(spark, source, REFERRALS), REFERRALS)


def distinct_raw_members(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate raw member profiles that were logged again without changes."""
    return deduplicate_raw(_load_raw(spark, source, MEMBERS), MEMBERS)


def first_raw_lead_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first log record for each lead, with only its ID and key cleaned."""
    return get_first_log_records(_load_raw(spark, source, LEADS), LEADS)


def latest_grant_log_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return each referral's latest log rows, keeping ties and duplicates with different IDs."""
    logs = select_cleaned(_load_raw(spark, source, GRANT_LOGS), GRANT_LOGS).distinct()
    return latest_per_key(logs, [GRANT_LOGS.key], "created_at")


def payments_before_labelling(spark: SparkSession, source: Source) -> DataFrame:
    """Return cleaned payments before the case of their status and type is normalised."""
    return clean_table(_load_raw(spark, source, PAYMENTS), PAYMENTS)


def cleaned_view_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Register the cleaned tables as SQL views and return the row count of each."""
    cleaned_tables = clean_tables(open_tables(spark, source))
    register_views(cleaned_tables)
    return count_table_rows({name: spark.table(name) for name in cleaned_tables})

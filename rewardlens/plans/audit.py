"""The audit report, which marks each referral's reward valid, invalid or undecided."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from rewardlens.functions.rules import RewardRules, granted_time, source_category
from rewardlens.functions.text import clean_text
from rewardlens.operators.joins import keep_keys
from rewardlens.plans.enrichment import WEIGHT, enriched_rows, clean_and_enrich_weighted
from rewardlens.programme import PERIOD_CLOSE
from rewardlens.sources.schemas import (
    AUDITED_COLUMNS,
    GRANT_LOGS,
    LEADS,
    MEMBERS,
    PAYMENTS,
    REFERRALS,
    REPORT_ID,
    VERDICT,
    TableSpec,
)
from rewardlens.sources.tables import Source, Tables

# Lookup tables that grow with the programme, each paired with its join key in the referrals table.
GROWING_TABLE_JOINS = (
    (GRANT_LOGS, "referral_id"),
    (MEMBERS, "referrer_id"),
    (PAYMENTS, "transaction_id"),
    (LEADS, "referee_id"),
)

# Columns used only for display or to look up a lead's category. No rule reads them.
_DISPLAY_ONLY_COLUMNS = (
    (
        REFERRALS,
        (
            "updated_at",
            "referral_source",
            "referee_id",
            "referee_name",
            "referee_phone",
        ),
    ),
    (MEMBERS, ("name", "phone_number", "homeclub")),
    (PAYMENTS, ("transaction_location",)),
)


def apply_audit_rules(
    enriched_df: DataFrame, as_of: date | None = None, *extra_columns: str
) -> DataFrame:
    """Convert enriched rows to report rows, without row ids, as of a date (today by default)."""
    derived_columns = {
        "referral_source_category": source_category(
            col("referral_source"), col("lead_source_category")
        ),
        "referral_at": col("referral_at_local"),
        "num_reward_days": col("reward_value"),
        "transaction_at": col("transaction_at_local"),
        "updated_at": col("updated_at_local"),
        "reward_granted_at": granted_time(),
        VERDICT: RewardRules(as_of).verdict(),
    }
    return enriched_df.withColumns(derived_columns).select(
        *AUDITED_COLUMNS, *extra_columns
    )


def with_row_ids(audited_df: DataFrame, above: int = 0) -> DataFrame:
    """Prepend a column of unique row ids, all greater than ``above``.

    The ids are neither consecutive nor stable between runs, which lets each task assign them
    without a shuffle.
    """
    return audited_df.select(
        (monotonically_increasing_id() + (above + 1)).alias(REPORT_ID), "*"
    )


def audited_rows(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Audit raw tables as of a date (today by default) and return the report without row ids."""
    return apply_audit_rules(enriched_rows(spark, source), as_of)


def weighted_verdicts(tables: Tables, as_of: date | None) -> DataFrame:
    """Return the report pre-aggregated into weighted rows, without referrer names and phones."""
    return apply_audit_rules(clean_and_enrich_weighted(tables), as_of, WEIGHT)


def mask_non_rule_columns(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Set the columns that no verdict depends on to null, keeping all rows."""
    display_columns = [
        name
        for table, names in _DISPLAY_ONLY_COLUMNS
        if table is spec
        for name in names
    ]
    return rows.withColumns(
        {name: lit(None).cast("string") for name in display_columns}
    )


def prune_to_rule_inputs(tables: Tables) -> Tables:
    """Mask display-only columns so the audit yields the same verdicts from fewer, smaller rows.

    Spark cannot prune these columns itself because deduplication depends on them. Masking can
    change the number of report rows for a referral, but not its outcome or its reward.
    """
    return tables.replacing(
        {
            spec.name: mask_non_rule_columns(tables[spec], spec)
            for spec, _ in _DISPLAY_ONLY_COLUMNS
        }
    )


def restrict_to_referrals(tables: Tables, referrals: DataFrame) -> Tables:
    """Restrict the tables to the given raw referrals and the rows they can join to.

    Auditing the result gives those referrals' report rows. The other tables are still scanned, but
    only the matching rows are deduplicated, ranked and joined.
    """
    filtered_tables = {
        spec.name: keep_keys(
            tables[spec],
            clean_text(col(spec.key)),
            referrals.select(clean_text(col(join_key))),
        )
        for spec, join_key in GROWING_TABLE_JOINS
    }
    return tables.replacing(filtered_tables | {REFERRALS.name: referrals})


def audit_report(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Build the 22-column audit report as of a date (today by default).

    A referral has one row per combination of join matches, so ``referral_id`` is not unique.
    """
    return with_row_ids(audited_rows(spark, source, as_of))


def closing_audit_report(spark: SparkSession, source: Source) -> DataFrame:
    """Build the audit report as of the close of the reporting period."""
    return audit_report(spark, source, PERIOD_CLOSE)


def reward_rule_flags(
    spark: SparkSession, source: Source, as_of: date | None = PERIOD_CLOSE
) -> DataFrame:
    """Return the eight rule flags and the resulting verdict for each audited row."""
    rules = RewardRules(as_of)
    flags = [flag.alias(name) for name, flag in rules.flags().items()]
    return enriched_rows(spark, source).select(
        "referral_id", *flags, rules.verdict().alias("verdict")
    )

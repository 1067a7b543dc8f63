"""Impute missing or unknown payment time zones by location so the payments can be audited."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, upper, when

from rewardlens.functions.clock import is_known_zone, wall_clock
from rewardlens.functions.text import clean_text
from rewardlens.operators.cleaning import typed_column
from rewardlens.operators.dedup import first_per_key
from rewardlens.operators.joins import join_evenly, keep_keys, lookup
from rewardlens.plans.audit import restrict_to_referrals, weighted_verdicts
from rewardlens.plans.entities import select_cleaned
from rewardlens.plans.verdicts import diff_outcomes
from rewardlens.programme import PERIOD_CLOSE
from rewardlens.sources.schemas import PAYMENTS, REFERRALS
from rewardlens.sources.scratch import ScratchTable, new_scratch_path
from rewardlens.sources.stored import BatchTable
from rewardlens.sources.tables import Source, Tables, open_tables

_ZONE_COLUMN = "timezone_transaction"


def payment_zone_repair(
    spark: SparkSession,
    source: Source,
    as_of: date | None = PERIOD_CLOSE,
    path: str | None = None,
) -> DataFrame:
    """Impute missing or unknown payment time zones by location and report each repair's impact.

    Each location uses its most common valid zone, with ties broken alphabetically. If it has none,
    the invalid zone becomes null. The table at ``path`` is overwritten with all payments, with other
    values unchanged. Returns a row for each payment with an invalid zone, including the number of
    referrals that reference it and whose outcome the repairs change.
    """
    tables = open_tables(spark, source).open_all()
    raw = tables[PAYMENTS]
    has_invalid_zone = ~is_known_zone(_clean_text_column(_ZONE_COLUMN))
    payments = raw.withColumn(
        "_club", upper(_clean_text_column("transaction_location"))
    )
    club_zones = ScratchTable(_most_common_zone_by_club(payments)).rows
    payments = lookup(payments, club_zones, ["_club"], spread_by=[PAYMENTS.key])

    repaired_table = BatchTable(
        spark, path or new_scratch_path(spark, "payments"), dict(raw.dtypes)
    )
    repaired_zone = when(has_invalid_zone, col("_zone")).otherwise(col(_ZONE_COLUMN))
    repaired_table.overwrite(payments.withColumn(_ZONE_COLUMN, repaired_zone))

    paid_at = typed_column(raw, "transaction_at", "timestamp")
    repairs = ScratchTable(
        payments.filter(has_invalid_zone).select(
            _clean_text_column(PAYMENTS.key).alias(PAYMENTS.key),
            col("_club").alias("place"),
            _clean_text_column(_ZONE_COLUMN).alias("old_zone"),
            col("_zone").alias("new_zone"),
            wall_clock(paid_at, col("_zone")).alias("transaction_at_local"),
        )
    ).rows
    change_counts = _count_changed_outcomes(
        tables, repaired_table.read(), repairs.select(PAYMENTS.key), as_of
    )
    repairs_with_counts = lookup(
        repairs, change_counts, [PAYMENTS.key], spread_by=repairs.columns
    )
    return repairs_with_counts.fillna(0, "outcomes_changed")


def _clean_text_column(name: str) -> Column:
    return clean_text(col(name))


def _most_common_zone_by_club(payments: DataFrame) -> DataFrame:
    payment_zones = payments.select(
        "_club",
        _clean_text_column(_ZONE_COLUMN).alias("_zone"),
        _clean_text_column(PAYMENTS.key).alias("id"),
    )
    zone_counts = payment_zones.dropna().distinct().groupBy("_club", "_zone").count()
    valid_zone_counts = zone_counts.filter(is_known_zone(col("_zone")))
    return first_per_key(valid_zone_counts, ["_club"], [desc("count"), "_zone"]).drop(
        "count"
    )


def _count_changed_outcomes(
    tables: Tables, repaired: DataFrame, ids: DataFrame, as_of: date | None
) -> DataFrame:
    """Return ``outcomes_changed`` per payment, auditing only referrals that reference one of ``ids``."""
    claims = select_cleaned(
        tables[REFERRALS], REFERRALS, REFERRALS.key, PAYMENTS.key
    ).dropna()
    claims = ScratchTable(keep_keys(claims, col(PAYMENTS.key), ids).distinct()).rows
    referrals = keep_keys(
        tables[REFERRALS],
        _clean_text_column(REFERRALS.key),
        claims.select(REFERRALS.key),
    )
    referrals = ScratchTable(referrals).rows
    before, after = (
        weighted_verdicts(restrict_to_referrals(version, referrals), as_of)
        for version in (tables, tables.replacing({PAYMENTS.name: repaired}))
    )
    changed = join_evenly(
        claims, diff_outcomes(before=before, after=after), [REFERRALS.key]
    )
    return changed.groupBy(PAYMENTS.key).agg(count("*").alias("outcomes_changed"))

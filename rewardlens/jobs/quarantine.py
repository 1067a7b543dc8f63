"""Validate rows on ingestion and quarantine invalid ones with their failure reasons."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from rewardlens.functions.clock import is_known_zone
from rewardlens.functions.text import clean_text
from rewardlens.operators.cleaning import typed_column
from rewardlens.operators.stacking import union_by_name
from rewardlens.session import run_concurrently
from rewardlens.sources import folders
from rewardlens.sources.feed import REJECTED_COLUMNS, validate_lines
from rewardlens.sources.schemas import (
    FEED,
    GRANT_LOGS,
    LEADS,
    MEMBERS,
    PAYMENTS,
    REFERRALS,
    TableSpec,
    to_ddl,
)
from rewardlens.sources.scratch import ScratchTable, new_scratch_path
from rewardlens.sources.tables import Source, open_tables

VALIDATED_TABLES = (REFERRALS, GRANT_LOGS, MEMBERS, PAYMENTS, LEADS)

# The reason reported when a non-null value cannot be parsed as its column's type.
PARSE_ERROR_CODES = {
    "timestamp": "bad_time",
    "date": "bad_date",
    "boolean": "bad_flag",
    "int": "bad_integer",
}


def with_validation_errors(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a ``faults`` array listing missing keys, unparseable values and unknown payment zones.

    Cleaning would otherwise silently convert the unparseable values to null.
    """

    def clean_column(name: str) -> Column:
        return clean_text(col(name).cast("string"))

    checks = [(spec.key, "missing_key", clean_column(spec.key).isNull())]
    for name, data_type in spec.columns.items():
        if data_type in PARSE_ERROR_CODES:
            parse_failed = (
                clean_column(name).isNotNull()
                & typed_column(raw, name, data_type).isNull()
            )
            checks.append((name, PARSE_ERROR_CODES[data_type], parse_failed))
    if spec is PAYMENTS:
        zone = clean_column("timezone_transaction")
        checks.append(
            (
                "timezone_transaction",
                "unknown_zone",
                zone.isNotNull() & ~is_known_zone(zone),
            )
        )

    errors = [
        when(
            failed,
            struct(
                lit(name).alias("column_name"),
                lit(reason).alias("reason"),
                clean_column(name).alias("bad_value"),
            ),
        )
        for name, reason, failed in checks
    ]
    return raw.withColumn("faults", array_compact(array(*errors)))


def quarantine_table(raw: DataFrame, spec: TableSpec, path: str) -> DataFrame:
    """Write each raw row once, unchanged, and return the quarantined rows with their errors.

    A single pass writes the ``outcome=passed`` and ``outcome=quarantined`` partitions to ``path``.
    """
    outcome = when(array_size("faults") > 0, "quarantined").otherwise("passed")
    validated = with_validation_errors(spec.check(raw), spec).withColumn(
        "outcome", outcome
    )
    validated.write.partitionBy("outcome").parquet(path)
    stored = raw.sparkSession.read.schema(validated.schema).parquet(path)
    return stored.filter("outcome = 'quarantined'").drop("outcome")


def source_quarantine(
    spark: SparkSession, source: Source, output_path: str | None = None
) -> DataFrame:
    """Validate ``VALIDATED_TABLES``, write them to a new directory and count the rows per error."""
    tables = open_tables(spark, source).open_all(VALIDATED_TABLES)
    output_path = output_path or new_scratch_path(spark, "source-quarantine")
    quarantined = run_concurrently(
        spark,
        [
            partial(
                quarantine_table,
                tables[spec],
                spec,
                folders.child(output_path, spec.name),
            )
            for spec in VALIDATED_TABLES
        ],
    )
    errors = union_by_name(
        df.select(lit(spec.name).alias("table_name"), inline("faults"))
        for spec, df in zip(VALIDATED_TABLES, quarantined)
    )
    return errors.groupBy(*errors.columns).agg(count("*").alias("failed_rows"))


def referral_feed_quarantine(
    spark: SparkSession, source: Source, output_path: str | None = None
) -> DataFrame:
    """Load the feed into a new directory and return the rejected lines with their reasons.

    Valid lines are written to ``accepted`` as cleaned referrals, and the rest to ``quarantine``.
    """
    output_path = output_path or new_scratch_path(spark, "feed-quarantine")
    accepted_path, quarantine_path = (
        folders.child(output_path, name) for name in ("accepted", "quarantine")
    )
    with ScratchTable(
        validate_lines(open_tables(spark, source)[FEED], require_times=True)
    ) as lines:
        lines.rows.filter(isnull("reason")).select(*REFERRALS.columns).write.parquet(
            accepted_path
        )
        lines.rows.filter(isnotnull("reason")).select(*REJECTED_COLUMNS).write.parquet(
            quarantine_path
        )
    return spark.read.schema(to_ddl(REJECTED_COLUMNS)).parquet(quarantine_path)

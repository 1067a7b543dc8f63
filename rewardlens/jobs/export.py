"""Export audit verdicts for external use, with names and phone numbers pseudonymised."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rewardlens.functions.text import phone_digits, pseudonym
from rewardlens.plans.audit import audited_rows
from rewardlens.programme import PERIOD_CLOSE
from rewardlens.sources.csv_files import read_csv, write_csv
from rewardlens.sources.schemas import VERDICT
from rewardlens.sources.scratch import new_scratch_path
from rewardlens.sources.tables import Source

# Anyone who knows the salt can brute-force phone numbers from the tokens. Use a secret salt for
# exports that leave the company.
DEFAULT_SALT = "review:"


def pseudonymize(report: DataFrame, salt: str) -> DataFrame:
    """Select the verdicts and replace PII columns with deterministic tokens.

    Phone numbers are normalised to digits first, so a number gets the same token in both columns.
    """
    pii_columns = {
        "referrer_name_token": col("referrer_name"),
        "referrer_phone_token": phone_digits(col("referrer_phone_number")),
        "referee_name_token": col("referee_name"),
        "referee_phone_token": phone_digits(col("referee_phone")),
    }
    tokens = [pseudonym(value, salt).alias(name) for name, value in pii_columns.items()]
    return report.select(
        "referral_id", "referrer_homeclub", *tokens, "num_reward_days", VERDICT
    )


def report_pseudonymized_export(
    spark: SparkSession,
    source: Source,
    output_path: str | None = None,
    salt: str = DEFAULT_SALT,
    as_of: date | None = PERIOD_CLOSE,
) -> DataFrame:
    """Write the pseudonymised report to a new directory as CSV and read it back."""
    output_path = output_path or new_scratch_path(spark, "export")
    export = pseudonymize(audited_rows(spark, source, as_of), salt)
    write_csv(export, output_path)
    return read_csv(spark, output_path, export.schema.toDDL(), multiline=True)

"""Schemas for the seven source tables and the audit report."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Sequence column that records arrival order in the three log tables.
LOG_ID = "id"

# Default types for columns with these names, in any table.
TYPES_BY_NAME = {
    "referral_at": "timestamp",
    "created_at": "timestamp",
    "updated_at": "timestamp",
    "transaction_at": "timestamp",
    "is_deleted": "boolean",
    "is_reward_granted": "boolean",
}


class MissingInputError(ValueError):
    """Raised when a source table or one of its required columns is missing."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to Spark SQL types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def empty_dataframe(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given columns that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


@dataclass(frozen=True)
class TableSpec:
    """A source table's name, lookup key and column types after cleaning."""

    name: str
    key: str
    columns: Mapping[str, str]
    is_log: bool = False

    @property
    def types(self) -> dict[str, str]:
        """The declared column types, plus name-based defaults for undeclared columns."""
        return TYPES_BY_NAME | dict(self.columns)

    @property
    def raw_schema(self) -> str:
        """The DDL schema of the raw export: all strings, except for a log table's id."""
        log_id = {LOG_ID: "bigint"} if self.is_log else {}
        return to_ddl(dict.fromkeys(self.columns, "string") | log_id)

    def check(self, df: DataFrame) -> DataFrame:
        """Return ``df``, or raise if a declared column is missing. Extra columns are allowed."""
        missing = [name for name in self.columns if name not in df.columns]
        if missing:
            raise MissingInputError(
                f"{self.name} lacks the columns {', '.join(missing)}"
            )
        return df


REFERRALS = TableSpec(
    "user_referrals",
    key="referral_id",
    columns={
        "referral_id": "string",
        "referral_at": "timestamp",
        "updated_at": "timestamp",
        "referral_source": "string",
        "referrer_id": "string",
        "referee_id": "string",
        "referee_name": "string",
        "referee_phone": "string",
        "user_referral_status_id": "int",
        "referral_reward_id": "int",
        "transaction_id": "string",
    },
)
GRANT_LOGS = TableSpec(
    "user_referral_logs",
    key="user_referral_id",
    columns={
        "id": "bigint",
        "user_referral_id": "string",
        "created_at": "timestamp",
        "is_reward_granted": "boolean",
    },
    is_log=True,
)
MEMBERS = TableSpec(
    "user_logs",
    key="user_id",
    columns={
        "id": "bigint",
        "user_id": "string",
        "name": "string",
        "phone_number": "string",
        "homeclub": "string",
        "membership_expired_date": "date",
        "is_deleted": "boolean",
    },
    is_log=True,
)
STATUSES = TableSpec(
    "user_referral_statuses", key="id", columns={"id": "int", "description": "string"}
)
REWARDS = TableSpec(
    "referral_rewards", key="id", columns={"id": "int", "reward_value": "string"}
)
PAYMENTS = TableSpec(
    "paid_transactions",
    key="transaction_id",
    columns={
        "transaction_id": "string",
        "transaction_status": "string",
        "transaction_at": "timestamp",
        "transaction_location": "string",
        "transaction_type": "string",
        "timezone_transaction": "string",
    },
)
LEADS = TableSpec(
    "lead_log",
    key="lead_id",
    columns={
        "id": "bigint",
        "lead_id": "string",
        "source_category": "string",
        "created_at": "timestamp",
    },
    is_log=True,
)

SOURCE_TABLES = (REFERRALS, GRANT_LOGS, MEMBERS, STATUSES, REWARDS, PAYMENTS, LEADS)

# Incremental referral deliveries, stored as numbered raw CSV lines.
FEED = TableSpec(
    "referral_feed",
    key="file_name",
    columns={"file_name": "string", "line_no": "bigint", "line_text": "string"},
)

SPECS = {spec.name: spec for spec in (*SOURCE_TABLES, FEED)}

# Audit report columns in output order. Timestamps are wall-clock times with no time zone.
REPORT_ID = "referral_details_id"
VERDICT = "is_business_logic_valid"
AUDITED_COLUMNS = {
    "referral_id": "string",
    "referral_source": "string",
    "referral_source_category": "string",
    "referral_at": "timestamp_ntz",
    "referrer_id": "string",
    "referrer_name": "string",
    "referrer_phone_number": "string",
    "referrer_homeclub": "string",
    "referee_id": "string",
    "referee_name": "string",
    "referee_phone": "string",
    "referral_status": "string",
    "num_reward_days": "int",
    "transaction_id": "string",
    "transaction_status": "string",
    "transaction_at": "timestamp_ntz",
    "transaction_location": "string",
    "transaction_type": "string",
    "updated_at": "timestamp_ntz",
    "reward_granted_at": "timestamp_ntz",
    VERDICT: "boolean",
}
REPORT_COLUMNS = {REPORT_ID: "bigint"} | AUDITED_COLUMNS

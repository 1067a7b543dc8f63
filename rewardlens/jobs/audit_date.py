"""Persist the audit date alongside a stored report so all rows are evaluated as of the same date."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from rewardlens.programme import resolve_audit_date
from rewardlens.sources import folders
from rewardlens.sources.stored import BatchTable


class AuditDateError(ValueError):
    """Raised when the requested audit date differs from that of the stored report."""


class StoredAuditDate:
    """The persisted audit date of the report at a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(
            spark, folders.child(path, "audit_date"), {"as_of": "date"}
        )

    def read(self) -> date | None:
        """Return the stored date, or None if it is not set."""
        return self._table.read().first()[0] if self._table.commits() else None

    def write(self, as_of: date | None) -> None:
        """Overwrite the stored date. Passing None clears it."""
        single_row_df = self._table.spark.range(0, 1, numPartitions=1)
        self._table.overwrite(
            single_row_df.select(lit(as_of).cast("date").alias("as_of"))
        )

    def settle(self, requested_date: date | None) -> date:
        """Return the stored date, initializing it to ``requested_date`` (or today) if unset.

        Raises ``AuditDateError`` if ``requested_date`` is given and differs from the stored date.
        """
        stored_date = self.read()
        if stored_date is None:
            self.write(stored_date := resolve_audit_date(requested_date))
        if requested_date not in (None, stored_date):
            raise AuditDateError(
                f"the report was audited as of {stored_date}, not {requested_date}; rebuild it"
            )
        return stored_date

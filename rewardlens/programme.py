"""Domain constants for the referral programme. All labels are compared case-sensitively."""

from datetime import date, datetime
from zoneinfo import ZoneInfo

# The club's reporting time zone.
HOME_ZONE = "Asia/Jakarta"

# Referral statuses, in Indonesian.
SUCCESSFUL = "Berhasil"
PENDING = "Menunggu"
FAILED = "Tidak Berhasil"

# Referral sources. The first two map to a fixed category; leads use the lead record's category.
SOURCE_CATEGORIES = {"User Sign Up": "Online", "Draft Transaction": "Offline"}
LEAD_SOURCE = "Lead"

# The payment status and type that qualify for a reward, in title case.
PAID = "Paid"
NEW_MEMBERSHIP = "New"
# The status of a refunded payment.
REFUNDED = "Refunded"

# Verdicts depend on the audit date because memberships expire. The audit defaults to today, but
# verdict analyses default to the close of the reporting period for reproducibility.
PERIOD_CLOSE = date(2024, 6, 1)


def resolve_audit_date(as_of: date | None = None) -> date:
    """Return ``as_of``, defaulting to today in the home time zone."""
    return as_of or datetime.now(ZoneInfo(HOME_ZONE)).date()

"""Business rules shared by all models."""

from decimal import Decimal

# The billing system's null sentinel, and the label used for missing values in reports.
NULL_TEXT = "NULL"
UNKNOWN = "UNKNOWN"

# Price the billing system assigns to bundled lines, which are not actually charged.
PLACEHOLDER_PRICE = Decimal("0.01")

# Assumed currency for amounts, and the quote currency for exchange rates.
REPORTING_CURRENCY = "EUR"

# Days after expiry during which a late payment or renewal still prevents churn.
GRACE_DAYS = 30

# Join dates assigned to accounts migrated from a legacy system.
MIGRATION_DATES = ("2016-10-26", "2016-10-27")

# Months after joining at which retention is reported.
RETENTION_OFFSETS = (3, 6, 12)

# Billing system status codes, grouped by lifecycle class.
STATUS_CLASSES = {
    "CANCELLED": ("CANCELLED", "TO DELETE", "LOST"),
    "SUSPENDED": ("SUSPENDED", "UNPAID", "AWAITING PAYMENT"),
    "IN_TRANSITION": (
        "MAINTENANCE CHANGED",
        "OWNER CHANGED",
        "OWNER CHANGE IN PROGRESS",
        "TOWEPANEL",
        "PRE-WAIVED",
        "TO VERIFY",
    ),
}
STATUS_CODES = tuple(code for codes in STATUS_CLASSES.values() for code in codes)

# Statuses for outstanding payments, and those excluded by the documented definition of "active".
AT_RISK_STATUSES = ("UNPAID", "AWAITING PAYMENT")
DOCUMENTED_INACTIVE_STATUSES = ("CANCELLED", "TO DELETE", "SUSPENDED")

# All lifecycle classes, those determined by expiry date alone, and those that never churn.
LIFECYCLE_CLASSES = (
    "ACTIVE",
    "EXPIRED_SILENT",
    "CANCELLED",
    "SUSPENDED",
    "IN_TRANSITION",
    "OTHER",
)
EXPIRY_CLASSES = ("ACTIVE", "EXPIRED_SILENT")
RETAINED_CLASSES = ("ACTIVE", "IN_TRANSITION")

"""Column expressions shared by every job."""

from shelfwise.functions.missing import MISSING_TOKENS, present, is_missing
from shelfwise.functions.casts import strict_cast, strict_decimal, strict_long, strict_double
from shelfwise.functions.dates import is_valid_date_text, strict_date, lenient_date
from shelfwise.functions.timeutil import utc_day, utc_month, hours_between, month_start
from shelfwise.functions.text import fold_key, canonical_status, FEED_STATUSES, EXPORT_STATUSES

__all__ = [
    "MISSING_TOKENS", "present", "is_missing",
    "strict_cast", "strict_decimal", "strict_long", "strict_double",
    "is_valid_date_text", "strict_date", "lenient_date",
    "utc_day", "utc_month", "hours_between", "month_start",
    "fold_key", "canonical_status", "FEED_STATUSES", "EXPORT_STATUSES",
]

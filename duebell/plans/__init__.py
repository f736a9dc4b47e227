"""Notice feeds, built as lazy, unsorted DataFrames."""

from duebell.plans.contacts import sms_patrons, sms_patrons_strict, voice_patrons
from duebell.plans.holds import holds_on_shelf, holds_ready
from duebell.plans.loans import (
    overdue_local_time,
    overdue_recent,
    overdue_true_hold_counts,
    overdue_weekly,
    renewals_exact,
    renewals_upcoming,
)

__all__ = [
    "holds_on_shelf",
    "holds_ready",
    "overdue_local_time",
    "overdue_recent",
    "overdue_true_hold_counts",
    "overdue_weekly",
    "renewals_exact",
    "renewals_upcoming",
    "sms_patrons",
    "sms_patrons_strict",
    "voice_patrons",
]

"""Publish feed files for the notice vendor and track export history."""

from duebell.exports.history import FeedHistory
from duebell.exports.jobs import (
    backfill_overdue_weekly,
    export_circulation_notices,
    export_contact_lists,
    export_loan_notices,
    export_ready_holds,
    export_ready_holds_checked,
    export_run_manifest,
)
from duebell.exports.ledger import NoticeLedger
from duebell.exports.sql_feed import SqlFeed, export_sql_feed

__all__ = [
    "FeedHistory",
    "NoticeLedger",
    "SqlFeed",
    "backfill_overdue_weekly",
    "export_circulation_notices",
    "export_contact_lists",
    "export_loan_notices",
    "export_ready_holds",
    "export_ready_holds_checked",
    "export_run_manifest",
    "export_sql_feed",
]

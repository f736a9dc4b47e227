"""Streaming jobs that read a table as a file stream and persist their result in a stored table.

Each call processes the available data and returns the stored result. Calling it again with the same
``output`` folder resumes from the checkpoint. Arrival order, batch sizes and restarts never change
the final result. A job that filters rows by run time needs a separate folder for each run.
"""

from duebell.streaming.archive import take_in_archive
from duebell.streaming.holds import (
    stream_daily_holds_by_location,
    stream_hold_counts,
    stream_ready_holds,
)
from duebell.streaming.loans import stream_loan_notices_once, stream_overdue_feed
from duebell.streaming.matches import stream_recall_alerts, stream_sms_enrolment
from duebell.streaming.replica import open_replica, stream_source_replica
from duebell.streaming.runtime import StreamOptions
from duebell.streaming.visits import stream_checkout_visits

__all__ = [
    "StreamOptions",
    "open_replica",
    "stream_checkout_visits",
    "stream_daily_holds_by_location",
    "stream_hold_counts",
    "stream_loan_notices_once",
    "stream_overdue_feed",
    "stream_ready_holds",
    "stream_recall_alerts",
    "stream_sms_enrolment",
    "stream_source_replica",
    "take_in_archive",
]

"""Reports for circulation staff on notices, loans, holds, patrons and titles."""

from duebell.reports.estimates import (
    approx_lateness_percentiles,
    approx_most_held_records,
    approx_overdue_reach,
)
from duebell.reports.groups import (
    bound_volume_groups,
    duplicate_bib_groups,
    shared_phone_households,
)
from duebell.reports.holds import (
    allocate_copies_to_holds,
    expired_pickups,
    filled_hold_waits,
    high_demand_titles,
    hold_queue_positions,
    pickup_shelf_load,
    top_titles_by_location,
)
from duebell.reports.loans import (
    loans_past_last_notice,
    overdue_aging_by_rule,
    overdue_recall_list,
    renewal_eligibility,
)
from duebell.reports.notices import (
    notice_outbox,
    notice_volume_calendar,
    overdue_changes_between_runs,
    patron_notice_digest,
    sample_notices_for_review,
)
from duebell.reports.wide_tables import bib_catalog_table, patron_contact_table

__all__ = [
    "allocate_copies_to_holds",
    "approx_lateness_percentiles",
    "approx_most_held_records",
    "approx_overdue_reach",
    "bib_catalog_table",
    "bound_volume_groups",
    "duplicate_bib_groups",
    "expired_pickups",
    "filled_hold_waits",
    "high_demand_titles",
    "hold_queue_positions",
    "loans_past_last_notice",
    "notice_outbox",
    "notice_volume_calendar",
    "overdue_aging_by_rule",
    "overdue_changes_between_runs",
    "overdue_recall_list",
    "patron_contact_table",
    "patron_notice_digest",
    "pickup_shelf_load",
    "renewal_eligibility",
    "sample_notices_for_review",
    "shared_phone_households",
    "top_titles_by_location",
]

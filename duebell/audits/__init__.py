"""Data quality audits that diagnose missing, duplicate and misdirected notices."""

from duebell.audits.contacts import (
    phone_number_validation,
    sms_enrolled_without_consent,
    unreachable_patrons,
)
from duebell.audits.funnel import feed_funnel
from duebell.audits.integrity import (
    field_view_reconciliation,
    marc_field_usage,
    orphan_references,
    unsafe_source_fields,
)
from duebell.audits.items import (
    item_barcode_mismatches,
    item_state_conflicts,
    shared_barcodes,
)
from duebell.audits.notices import (
    dropped_loans_audit,
    duplicate_hold_requests,
    withheld_holds_audit,
)

__all__ = [
    "dropped_loans_audit",
    "duplicate_hold_requests",
    "feed_funnel",
    "field_view_reconciliation",
    "item_barcode_mismatches",
    "item_state_conflicts",
    "marc_field_usage",
    "orphan_references",
    "phone_number_validation",
    "shared_barcodes",
    "sms_enrolled_without_consent",
    "unreachable_patrons",
    "unsafe_source_fields",
    "withheld_holds_audit",
]

"""Models for prioritizing notices and choosing their content."""

from duebell.models.quotes import hold_wait_quotes
from duebell.models.regression import hold_demand_model, overdue_risk_scores
from duebell.models.segments import patron_segments
from duebell.models.waits import hold_wait_forecast

__all__ = [
    "hold_demand_model",
    "hold_wait_forecast",
    "hold_wait_quotes",
    "overdue_risk_scores",
    "patron_segments",
]

"""Library circulation notices on Spark: pickup, overdue and renewal feeds, and related jobs."""

from duebell.clock import DEFAULT_RUN, Run
from duebell.session import build_session
from duebell.sources.tables import Tables

__all__ = ["DEFAULT_RUN", "Run", "Tables", "build_session"]

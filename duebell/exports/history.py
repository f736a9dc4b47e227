"""History table of feed lines from past runs, partitioned by feed and run date."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebell.clock import Run
from duebell.exports.folder import RETENTION_DAYS
from duebell.exports.layout import Feed, resolve_feeds, route_feed
from duebell.functions.text import format_delimited_line
from duebell.plans.loans import SCHEDULES, notices_by_run_date
from duebell.sources.tables import Source, open_tables
from duebell.storage.location import Dispose, PathLike
from duebell.storage.scratch import materialize
from duebell.storage.stored import PartitionedTable

HISTORY_SCHEMA = "feed string, run_date date, file_name string, line string"


class FeedHistory:
    """Feed history table. ``dispose`` receives replaced or expired folders from other writers."""

    def __init__(
        self, spark: SparkSession, path: PathLike, dispose: Dispose | None = None
    ) -> None:
        self.spark = spark
        self._table = PartitionedTable(
            spark, path, HISTORY_SCHEMA, ["feed", "run_date"], dispose
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def record(
        self, source: Source, feeds: Iterable[str], runs: Collection[Run]
    ) -> None:
        """Compute and store the feeds for each run. Loan feeds are computed in a single pass."""
        if len({run.zone for run in runs}) != 1 or len(
            {run.day for run in runs}
        ) != len(runs):
            raise ValueError("the runs must have one time zone and different dates")
        tables = open_tables(self.spark, source)
        selected_feeds = resolve_feeds(feeds)
        run_dates = [run.day for run in runs]
        zone = next(iter(runs)).zone
        loan_feeds = [feed for feed in selected_feeds if feed.name in SCHEDULES]
        history_dfs = [
            to_history_rows(feed.rows(self.spark, tables, run), feed)
            for feed in selected_feeds
            if feed not in loan_feeds
            for run in runs
        ]
        if loan_feeds:
            feed_names = [feed.name for feed in loan_feeds]
            notices_df = materialize(
                notices_by_run_date(tables, feed_names, run_dates, zone)
            )
            history_dfs += [
                to_history_rows(notices_df.filter(F.col("feed") == f.name), f)
                for f in loan_feeds
            ]
        partitions = [(feed.name, day) for feed in selected_feeds for day in run_dates]
        self.replace_runs(reduce(DataFrame.unionByName, history_dfs), partitions)

    def replace_runs(
        self, lines_df: DataFrame, partitions: Iterable[tuple[str, date]]
    ) -> None:
        """Overwrite the given (feed, run date) partitions, clearing any with no rows in ``lines_df``."""
        self._table.replace_partitions(
            lines_df, [(feed, day.isoformat()) for feed, day in partitions]
        )

    def expire(self, run: Run, retention_days: int = RETENTION_DAYS) -> None:
        """Drop all partitions older than ``retention_days`` without rewriting any data."""
        cutoff = run.days_ago(retention_days)
        partitions = self._table.partitions()
        self._table.drop_partitions(
            [key for key in partitions if date.fromisoformat(key[1]) < cutoff]
        )


def to_history_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Convert feed rows to the history schema. ``df`` must have a ``run_date`` column."""
    feed_col = F.lit(feed.name).alias("feed")
    line_col = format_delimited_line(*feed.fields).alias("line")
    return route_feed(df, feed).select(feed_col, "run_date", "file_name", line_col)

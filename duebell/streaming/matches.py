"""Stream-stream joins in which either side may arrive first, with no bound on the delay."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebell import codes
from duebell.operators import relations
from duebell.operators.filters import filter_hold_status, filter_present
from duebell.operators.intervals import interval_join
from duebell.operators.skew import lookup
from duebell.session import run_concurrently
from duebell.sources.tables import Source, open_tables
from duebell.storage.location import PathLike
from duebell.storage.ranges import KeyRanges
from duebell.storage.scratch import temporary_table
from duebell.streaming.runtime import StreamJob, StreamOptions, append_unseen

ALERT_SCHEMA = (
    "hold_id bigint, borrower_id bigint, due_gmt timestamp, item_id bigint, requester_id bigint, "
    "placed_gmt timestamp"
)
ROSTER_SCHEMA = "patron_id bigint, phone_number string, barcode string"


def stream_recall_alerts(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Alert a borrower once when another patron requests their copy during the loan.

    Both holds and loans are streams. Returns the stored table of all alerts.
    """
    tables = open_tables(spark, source)
    job = StreamJob(spark, "recall_alerts", output, options)
    hold_requests = job.arriving(tables, "hold_request")
    holds = filter_hold_status(hold_requests, [codes.WAITING]).selectExpr(
        "record_id AS item_id",
        "id AS hold_id",
        "patron_record_id AS requester_id",
        "placed_gmt",
    )
    loans = job.arriving(tables, "checkout").selectExpr(
        "item_record_id AS item_id",
        "patron_record_id AS borrower_id",
        "checkout_gmt",
        "due_gmt",
    )

    def join_holds_to_loans(holds: DataFrame, loans: DataFrame) -> DataFrame:
        holds_during_loan = interval_join(
            holds, loans, "item_id", "placed_gmt", "checkout_gmt", "due_gmt"
        )
        return holds_during_loan.filter("requester_id <> borrower_id")

    alerts_table = job.table("alerts", ALERT_SCHEMA, searched=True)
    streams = {"holds": holds.dropna(), "loans": loans.dropna()}
    join_streams(
        job, streams, join_holds_to_loans, partial(append_unseen, alerts_table)
    )
    return alerts_table.read()


def stream_sms_enrolment(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Enrol a patron for SMS once both their phone number and their own consent have arrived.

    Returns the stored roster. A later preference for calls does not revoke the enrolment.
    """
    tables = open_tables(spark, source)
    job = StreamJob(spark, "sms_enrolment", output, options)
    streaming_tables = tables.replacing(
        varfield_view=job.arriving(tables, "varfield_view")
    )
    patron_fields = relations.patron_fields(
        streaming_tables, codes.TEXT_NUMBER_FIELD, codes.PREFERENCE_FIELD
    )
    valid_fields = filter_present(patron_fields, "record_num")
    phone_numbers = valid_fields.select(
        "record_num", relations.text_number().alias("phone_number")
    ).dropna()
    consents = valid_fields.filter(
        relations.matches_channel_preference(codes.PREFERS_TEXT)
    ).select("record_num")
    roster_table = job.table("roster", ROSTER_SCHEMA, searched=True)

    def enrol_patrons(consented_df: DataFrame, batch_id: int) -> None:
        # Materialize the rows so Spark knows they are small and avoids shuffling the patron cards.
        with temporary_table(consented_df) as materialized_df:
            in_key_range = KeyRanges.covering(materialized_df, "record_num").hold(
                "record_num"
            )
            enrolled_df = lookup(
                materialized_df,
                relations.patron_cards(tables).filter(in_key_range),
                "record_num",
            )
            append_unseen(roster_table, enrolled_df, batch_id)

    streams = {"numbers": phone_numbers, "consents": consents}
    join_streams(job, streams, partial(lookup, on="record_num"), enrol_patrons)
    return roster_table.read()


def join_streams(
    job: StreamJob,
    streams: dict[str, DataFrame],
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
    emit: Callable[[DataFrame, int], None],
) -> None:
    """Join two named streams, and pass each batch's new matches and batch ID to ``emit``.

    Each stream's distinct rows are stored in a state table of the same name. A batch joins only its
    new rows with the other stream's state, so old rows are never rejoined with each other. The first
    column of both streams must be the join key. A match may be emitted twice.
    """
    state_tables = {
        name: job.table(name, df.schema, searched=True) for name, df in streams.items()
    }
    left_state, right_state = state_tables.values()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def update_state(name: str) -> None:
            append_unseen(
                state_tables[name],
                filter_present(batch, name).select(f"{name}.*"),
                batch_id,
            )

        run_concurrently(job.spark, update_state, streams)
        new_left = left_state.read_last()
        new_right = right_state.read_last()
        matches = join_fn(new_left, right_state.read_near(new_left))
        if batch_id:
            matches = matches.unionByName(
                join_fn(left_state.read_near(new_right), new_right)
            )
        emit(matches, batch_id)

    left_stream, right_stream = [
        df.select(F.struct("*").alias(name)) for name, df in streams.items()
    ]
    job.drain(
        left_stream.unionByName(right_stream, allowMissingColumns=True), process_batch
    )

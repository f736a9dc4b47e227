"""Pickup notice feeds. Duplicate links, titles and barcodes fan out and are not deduplicated."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duebell import codes
from duebell.clock import DEFAULT_RUN, Run
from duebell.functions.dates import format_date, local_date
from duebell.functions.text import record_key, coalesce_title, trim_title
from duebell.operators import joins, relations
from duebell.operators.filters import SETTLING_TIME, filter_present, filter_settled
from duebell.sources.tables import Source, Tables, open_tables

# Pickup notice columns, in output file order
SHELF_FIELDS = ("title", "last_update", "item_no", "patron_no", "pickup_location")
READY_FIELDS = (*SHELF_FIELDS, "item_barcode")

SHELF_TABLES = (
    "hold_request",
    "patron_record",
    "record_metadata",
    "item_record",
    "bib_record_item_record_link",
    "subfield",
    "varfield",
)
READY_TABLES = (*SHELF_TABLES, "item_record_property")

# A hold on a shelved item produces a notice only if all of these joins match. The item join runs
# before them because it is selective: few items are on the hold shelf, and it drops bib holds.
REQUIRED_HOLD_STEPS: dict[str, joins.Step] = {
    "item_number": partial(
        joins.join_record_num, type_code=codes.ITEM, with_last_update=True
    ),
    "primary_bibs": joins.join_primary_bib,
    "patron": joins.join_patron,
    "patron_number": partial(joins.join_record_num, type_code=codes.PATRON),
}
TITLE_STEPS = {
    "marc_titles": joins.join_marc_title,
    "plain_titles": joins.join_plain_title,
}
HOLD_STEPS = {**REQUIRED_HOLD_STEPS, **TITLE_STEPS}


def holds_on_shelf(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    item_statuses: Iterable[str] = codes.ON_HOLD_SHELF,
) -> DataFrame:
    """Return pickup notices for holds of any status whose item is on the hold shelf."""
    tables = open_tables(spark, source)
    df = _filter_shelved_holds(relations.holds(tables), tables, item_statuses)
    return _add_display_columns(df, tables, run.zone).select(*SHELF_FIELDS)


def holds_ready(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    item_statuses: Iterable[str] = codes.READY_FOR_PICKUP,
    hold_statuses: Iterable[str] = codes.ACTIVE_HOLD,
    delay: timedelta = SETTLING_TIME,
) -> DataFrame:
    """Return pickup notices with barcodes for active holds on items ready for over an hour."""
    tables = open_tables(spark, source)
    holds = get_ready_holds(tables, run, item_statuses, hold_statuses, delay)
    df = joins.join_barcode_property(holds, tables)
    return _add_display_columns(df, tables, run.zone).select(*READY_FIELDS)


def get_ready_holds(
    tables: Tables,
    run: Run,
    item_statuses: Iterable[str] = codes.READY_FOR_PICKUP,
    hold_statuses: Iterable[str] = codes.ACTIVE_HOLD,
    delay: timedelta = SETTLING_TIME,
) -> DataFrame:
    """Return the holds for ``holds_ready``, one row per primary link, without display columns."""
    holds = filter_present(relations.holds(tables, hold_statuses), "pickup_location")
    return filter_settled(
        _filter_shelved_holds(holds, tables, item_statuses), run, delay
    )


def _filter_shelved_holds(
    holds: DataFrame, tables: Tables, item_statuses: Iterable[str]
) -> DataFrame:
    df = joins.join_item(
        holds.withColumnRenamed("record_id", "item_id"), tables, item_statuses
    )
    return joins.apply_steps(df, tables, REQUIRED_HOLD_STEPS)


def _add_display_columns(df: DataFrame, tables: Tables, time_zone: str) -> DataFrame:
    return joins.apply_steps(df, tables, TITLE_STEPS).withColumns(
        {
            "title": trim_title(coalesce_title("marc_title", "plain_title")),
            "last_update": format_date(
                local_date("record_last_updated_gmt", time_zone)
            ),
            "item_no": record_key(codes.ITEM, "item_num"),
            "patron_no": record_key(codes.PATRON, "patron_num"),
        }
    )

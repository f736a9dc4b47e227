"""Row counts per join step, showing where the feeds drop rows or fan out."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebell import codes
from duebell.clock import DEFAULT_RUN, Run
from duebell.operators import relations
from duebell.operators.filters import filter_overdue_exact
from duebell.operators.skew import lookup
from duebell.plans.loans import DAILY_SCHEDULE
from duebell.sources.tables import Source, Tables, open_tables

# Rows per item after the bib link, MARC title and plain title joins. The counts are cumulative,
# so each replaces the previous one as a fan-out factor.
LINK_COUNTS = ("links", "marc_rows", "title_rows")
# Maps each join step to the column with its fan-out factor (match count per patron or item).
LOAN_STEPS = {
    "patron": "patrons",
    "patron_number": "patron_numbers",
    "item": "items",
    "item_number": "item_numbers",
    "bib_links": "links",
    "barcodes": "barcodes",
    "item_holds": None,
    "bib_number": None,
    "bib_holds": None,
    "marc_titles": "marc_rows",
    "plain_titles": "title_rows",
}
HOLD_STEPS = {
    "shelf": "items",
    "item_number": "item_numbers",
    "primary_bibs": "links",
    "patron": "patrons",
    "patron_number": "patron_numbers",
    "marc_titles": "marc_rows",
    "plain_titles": "title_rows",
}


def feed_funnel(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the row count after each join in the daily loan and hold shelf notice feeds.

    Use this to trace a sudden change in feed size to the table that caused it. Step 0 is the
    input. Loan rows are counted before notices are deduplicated.
    """
    tables = open_tables(spark, source)
    loans = relations.loans(
        filter_overdue_exact(tables["checkout"], run, DAILY_SCHEDULE), run.zone
    )
    holds = relations.holds(tables).withColumnRenamed("record_id", "item_id")
    feeds = [
        ("loans", _with_match_counts(loans, tables, None, None), LOAN_STEPS),
        (
            "holds",
            _with_match_counts(holds, tables, codes.ON_HOLD_SHELF, codes.PRIMARY_BIB),
            HOLD_STEPS,
        ),
    ]
    return reduce(DataFrame.union, (_build_funnel(*feed) for feed in feeds))


def _build_funnel(
    feed: str, df: DataFrame, steps: Mapping[str, str | None]
) -> DataFrame:
    """Compute each step's row count as a sum of products of match counts, in one aggregation."""
    factors: list[str] = []
    step_exprs = ["('input' AS step, count(*) AS row_count)"]
    for step, factor in steps.items():
        if factor in LINK_COUNTS:
            factors = [name for name in factors if name not in LINK_COUNTS]
        factors += [factor] if factor else []
        step_exprs.append(
            f"('{step}' AS step, coalesce(sum({' * '.join(factors)}), 0) AS row_count)"
        )
    return (
        df.selectExpr(f"array({', '.join(step_exprs)}) AS steps")
        .selectExpr(f"'{feed}' AS feed", "posexplode(steps) AS (step_no, total)")
        .select("feed", "step_no", "total.*")
    )


def _with_match_counts(
    df: DataFrame,
    tables: Tables,
    statuses: tuple[str, ...] | None,
    display_order: int | None,
) -> DataFrame:
    """Add a match count column for each join, without dropping or duplicating rows."""
    per_bib = _count_by_key(
        "bib_id",
        marc=relations.subfields(tables, codes.TITLE, "title"),
        plain=relations.plain_titles(tables),
    )
    marc_fanout, plain_fanout = (
        F.greatest(name, F.lit(1)) for name in ("marc", "plain")
    )
    per_link = lookup(
        relations.bib_item_links(tables, display_order), per_bib, "bib_id", "left"
    )
    link_counts = per_link.groupBy("item_id").agg(
        F.count("*"), F.sum(marc_fanout), F.sum(marc_fanout * plain_fanout)
    )
    per_item = _count_by_key(
        "item_id",
        items=relations.items(tables, statuses),
        item_numbers=relations.record_ids(tables, codes.ITEM),
        barcodes=relations.barcode_fields(tables),
    ).join(link_counts.toDF("item_id", *LINK_COUNTS), "item_id", "left")
    per_patron = _count_by_key(
        "patron_id",
        patrons=relations.patrons(tables),
        patron_numbers=relations.record_ids(tables, codes.PATRON),
    )
    return lookup(
        lookup(df, per_patron, "patron_id", "left"), per_item, "item_id", "left"
    )


def _count_by_key(key: str, **inputs: DataFrame) -> DataFrame:
    """Count rows per ``key`` in each named input, using a single shuffle."""
    tagged_dfs = [
        df.select(key, F.lit(name).alias("input")) for name, df in inputs.items()
    ]
    count_exprs = [F.count_if(F.col("input") == name).alias(name) for name in inputs]
    return reduce(DataFrame.union, tagged_dfs).groupBy(key).agg(*count_exprs)

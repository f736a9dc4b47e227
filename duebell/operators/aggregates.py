"""Aggregate each loan's barcode, title and hold combinations into notices; pick display titles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebell import codes
from duebell.functions.text import coalesce_title, trim_title
from duebell.functions.values import zero_to_null
from duebell.operators import relations
from duebell.operators.catalogue import MULTIPLICITY_COLUMN
from duebell.sources.tables import Tables


def group_loans(combinations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and compute ``item_holds`` and ``bib_holds`` as the feeds report them.

    Both totals include join fan-out, so two holds on an item and three on its bib give 6 and 6.
    They are computed by multiplying counts, without materialising the cross product.
    """
    item_holds = F.col("holds_on_item")
    bib_holds = F.col("holds_on_bib")
    one = F.lit(1)
    multiplicity = F.col(MULTIPLICITY_COLUMN)
    return combinations.groupBy(*keys).agg(
        zero_to_null(
            F.sum(multiplicity * item_holds * F.greatest(bib_holds, one))
        ).alias("item_holds"),
        zero_to_null(
            F.sum(multiplicity * bib_holds * F.greatest(item_holds, one))
        ).alias("bib_holds"),
    )


def count_holds_once(combinations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate like ``group_loans``, but count each hold once, giving 2 and 3 in its example.

    One group can span several items or bibs when their record numbers are null or duplicated.
    """
    unpivot_expr = "stack(2, true, item_id, holds_on_item, false, bib_id, holds_on_bib)"
    records = combinations.selectExpr(
        *keys, f"{unpivot_expr} AS (is_item, record_id, holds)"
    ).distinct()
    is_item, holds = F.col("is_item"), F.col("holds")
    return records.groupBy(*keys).agg(
        zero_to_null(F.sum(F.when(is_item, holds))).alias("item_holds"),
        zero_to_null(F.sum(F.when(~is_item, holds))).alias("bib_holds"),
    )


def get_display_titles(tables: Tables, bibs: DataFrame | None = None) -> DataFrame:
    """Return one ``title`` per ``bib_id``: the minimum MARC title, else the minimum plain title.

    If ``bibs`` is given, filter to those ids before any title text is shuffled.
    """
    titles = relations.subfields(tables, codes.TITLE, "marc_title").unionByName(
        relations.plain_titles(tables), allowMissingColumns=True
    )
    if bibs is not None:
        titles = titles.join(bibs, "bib_id", "left_semi")
    title = trim_title(coalesce_title(F.min("marc_title"), F.min("plain_title")))
    return titles.groupBy("bib_id").agg(title.alias("title"))

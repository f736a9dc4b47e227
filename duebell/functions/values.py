"""Column helpers for rounding, null handling, rule-based labels and aggregation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_money(amount: Column | str) -> Column:
    """Round an amount to two decimal places using HALF_UP (ties away from zero)."""
    return F.round(amount, 2)


def zero_to_null(count: Column) -> Column:
    """Replace zero with null, since notices leave zero counts blank."""
    return F.when(count != 0, count)


def null_to_zero(count: Column | str) -> Column:
    return F.coalesce(count, F.lit(0))


def is_true(condition: Column | str) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first rule whose condition is true, or ``otherwise`` if none is."""
    labels = [F.when(condition, label) for label, condition in rules.items()]
    return F.coalesce(*labels, F.lit(otherwise))


def collect_sorted_set(value: Column | str) -> Column:
    """Aggregate a group's distinct non-null values into an array sorted in ascending order."""
    return F.sort_array(F.collect_set(value))


def null_to_empty_array(values: Column | str) -> Column:
    return F.coalesce(values, F.array())
